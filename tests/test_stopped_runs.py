"""Runs that were stopped: what they left behind must not stop or change the next run."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareway.operators.cleaning import clean_trips
from fareway.operators.model import fact_rows
from fareway.plans.backfill import TableMonthSource, backfill_year
from fareway.plans.warehouse import Warehouse
from fareway.sources.folder import TripFolder
from fareway.streaming.ingest import FactLoader, stream_trip_files_to_fact

TABLES = {
    Warehouse.FACT: "pickup_month=2024-03",
    Warehouse.STAGE: "source_month=2024-03",
    Warehouse.REJECTS: "source_month=2024-03",
    Warehouse.FLEETS: "fleet=yellow/source_month=2024-03",
    Warehouse.PAYMENT: ".",
    Warehouse.RATECODE: ".",
    Warehouse.ZONES: ".",
}


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def folder(spark, data_root):
    return TripFolder(spark, f"{data_root}/sf0.001")


@pytest.fixture()
def wh(spark, scratch, folder):
    """A new warehouse whose folder holds files of earlier writes, though no table exists."""
    name = f"wh_{uuid.uuid4().hex[:10]}"
    for table, partition in TABLES.items():
        at = f"{scratch}/{name}.db/{table}/{partition}"
        folder.fact().limit(20).drop("pickup_month").write.mode("append").parquet(at)
        os.makedirs(f"{scratch}/{name}.db/{table}/_temporary/0")
    return Warehouse(spark, name, f"{scratch}/{name}.db")


def test_backfill_over_leftover_files(wh, folder):
    raw = folder.trips()
    backfill_year(wh, 2024, TableMonthSource(raw), folder.zones())
    expected = fact_rows(clean_trips(raw.where(F.col("source_month").startswith("2024-"))))
    assert bag(wh.fact()) == bag(expected)
    assert bag(wh.zones()) == bag(folder.zones()) and wh.table(Warehouse.PAYMENT).count() == 6


def test_stages_and_appends_over_leftover_files(wh, folder):
    raw = folder.trips()
    counts = wh.stage_clean(raw, with_rejects=True).agg(F.sum("rows_in"), F.sum("rows_out")).first()
    assert wh.stage().count() == counts[1] and wh.rejects().count() == counts[0] - counts[1]
    for month in ("2024-01", "2024-03"):  # the second one has leftover files
        wh.load_fact(folder.fact().where(F.col("pickup_month") == month), "append")
    assert bag(wh.fact()) == bag(folder.fact().where("pickup_month IN ('2024-01', '2024-03')"))


def test_stream_over_leftover_files(wh, folder, scratch):
    found = stream_trip_files_to_fact(wh, folder.folder, f"{scratch}/checkpoint", file_glob="yellow_trips.parquet")
    assert bag(found) == bag(folder.fact())


def test_batch_stopped_while_it_copied_earlier_rows(spark, folder):
    wh = Warehouse.scratch(spark, "copy_test")
    wh.load_fact(folder.fact())
    files = spark.createDataFrame([(folder.path("yellow_trips"),)], "path string")
    loader = FactLoader(wh, "checkpoint")
    copy = f"{wh.folder()}/{wh.FACT}_before_{loader.stream}_0"
    wh.fact().limit(5).write.parquet(copy)
    os.remove(f"{copy.removeprefix('file:')}/_SUCCESS")
    loader(files, 0)
    assert bag(wh.fact()) == bag(folder.fact().union(folder.fact()))
    loader.close()
    assert not os.path.exists(copy.removeprefix("file:"))


def test_backfill_stopped_between_months(wh, folder, monkeypatch):
    raw, load = folder.trips(), wh.reload_month

    def stop(rows, month):
        load(rows, month)
        if month == "2024-06":
            raise KeyboardInterrupt

    monkeypatch.setattr(wh, "reload_month", stop)
    with pytest.raises(KeyboardInterrupt):
        backfill_year(wh, 2024, TableMonthSource(raw))
    monkeypatch.setattr(wh, "reload_month", load)
    backfill_year(wh, 2024, TableMonthSource(raw))
    assert bag(wh.fact()) == bag(fact_rows(clean_trips(raw.where(F.col("source_month").startswith("2024-")))))
