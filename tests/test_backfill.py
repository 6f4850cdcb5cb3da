"""Yearly backfill: per-month isolation, failure reporting and reruns."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareway.operators.cleaning import clean_trips
from fareway.operators.model import fact_rows
from fareway.plans.backfill import FileMonthSource, TableMonthSource, backfill_year
from fareway.plans.warehouse import Warehouse
from fareway.sources.folder import TripFolder


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def wh(spark, scratch):
    name = f"wh_{uuid.uuid4().hex[:10]}"
    return Warehouse(spark, name, f"{scratch}/{name}.db")


def test_missing_month_is_reported_and_others_load(spark, wh, data_root):
    f = TripFolder(spark, f"{data_root}/sf0.001")
    raw = f.trips()
    out = {r.month: r for r in backfill_year(wh, 2024, TableMonthSource(raw), f.zones()).collect()}
    assert len(out) == 12
    assert out["2024-02"].status == "failed" and out["2024-02"].rows is None
    assert out["2024-02"].error
    loaded = [m for m, r in out.items() if r.status == "loaded"]
    assert len(loaded) == 11
    expected = fact_rows(clean_trips(raw.where(F.col("source_month").startswith("2024-"))))
    assert bag(wh.fact()) == bag(expected)
    per_month = {r.pickup_month: r["count"] for r in wh.fact().groupBy("pickup_month").count().collect()}
    assert all(out[m].rows == per_month.get(m, 0) for m in loaded)
    assert wh.zones() is not None
    # A rerun ends with the same table.
    backfill_year(wh, 2024, TableMonthSource(raw), f.zones())
    assert bag(wh.fact()) == bag(expected)


def test_no_month_loads_leaves_table_untouched(spark, wh, data_root, scratch):
    f = TripFolder(spark, f"{data_root}/sf0.001")
    wh.load_fact(f.fact(), "replace")
    before = bag(wh.fact())
    with pytest.raises(RuntimeError):
        backfill_year(wh, 2019, FileMonthSource(spark, scratch + "/missing_{month}.parquet"))
    assert bag(wh.fact()) == before


def test_file_source_and_corrupt_month(spark, wh, data_root, scratch):
    f = TripFolder(spark, f"{data_root}/sf0.001")
    stored = f.stored("yellow_trips")
    for month in ("2025-01", "2025-03"):
        part = stored.where(F.col("source_file").endswith(f"{month}.parquet")).drop("source_file")
        part.coalesce(1).write.parquet(f"{scratch}/yellow_tripdata_{month}.parquet")
    # Made up for the test: a file that is not Parquet at all.
    with open(f"{scratch}/yellow_tripdata_2025-02.parquet", "w") as fh:
        fh.write("not a parquet file")
    out = {
        r.month: r.status
        for r in backfill_year(
            wh, 2025, FileMonthSource(spark, scratch + "/yellow_tripdata_{month}.parquet")
        ).collect()
    }
    assert out["2025-01"] == "loaded" and out["2025-03"] == "loaded"
    assert out["2025-02"] == "failed" and out["2025-04"] == "failed"
    assert sorted(r.pickup_month for r in wh.fact().select("pickup_month").distinct().collect()) == [
        "2025-01",
        "2025-03",
    ]


def test_file_without_month_fails_no_month(spark, wh):
    from tests.trip_rows import boundary_trips

    good = boundary_trips(spark)
    bad = boundary_trips(spark, "landing/yellow_tripdata_latest.parquet")
    out = {r.month: r for r in backfill_year(wh, 2025, TableMonthSource(good.unionByName(bad))).collect()}
    assert out["2025-01"].status == "loaded" and out["2025-01"].rows == 6
    assert out["2025-02"].status == "failed"


def test_month_with_every_row_rejected_counts_as_loaded(spark, wh):
    from tests.trip_rows import boundary_trips

    good = boundary_trips(spark)
    rejected = boundary_trips(spark, "landing/yellow_tripdata_2025-02.parquet").withColumn(
        "fare_amount", F.lit(0.0)
    )
    out = {r.month: r for r in backfill_year(wh, 2025, TableMonthSource(good.unionByName(rejected))).collect()}
    assert out["2025-02"].error is None
    assert out["2025-02"].status == "loaded" and out["2025-02"].rows == 0
    assert out["2025-01"].rows == 6
    assert wh.fact().count() == 6


def test_failed_publishing_keeps_the_earlier_facts(spark, wh, monkeypatch):
    from tests.trip_rows import boundary_trips

    rows = boundary_trips(spark)
    backfill_year(wh, 2025, TableMonthSource(rows))
    before = sorted(map(tuple, wh.fact().collect()))
    stage = wh.stage
    unreadable = F.raise_error(F.lit("unreadable")).cast("double")
    monkeypatch.setattr(wh, "stage", lambda months=None: stage(months).withColumn("total_amount", unreadable))
    with pytest.raises(RuntimeError):
        backfill_year(wh, 2025, TableMonthSource(rows))
    assert sorted(map(tuple, wh.fact().collect())) == before
