"""Streaming ingest: restarts and repeated batches neither lose nor repeat a file."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from fareway.operators.cleaning import clean_trips
from fareway.operators.model import fact_rows
from fareway.plans import warehouse_jobs
from fareway.plans.warehouse import Warehouse
from fareway.sources.folder import TripFolder
from fareway.sources.trips import union_trip_layouts
from fareway.streaming.ingest import FactLoader, stream_trip_files_to_fact


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_restart_with_an_older_layout(spark, data_root, scratch):
    f = TripFolder(spark, f"{data_root}/odd")
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    wh = Warehouse.scratch(spark, "stream_test")
    landed = []

    def land(table, month):
        ends = F.col("source_file").endswith(f"{month}.parquet")
        f.stored(table).where(ends).coalesce(1).write.parquet(f"{landing}/month={month}")
        landed.append(f.trips(table).where(F.col("source_month") == month))

    land("yellow_trips", "2023-01")
    land("yellow_trips", "2025-06")
    stream_trip_files_to_fact(wh, landing, checkpoint, max_files_per_trigger=1)
    stream_trip_files_to_fact(wh, landing, checkpoint)  # nothing new has landed
    land("yellow_trips_2022", "2022-03")
    result = stream_trip_files_to_fact(wh, landing, checkpoint)
    assert bag(result) == bag(fact_rows(clean_trips(union_trip_layouts(landed))))
    assert wh.fact_months() == ["2022-03", "2023-01", "2025-06"]


def test_repeated_batch_changes_nothing(spark, data_root):
    f = TripFolder(spark, f"{data_root}/odd")
    wh = Warehouse.scratch(spark, "repeat_test")
    wh.load_fact(f.fact().where("pickup_month = '2025-01'"))
    files = spark.createDataFrame([(f.path("yellow_trips"),)], "path string")
    FactLoader(wh, "checkpoint")(files, 0)
    once = bag(wh.fact())
    assert once == bag(f.fact()) + bag(f.fact().where("pickup_month = '2025-01'"))
    FactLoader(wh, "checkpoint")(files, 0)  # as after a stop before the batch was recorded
    assert bag(wh.fact()) == once


def test_table_stored_as_a_folder_of_files(spark, data_root, scratch):
    f = TripFolder(spark, f"{data_root}/sf0.001")
    for table in ("yellow_trips", "yellow_trips_2022"):
        f.stored(table).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    assert bag(warehouse_jobs.stream_trip_files_to_fact(spark, scratch)) == bag(f.fact())
