"""The command-line entry, run in-process against a scratch database."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from fareway.__main__ import main
from fareway.plans.warehouse import Warehouse
from fareway.sources.folder import TripFolder


def test_commands_end_to_end(spark, data_root, scratch):
    stored = TripFolder(spark, f"{data_root}/sf0.001").stored("yellow_trips")
    for month in ("2025-01", "2025-02", "2025-03"):
        part = stored.where(F.col("source_file").endswith(f"{month}.parquet")).drop("source_file")
        part.coalesce(1).write.parquet(f"{scratch}/landing/yellow_tripdata_{month}.parquet")
    zones_csv = f"{scratch}/zones_csv"
    TripFolder(spark, f"{data_root}/sf0.001").stored("zone_lookup").coalesce(1).write.option(
        "header", True
    ).csv(zones_csv)

    db = f"cli_{uuid.uuid4().hex[:8]}"
    base = ["--database", db, "--location", f"{scratch}/{db}.db"]
    pattern = f"{scratch}/landing/yellow_tripdata_{{month}}.parquet"
    assert main(base + ["backfill", "--year", "2025", "--files", pattern, "--zones", zones_csv], spark) == 0
    wh = Warehouse(spark, db)
    assert wh.fact_months() == ["2025-01", "2025-02", "2025-03"]
    assert wh.zones().count() == 267

    report_dir = f"{scratch}/report"
    assert main(base + ["report", "--months", "2025-02", "--output", report_dir], spark) == 0
    period = spark.read.parquet(report_dir).where("section = 'period' AND item = 'total_trips'").first()
    assert period.value == wh.fact().where(F.col("pickup_month") == "2025-02").count()

    assert main(base + ["cluster", "--months", "2025-01"], spark) == 0
    assert main(base + ["delete-year", "--year", "2025"], spark) == 0
    assert wh.fact().count() == 0

    files = [f"{scratch}/landing/yellow_tripdata_2025-01.parquet"]
    assert main(base + ["load", "--files", *files, "--mode", "append"], spark) == 0
    assert wh.fact_months() == ["2025-01"]

    assert main(base + ["reset"], spark) == 0
    assert not any(wh.exists(t) for t in (wh.FACT, wh.PAYMENT, wh.RATECODE, wh.ZONES))
    assert [r.rows_dropped for r in wh.reset().collect()] == [None] * 4


def test_zones_and_load(spark, data_root, scratch):
    folder = TripFolder(spark, f"{data_root}/sf0.001")
    stored = folder.stored("yellow_trips")
    part = stored.where(F.col("source_file").endswith("2024-06.parquet")).drop("source_file")
    part.write.parquet(f"{scratch}/yellow_tripdata_2024-06.parquet")
    zones_csv = f"{scratch}/zones_csv"
    folder.stored("zone_lookup").coalesce(1).write.option("header", True).csv(zones_csv)

    db = f"cli_{uuid.uuid4().hex[:8]}"
    base = ["--database", db, "--location", f"{scratch}/{db}.db"]
    files = [f"{scratch}/yellow_tripdata_2024-06.parquet"]
    assert main(base + ["load", "--files", *files], spark) == 0
    assert main(base + ["zones", "--csv", zones_csv], spark) == 0
    wh = Warehouse(spark, db)
    assert wh.fact_months() == ["2024-06"]
    assert wh.zones().count() == folder.zones().count()
    rows = wh.fact().count()
    for command in (["update", "--files", scratch + "/*.parquet"], ["refresh-sums"], ["remove-repeats"]):
        assert main(base + command, spark) == 0
    assert 0 < wh.fact().count() <= rows and wh.table("dashboard_sums").count() > 0
