"""Jobs that touch only what changed: monthly files, dashboard sums, repeated trips; and the stage of all fleets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fareway.operators.checks import compare_fact_rows, months_apart
from fareway.operators.demand import forecast_zone_demand, peak_cabs_by_hour
from fareway.operators.fleets import fleet_trips
from fareway.operators.sums import sections_from_sums
from fareway.plans.dashboard import dashboard_sections
from fareway.plans.updates import load_changed_files, refresh_dashboard_sums
from fareway.plans.warehouse import Warehouse
from fareway.sources.folder import TripFolder
from tests.trip_rows import boundary_trips


def bag(df):
    return Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture()
def folder(spark, data_root):
    return TripFolder(spark, f"{data_root}/sf0.001")


def month_files(wh, month):
    return sorted(p for p in wh.fact().inputFiles() if f"pickup_month={month}" in p)


def test_only_changed_files_are_loaded(spark, folder, scratch):
    wh = Warehouse.scratch(spark, "changed_test")

    def deliver(month, share, table="yellow_trips"):
        rows = folder.stored(table).where(F.col("source_file").endswith(f"{month}.parquet")).drop("source_file")
        rows.sample(share, seed=1).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/tripdata_{month}.parquet")

    def status():
        return {r.month: r.status for r in load_changed_files(wh, scratch).collect()}

    deliver("2022-05", 1.0, "yellow_trips_2022")
    deliver("2025-01", 0.5)
    deliver("2025-02", 1.0)
    assert status() == {"2022-05": "new", "2025-01": "new", "2025-02": "new"}
    untouched = month_files(wh, "2025-02")
    assert status() == {"2022-05": "unchanged", "2025-01": "unchanged", "2025-02": "unchanged"}
    deliver("2025-01", 1.0)
    deliver("2025-03", 1.0)
    assert status() == {"2022-05": "unchanged", "2025-01": "changed", "2025-02": "unchanged", "2025-03": "new"}
    assert month_files(wh, "2025-02") == untouched
    expected = folder.fact(months=["2025-01", "2025-02", "2025-03"])
    assert bag(wh.fact().where("pickup_month > '2023'")) == bag(expected)
    deliver("2025-03", 0.0)  # a corrected file may hold no trip
    assert status()["2025-03"] == "changed" and "2025-03" not in wh.fact_months()


def test_sums_answer_the_dashboard_and_follow_changes(spark, folder):
    wh, zones = Warehouse.scratch(spark, "sums_test"), folder.zones()
    wh.load_fact(folder.fact())
    refresh_dashboard_sums(wh)
    files = set(wh.table("dashboard_sums").inputFiles())
    wh.reload_month(folder.fact().where("pickup_month = '2025-01' AND pulocationid < 200"), "2025-01")
    wh.delete_year(2023)
    sums = refresh_dashboard_sums(wh)
    new = set(sums.inputFiles()) - files
    assert new and all("pickup_month=2025-01" in p for p in new)
    assert sums.where("pickup_month < '2024'").count() == 0
    for months in (None, ["2025-01", "2025-03"]):
        expected = dashboard_sections(wh.fact(), zones, months)
        for name, found in sections_from_sums(sums, zones, months).items():
            assert bag(found) == bag(expected[name].select(*found.columns)), name
    before = set(sums.inputFiles())
    assert set(refresh_dashboard_sums(wh).inputFiles()) == before


def test_repeats_go_once(spark, folder):
    wh = Warehouse.scratch(spark, "repeats_test")
    fact = folder.fact().where("pickup_month >= '2025-06'").dropDuplicates()
    wh.load_fact(fact.union(fact.where("pickup_month = '2025-07'")))
    untouched = month_files(wh, "2025-08")
    assert wh.remove_repeats() == ["2025-07"] and wh.remove_repeats() == []
    assert bag(wh.fact()) == bag(fact) and month_files(wh, "2025-08") == untouched


def test_fleet_stage_gains_columns_and_replaces_months(spark, folder):
    wh = Warehouse.scratch(spark, "fleets_test")
    green = folder.stored("green_trips")
    own = F.col("source_file").endswith("2025-03.parquet")
    first = wh.stage_fleets([fleet_trips(boundary_trips(spark), "yellow"), fleet_trips(green.where(~own), "green")])
    rows = first.count()
    later = green.where(own).withColumn("Night_Fee", F.lit(2).cast("int"))
    stage = wh.stage_fleets([fleet_trips(later, "green")])
    assert stage.columns[-1] == "night_fee" and stage.schema["night_fee"].dataType.simpleString() == "bigint"
    fees = {r.source_month: r["sum(night_fee)"] for r in stage.groupBy("source_month").sum("night_fee").collect()}
    added = stage.count() - rows
    assert added > 0 and fees["2025-03"] == 2 * added and fees["2025-01"] is None
    wh.stage_fleets([fleet_trips(later.withColumn("fare_amount", F.lit(0.0)), "green")])
    assert wh.fleets().count() == rows and wh.fleets().where("fleet = 'yellow'").count() == 6


def test_peak_counts_trips_at_one_moment(spark):
    at = lambda d, h, m, s=0: datetime(2025, 1, d, h, m, s)
    trips = [(at(31, 22, 50), at(31, 23, 10)), (at(31, 23, 10), at(31, 23, 30)), (at(31, 23, 29, 59), at(31, 23, 59))]
    trips += [(at(31, 23, 0), at(31, 23, 5))] * 2 + [(at(1, 5, 0), at(1, 8, 0))]
    fact = spark.createDataFrame(
        [(*t, t[0].strftime("%Y-%m")) for t in trips],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pickup_month string",
    )
    found = {r.hour_start: (r.trips_under_way, r.peak_trips) for r in peak_cabs_by_hour(fact).collect()}
    assert found == {at(31, 22, 0): (1, 1), at(31, 23, 0): (5, 3)} | {at(1, h, 0): (1, 1) for h in (5, 6, 7)}
    with pytest.raises(ValueError):
        peak_cabs_by_hour(fact, [])


def test_forecast_learns_from_earlier_months_only(folder):
    fact = folder.fact()
    found = forecast_zone_demand(fact).collect()
    latest = fact.where("pickup_month = '2025-12'")
    zones = fact.where("pickup_month < '2025-12'").select("pulocationid").distinct().count()
    assert len(found) == 31 * 24 * zones and all(r.predicted_trips >= 0 and math.isfinite(r.predicted_trips) for r in found)
    other = forecast_zone_demand(fact.union(latest).union(latest)).collect()
    assert {tuple(r)[:3] + (r.predicted_trips,) for r in found} == {tuple(r)[:3] + (r.predicted_trips,) for r in other}
    assert sum(r.trips for r in other) == 3 * sum(r.trips for r in found)
    assert forecast_zone_demand(latest).collect() == [] and forecast_zone_demand(fact.limit(0)).collect() == []


def test_missing_months_and_reconciliation(spark, folder):
    wh, expected = Warehouse.scratch(spark, "missing_test"), folder.fact()
    wh.load_fact(expected.where("pickup_month LIKE '2024-%'"))
    wh.load_fact(expected.where("pickup_month = '2024-05'"), "append")
    rows = {r.month: r for r in compare_fact_rows(expected, wh.fact()).collect()}
    assert rows["2024-05"].surplus_rows == rows["2024-05"].expected_rows > 0 == rows["2024-05"].missing_rows
    assert rows["2025-01"].missing_rows == rows["2025-01"].expected_rows and rows["2024-06"].missing_rows == 0
    wh.reload_month(expected, "2024-05")
    status = {r.month: r.status for r in wh.load_missing_months(folder.trips()).collect()}
    assert {s for m, s in status.items() if m[:4] == "2024"} == {"present"} and status["2025-01"] == "loaded"
    assert bag(wh.fact()) == bag(expected)


def test_months_of_equal_size_are_told_apart(folder):
    fact = folder.fact().where("pickup_month LIKE '2025-%'").select("*", F.monotonically_increasing_id().alias("id")).persist()
    first = {r[0]: r[1] for r in fact.groupBy("pickup_month").agg(F.min("id")).collect()}
    one = F.col("id").isin(first["2025-03"], first["2025-04"])
    expected = fact.withColumns(
        {"passenger_count": F.when(one, 2.0).otherwise(F.col("passenger_count")), "ratecode_id": F.when(~one, F.col("ratecode_id"))}
    )
    # Made-up faults: a changed total, and a value that moved to the next nullable column.
    moved = F.col("id") == first["2025-04"]
    stored = expected.withColumns(
        {
            "total_amount": F.when(F.col("id") == first["2025-03"], -1.0).otherwise(F.col("total_amount")),
            "passenger_count": F.when(~moved, F.col("passenger_count")),
            "ratecode_id": F.when(moved, 2.0).otherwise(F.col("ratecode_id")),
        }
    )
    found = {r.month: (r.missing_rows, r.surplus_rows) for r in compare_fact_rows(expected, stored).collect()}
    assert found == {month: (1, 1) if month in ("2025-03", "2025-04") else (0, 0) for month in first}
    without_month = expected.withColumn("pickup_month", F.lit(None).cast("string"))
    assert [tuple(r)[3:] for r in compare_fact_rows(without_month, without_month.limit(0)).collect()] == [(fact.count(), 0)]
    assert compare_fact_rows(expected.limit(0), stored.limit(0)).collect() == []
    sides = expected.selectExpr("*", "1 AS e", "0 AS s").union(stored.selectExpr("*", "0 AS e", "1 AS s"))
    assert {r.month for r in months_apart(sides).where("differs").collect()} == {"2025-03", "2025-04"}
