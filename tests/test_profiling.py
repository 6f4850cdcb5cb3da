"""Profiles: layout drift, missing-value forms, shapes and late trips."""

from __future__ import annotations

import math

from fareway.operators import profiling
from fareway.operators.cleaning import clean_trips
from fareway.operators.model import fact_rows
from fareway.sources.trips import with_source_month
from tests.trip_rows import boundary_trips


def test_schema_drift_case_sensitive(spark):
    left = spark.createDataFrame(
        [(1, 0.5, "a"), (None, None, "a")], "VendorID int, airport_fee double, source_file string"
    )
    right = spark.createDataFrame(
        [(1, math.nan, 2.0, "b")],
        "VendorID int, Airport_fee double, cbd_congestion_fee double, source_file string",
    )
    got = {r.column: tuple(r)[1:] for r in profiling.schema_drift(left, right).collect()}
    assert got == {
        "VendorID": ("both", 1, 0),
        "airport_fee": ("left_only", 1, None),
        "Airport_fee": ("right_only", None, 1),
        "cbd_congestion_fee": ("right_only", None, 0),
    }


def test_missing_forms_by_year_separates_null_and_nan(spark):
    rows = [
        (None, 1, "g/green_tripdata_2023-01.parquet"),
        (None, 2, "g/green_tripdata_2023-05.parquet"),
        (math.nan, 3, "g/green_tripdata_2025-01.parquet"),
        (1.0, 4, "g/green_tripdata_2024-01.parquet"),
    ]
    df = spark.createDataFrame(rows, "ehail_fee double, VendorID int, source_file string")
    got = {r.column: tuple(r)[1:] for r in profiling.missing_forms_by_year(df, 2023, 2025).collect()}
    assert got["ehail_fee"] == (2, 1, 2, 0, 0, 1)
    assert got["VendorID"] == (2, 1, 0, 0, 0, 0)


def test_late_trips_and_audit(spark):
    raw = with_source_month(boundary_trips(spark))
    late = {(r.source_month, r.pickup_month): r.trips for r in profiling.late_trip_counts(raw).collect()}
    assert late == {("2025-01", "2025-02"): 1, ("2025-01", "2024-12"): 1}
    fact = fact_rows(clean_trips(raw))
    assert tuple(profiling.row_count_audit(raw, fact).first())[1:] == (17, 6, 6)
    lost = fact.where("vendorid > 2")
    assert tuple(profiling.row_count_audit(raw, lost).first())[1:] == (17, 6, 4)


def test_layout_comparison(spark):
    left = spark.createDataFrame([(1, None), (2, math.nan)], "id int, fee double")
    right = spark.createDataFrame([(1, "x")], "id int, flag string")
    got = {r.column: tuple(r)[2:] for r in profiling.compare_layouts("a/b", left, right).collect()}
    assert got == {
        "id": ("both", 2, 1, 0, 0, 0, 0, "none", "none"),
        "fee": ("left_only", 2, None, 1, None, 1, None, "null+NaN", None),
        "flag": ("right_only", None, 1, None, 0, None, 0, None, "none"),
    }


def test_shape_profile(spark):
    a = spark.createDataFrame([(1, "f1"), (2, "f1"), (3, "f2")], "x int, source_file string")
    b = spark.createDataFrame([(1, 2, "f3")], "x int, y int, source_file string")
    got = {r.dataset: (r.n_rows, r.n_cols) for r in profiling.shape_profile({"a": a, "b": b}).collect()}
    assert got == {"f1": (2, 1), "f2": (1, 1), "f3": (1, 2)}
