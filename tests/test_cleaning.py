"""Cleaning rules on boundary rows, rejects, funnel counts and idempotence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fareway.operators.cleaning import (
    RULE_NAMES,
    clean_trips,
    cleaning_funnel,
    rule_conditions,
    tag_rejects,
)
from fareway.operators.model import fact_rows
from fareway.sources.trips import with_source_month
from tests.trip_rows import BOUNDARY_REJECTS, boundary_trips


def test_boundary_rows_kept(spark):
    kept = clean_trips(boundary_trips(spark)).orderBy("vendorid").collect()
    assert [r.vendorid for r in kept] == [1, 2, 3, 4, 5, 6]
    fees = {r.vendorid: r.airport_fee for r in kept}
    assert fees[1] == 0.0 and fees[3] == 0.0 and fees[2] == 1.75
    # Null tips stay null; sub-second times are kept as they are.
    assert {r.vendorid: r.tip_amount for r in kept}[6] is None
    assert {r.vendorid: r.tpep_pickup_datetime for r in kept}[3].microsecond == 900000
    assert all(r.source_month == "2025-01" for r in kept)


def test_rejects_name_first_failed_rule(spark):
    rejects = {r.vendorid: r.reject_rule for r in tag_rejects(boundary_trips(spark)).collect()}
    assert rejects == BOUNDARY_REJECTS
    nan_row = tag_rejects(boundary_trips(spark)).where(F.col("vendorid") == 10).first()
    assert math.isnan(nan_row.trip_distance)


def test_rules_apply_in_order(spark):
    raw = with_source_month(boundary_trips(spark))
    assert [name for name, _ in rule_conditions(raw)] == RULE_NAMES


def test_expected_month_beats_file_name(spark):
    raw = boundary_trips(spark, "landing/yellow_tripdata_2024-12.parquet")
    by_name = {r.vendorid for r in clean_trips(raw).collect()}
    assert by_name == {17}
    explicit = {r.vendorid for r in clean_trips(raw, expected_month="2025-01").collect()}
    assert explicit == {1, 2, 3, 4, 5, 6}


def test_bad_expected_month_is_rejected(spark):
    for bad in ("2025-13", "2025-1", "January"):
        with pytest.raises(ValueError):
            clean_trips(boundary_trips(spark), expected_month=bad)


def test_file_without_month_is_an_error(spark):
    raw = boundary_trips(spark, "landing/yellow_tripdata_latest.parquet")
    with pytest.raises(Exception, match="cannot infer the month"):
        clean_trips(raw).count()


def test_cleaning_is_idempotent(spark):
    once = clean_trips(boundary_trips(spark))
    twice = clean_trips(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_funnel_counts(spark):
    raw = with_source_month(boundary_trips(spark))
    row = cleaning_funnel(raw).first()
    assert row.rows_raw == 17
    counts = [row[f"after_f{i}"] for i in range(1, 7)]
    assert counts == [15, 13, 12, 11, 8, 6]
    assert counts[-1] == clean_trips(raw).count()


def test_rejects_and_kept_partition_input(spark, data_root):
    from fareway.sources.folder import TripFolder

    raw = TripFolder(spark, f"{data_root}/odd").trips()
    kept = clean_trips(raw).groupBy("source_month").count()
    rejected = tag_rejects(raw).groupBy("source_month").count()
    total = raw.groupBy("source_month").count()
    joined = (
        total.join(kept.withColumnRenamed("count", "k"), "source_month", "left")
        .join(rejected.withColumnRenamed("count", "r"), "source_month", "left")
        .fillna(0)
    )
    assert joined.where(F.col("k") + F.col("r") != F.col("count")).count() == 0


def test_fact_rows_truncate_after_cleaning(spark):
    fact = fact_rows(clean_trips(boundary_trips(spark)))
    row3 = fact.where(F.col("vendorid") == 3).first()
    assert row3.tpep_pickup_datetime.microsecond == 0
    assert row3.tpep_dropoff_datetime.microsecond == 0
    assert row3.pickup_month == "2025-01"
    assert fact.columns[-1] == "pickup_month" and "cbd_congestion_fee" not in fact.columns
