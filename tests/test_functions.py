"""Column functions: month selections, file months, times and text."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fareway.functions import (
    decimal_text,
    duration_minutes,
    month_key,
    months_predicate,
    source_month_of,
    thousands_text,
    truncate_to_second,
    validate_months,
    zone_label,
)
from fareway.functions.months import check_month, month_ranges
from fareway.operators.cleaning import clean_trips
from tests.trip_rows import boundary_trips


@pytest.mark.parametrize("month", ["2025-013", "2025-1", "2025-13", "2025-01' x", "2025-01\n", "", None])
def test_malformed_months_are_rejected(spark, month):
    with pytest.raises(ValueError):
        check_month(month)
    if month is not None:
        with pytest.raises(ValueError):
            clean_trips(boundary_trips(spark), expected_month=month)


def test_validate_months():
    assert validate_months(None) is None
    assert validate_months(["2025-01", "2024-12", "2025-01"]) == ["2025-01", "2024-12"]
    for bad in ([], ["2025-1"], ["2025/01"], ["202a-01"], "2025-01", [202501]):
        with pytest.raises(ValueError):
            validate_months(bad)


def test_month_ranges_merge_consecutive_and_skip_non_calendar():
    assert month_ranges(["2024-12", "2025-01", "2025-03", "2025-13"]) == [
        ("2024-12", "2025-02"),
        ("2025-03", "2025-04"),
    ]


def test_months_predicate_matches_month_key(spark):
    rows = [(datetime(2024, 12, 31, 23, 59, 59),), (datetime(2025, 1, 1),),
            (datetime(2025, 2, 1),), (datetime(2025, 3, 31, 12),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    chosen = ["2025-01", "2025-03", "2025-13"]
    got = df.select(
        F.coalesce(months_predicate("ts", chosen), F.lit(False)).alias("p"),
        F.coalesce(month_key("ts").isin(chosen), F.lit(False)).alias("q"),
    ).collect()
    assert all(r.p == r.q for r in got)
    assert [r.p for r in got] == [False, True, False, True, False]


def test_source_month_of(spark):
    df = spark.createDataFrame(
        [("a/yellow_tripdata_2025-01.parquet",), ("x2023-02.parquet/y_2024-03.parquet",)],
        "p string",
    )
    assert [r.m for r in df.select(source_month_of("p").alias("m")).collect()] == [
        "2025-01",
        "2023-02",
    ]
    for bad in ("no_month.parquet", "yellow_2025-13.parquet"):
        one = spark.createDataFrame([(bad,)], "p string")
        with pytest.raises(Exception, match="cannot infer the month"):
            one.select(source_month_of("p")).collect()


def test_time_functions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(datetime(2025, 3, 9, 2, 30, 0, 700000), datetime(2025, 3, 9, 2, 31, 1, 200000))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        row = df.select(
            truncate_to_second("a").alias("t"),
            duration_minutes("a", "b").alias("m"),
            month_key("a").alias("k"),
        ).first()
        assert row.t == datetime(2025, 3, 9, 2, 30, 0)
        assert row.m == pytest.approx(60.5 / 60)
        assert row.k == "2025-03"
        # Across the spring-forward gap the wall-clock duration still counts.
        gap = spark.createDataFrame(
            [(datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 3, 30))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        assert gap.select(duration_minutes("a", "b").alias("m")).first().m == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_formats(spark):
    df = spark.createDataFrame(
        [(529066, 0.125, 2.675, 1234.5)], "n bigint, a double, b double, c double"
    )
    row = df.select(
        thousands_text("n").alias("n"),
        decimal_text("a").alias("a"),
        decimal_text("b").alias("b"),
        decimal_text("c").alias("c"),
        zone_label(F.lit("Alpha"), F.lit(10)).alias("z"),
    ).first()
    assert (row.n, row.a, row.b, row.c, row.z) == ("529,066", "0.12", "2.67", "1234.50", "Alpha (10)")
    assert (format(0.125, ".2f"), format(2.675, ".2f")) == ("0.12", "2.67")
