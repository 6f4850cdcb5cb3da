"""Profiling of the raw trip tables as named jobs: audits, drift and shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.operators import profiling
from fareway.operators.cleaning import clean_trips
from fareway.operators.cleaning import cleaning_funnel as _cleaning_funnel
from fareway.plans.result_sql import KEEP_SQL, is_nan, raw_sql, rule_ok
from fareway.plans.warehouse import Warehouse
from fareway.sources.folder import GREEN, YELLOW, YELLOW_2022, TripFolder
from fareway.sources.trips import union_trip_layouts, with_source_month


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table, then count rows read, kept and loaded per source month."""
    raw = TripFolder(spark, folder).trips()
    wh = Warehouse.scratch(spark, "audit")
    wh.load_star(clean_trips(raw))
    return profiling.row_count_audit(raw, wh.fact())


ROW_COUNT_AUDIT_SQL = f"""
SELECT source_month, count(*) AS rows_in,
       count(*) FILTER (WHERE {KEEP_SQL}) AS rows_out,
       count(*) FILTER (WHERE {KEEP_SQL}) AS rows_loaded
FROM ({raw_sql('yellow_trips')}) raw GROUP BY 1 ORDER BY 1"""


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows remaining after each cleaning rule in turn, per source month."""
    return _cleaning_funnel(TripFolder(spark, folder).trips())


CLEANING_FUNNEL_SQL = (
    "SELECT source_month, count(*) AS rows_raw, "
    + ", ".join(
        f"count(*) FILTER (WHERE {' AND '.join(rule_ok(j) for j in range(i + 1))}) "
        f"AS after_f{i + 1}"
        for i in range(6)
    )
    + f" FROM ({raw_sql('yellow_trips')}) raw GROUP BY 1 ORDER BY 1"
)


def late_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose pickup falls outside the month of their file."""
    return profiling.late_trip_counts(TripFolder(spark, folder).trips())


LATE_TRIP_COUNTS_SQL = f"""
SELECT source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips
FROM ({raw_sql('yellow_trips')}) raw
WHERE tpep_pickup_datetime IS NOT NULL
  AND strftime(tpep_pickup_datetime, '%Y-%m') <> source_month
GROUP BY 1, 2 ORDER BY 1, 2"""


def union_trip_months(spark: SparkSession, folder: str) -> DataFrame:
    """Both yellow layouts in one table, columns matched by lower-cased name."""
    f = TripFolder(spark, folder)
    return union_trip_layouts(
        [with_source_month(f.trips(YELLOW_2022)), with_source_month(f.trips(YELLOW))]
    )


def _union_select(table: str, airport: str, cbd: str) -> str:
    return f"""
SELECT CAST(VendorID AS INTEGER) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
  CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, RatecodeID AS ratecodeid,
  store_and_fwd_flag, CAST(PULocationID AS INTEGER) AS pulocationid,
  CAST(DOLocationID AS INTEGER) AS dolocationid, CAST(payment_type AS BIGINT) AS payment_type,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  congestion_surcharge, {airport} AS airport_fee, {cbd} AS cbd_congestion_fee,
  source_file, source_month
FROM ({raw_sql(table)}) raw"""


UNION_TRIP_MONTHS_SQL = (
    _union_select("yellow_trips_2022", "airport_fee", "CAST(NULL AS DOUBLE)")
    + " UNION ALL "
    + _union_select("yellow_trips", "Airport_fee", "cbd_congestion_fee")
)


def schema_drift_yellow(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the 2022 and later yellow layouts compared by exact name."""
    f = TripFolder(spark, folder)
    return profiling.schema_drift(f.stored(YELLOW_2022), f.stored(YELLOW))


# Stored columns of each layout (source_file aside) and whether they are floating.
_YELLOW_2022_COLUMNS = [
    ("VendorID", False), ("tpep_pickup_datetime", False), ("tpep_dropoff_datetime", False),
    ("passenger_count", False), ("trip_distance", True), ("RatecodeID", True),
    ("store_and_fwd_flag", False), ("PULocationID", False), ("DOLocationID", False),
    ("payment_type", False), ("fare_amount", True), ("extra", True), ("mta_tax", True),
    ("tip_amount", True), ("tolls_amount", True), ("improvement_surcharge", True),
    ("total_amount", True), ("congestion_surcharge", True), ("airport_fee", True),
]
_YELLOW_COLUMNS = [
    ("VendorID", False), ("tpep_pickup_datetime", False), ("tpep_dropoff_datetime", False),
    ("passenger_count", True), ("trip_distance", True), ("RatecodeID", True),
    ("store_and_fwd_flag", False), ("PULocationID", False), ("DOLocationID", False),
    ("payment_type", False), ("fare_amount", True), ("extra", True), ("mta_tax", True),
    ("tip_amount", True), ("tolls_amount", True), ("improvement_surcharge", True),
    ("total_amount", True), ("congestion_surcharge", True), ("Airport_fee", True),
    ("cbd_congestion_fee", True),
]
_GREEN_COLUMNS = [
    ("VendorID", False), ("lpep_pickup_datetime", False), ("lpep_dropoff_datetime", False),
    ("store_and_fwd_flag", False), ("RatecodeID", True), ("PULocationID", False),
    ("DOLocationID", False), ("passenger_count", True), ("trip_distance", True),
    ("fare_amount", True), ("extra", True), ("mta_tax", True), ("tip_amount", True),
    ("tolls_amount", True), ("ehail_fee", True), ("improvement_surcharge", True),
    ("total_amount", True), ("payment_type", True), ("trip_type", True),
    ("congestion_surcharge", True), ("cbd_congestion_fee", True),
]


def _missing_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, floating in columns:
        q = f'"{name}"'
        cond = f"{q} IS NULL" + (f" OR {is_nan(q)}" if floating else "")
        parts.append(f"SELECT '{name}' AS col, count(*) FILTER (WHERE {cond}) AS m FROM {table}")
    return " UNION ALL ".join(parts)


SCHEMA_DRIFT_YELLOW_SQL = f"""
WITH l AS ({_missing_sql('yellow_trips_2022', _YELLOW_2022_COLUMNS)}),
     r AS ({_missing_sql('yellow_trips', _YELLOW_COLUMNS)})
SELECT coalesce(l.col, r.col) AS "column",
       CASE WHEN l.col IS NOT NULL AND r.col IS NOT NULL THEN 'both'
            WHEN l.col IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS status,
       l.m AS left_missing, r.m AS right_missing
FROM l FULL OUTER JOIN r ON l.col = r.col
ORDER BY 1"""


def schema_drift_green_years(spark: SparkSession, folder: str) -> DataFrame:
    """Green trip files of 2023 against those of 2025, null and NaN counted apart."""
    return profiling.missing_forms_by_year(TripFolder(spark, folder).stored(GREEN), 2023, 2025)


def _nan_count_sql(q: str, side: str, floating: bool) -> str:
    return f"count(*) FILTER (WHERE side = '{side}' AND {is_nan(q)})" if floating else "0"


def _forms_sql(columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, floating in columns:
        q = f'"{name}"'
        parts.append(
            f"SELECT '{name}' AS \"column\", "
            f"count(*) FILTER (WHERE side = 'l') AS left_rows, "
            f"count(*) FILTER (WHERE side = 'r') AS right_rows, "
            f"count(*) FILTER (WHERE side = 'l' AND {q} IS NULL) AS left_null, "
            f"count(*) FILTER (WHERE side = 'r' AND {q} IS NULL) AS right_null, "
            f"CAST({_nan_count_sql(q, 'l', floating)} AS BIGINT) AS left_nan, "
            f"CAST({_nan_count_sql(q, 'r', floating)} AS BIGINT) AS right_nan "
            f"FROM sided"
        )
    return " UNION ALL ".join(parts)


SCHEMA_DRIFT_GREEN_YEARS_SQL = f"""
WITH sided AS (
  SELECT *, CASE substr(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})\\.parquet', 1), 1, 4)
              WHEN '2023' THEN 'l' WHEN '2025' THEN 'r' END AS side
  FROM green_trips
)
{_forms_sql(_GREEN_COLUMNS)}
ORDER BY 1"""


def shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of every trip file across the three trip tables."""
    f = TripFolder(spark, folder)
    return profiling.shape_profile(
        {name: f.stored(name) for name in (YELLOW_2022, YELLOW, GREEN)}
    )


SHAPE_PROFILE_SQL = """
SELECT source_file AS dataset, count(*) AS n_rows, CAST(19 AS INTEGER) AS n_cols
FROM yellow_trips_2022 GROUP BY 1
UNION ALL
SELECT source_file, count(*), CAST(20 AS INTEGER) FROM yellow_trips GROUP BY 1
UNION ALL
SELECT source_file, count(*), CAST(21 AS INTEGER) FROM green_trips GROUP BY 1
ORDER BY 1"""


def preview_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Five rows of the yellow trip table as stored."""
    return profiling.preview(TripFolder(spark, folder).stored(YELLOW))


def schema_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The layout exploration as one table: for yellow 2022 against the later
    layout, and green 2023 against green 2025, every column's presence, row
    counts and null and NaN counts with the resulting missing-value form."""
    f = TripFolder(spark, folder)
    green = with_source_month(f.stored(GREEN))
    year = profiling.file_year(green)
    yellow = profiling.compare_layouts(
        "yellow 2022 vs 2023-2025", f.stored(YELLOW_2022), f.stored(YELLOW)
    )
    greens = profiling.compare_layouts(
        "green 2023 vs 2025", green.where(year == 2023), green.where(year == 2025)
    )
    return yellow.unionByName(greens).orderBy("comparison", "column")
