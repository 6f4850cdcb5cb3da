"""Builders of plain-SQL statements of the cleaning, fact and zone rules.

The SQL statement of each job's result is assembled from these pieces.  The
statements are written for DuckDB over the raw tables registered as views
under their dataset names, and state each result independently of the Spark
code, for comparison in tests.
"""

from __future__ import annotations

from fareway.sources.zones import MISSING_VALUE_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_VALUE_TOKENS)


def is_nan(expr: str) -> str:
    """NaN test by text form: DuckDB folds ``isnan`` of a Parquet column to
    false from the file's statistics, which leave NaN out."""
    return f"(CAST({expr} AS VARCHAR) IN ('nan', '-nan'))"


def nan_null(expr: str) -> str:
    return f"CASE WHEN {is_nan(expr)} THEN NULL ELSE {expr} END"


def _token_null(expr: str) -> str:
    return f"CASE WHEN {expr} IN ({_TOKENS}) THEN NULL ELSE {expr} END"


def raw_sql(table: str) -> str:
    """Raw rows of ``table`` with ``source_month`` from the file name."""
    return (
        f"SELECT *, regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})\\.parquet', 1) "
        f"AS source_month FROM {table}"
    )


# Rule conditions over raw columns, in cleaning order.
RULES_SQL = [
    ("null_required", f"passenger_count IS NOT NULL AND NOT {is_nan('passenger_count')} "
     "AND tpep_pickup_datetime IS NOT NULL"),
    ("distance", f"trip_distance > 0 AND NOT {is_nan('trip_distance')}"),
    ("fare", f"fare_amount > 0 AND NOT {is_nan('fare_amount')}"),
    ("total", f"total_amount > 0 AND NOT {is_nan('total_amount')}"),
    ("duration", "tpep_dropoff_datetime IS NOT NULL AND date_diff('microsecond', "
     "tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 60000000 AND 36000000000"),
    ("month", "strftime(tpep_pickup_datetime, '%Y-%m') = source_month"),
]


def rule_ok(i: int) -> str:
    """Rule ``i`` (0-based) as a condition that is never null."""
    return f"coalesce(({RULES_SQL[i][1]}), false)"


KEEP_SQL = " AND ".join(rule_ok(i) for i in range(len(RULES_SQL)))


def fact_sql(table: str, airport_fee: str = "airport_fee") -> str:
    """Fact rows of one raw trip table, as the load writes them."""
    return f"""
SELECT
  CAST(vendorid AS INTEGER) AS vendorid,
  date_trunc('second', tpep_pickup_datetime) AS tpep_pickup_datetime,
  date_trunc('second', tpep_dropoff_datetime) AS tpep_dropoff_datetime,
  CAST(passenger_count AS DOUBLE) AS passenger_count,
  trip_distance,
  {nan_null('ratecodeid')} AS ratecode_id,
  CAST(pulocationid AS INTEGER) AS pulocationid,
  CAST(dolocationid AS INTEGER) AS dolocationid,
  CAST(payment_type AS BIGINT) AS payment_type_id,
  fare_amount,
  {nan_null('tip_amount')} AS tip_amount,
  {nan_null('tolls_amount')} AS tolls_amount,
  total_amount,
  coalesce({nan_null('congestion_surcharge')}, 0) AS congestion_surcharge,
  coalesce({nan_null(airport_fee)}, 0) AS airport_fee,
  strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month
FROM ({raw_sql(table)}) raw
WHERE {KEEP_SQL}"""


ZONES_SQL = f"""
SELECT CAST(LocationID AS INTEGER) AS location_id,
  {_token_null('Borough')} AS borough,
  {_token_null('Zone')} AS zone_name,
  {_token_null('service_zone')} AS service_zone
FROM zone_lookup"""

# Fact rows of yellow_trips and the zone dimension, as common table expressions.
FACT_CTE = f"WITH fact AS ({fact_sql('yellow_trips', 'Airport_fee')}), zones AS ({ZONES_SQL})\n"
