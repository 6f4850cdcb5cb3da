"""Loading and maintenance of the warehouse as named jobs.

Each job takes ``(spark, folder)`` with the raw trip tables, runs against a
new warehouse database in its own folder under the shared work folder
(``spark.checkpoint.dir``), and returns the table it changed, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.checks import undescribed_keys
from fareway.operators.cleaning import clean_trips
from fareway.operators.fleets import fleet_trips
from fareway.operators.model import fact_rows, payment_type_dim, ratecode_dim
from fareway.plans.backfill import TableMonthSource
from fareway.plans.backfill import backfill_year as _backfill_year
from fareway.plans.result_sql import (
    FACT_CTE,
    KEEP_SQL,
    RULES_SQL,
    ZONES_SQL,
    fact_sql,
    nan_null,
    raw_sql,
    rule_ok,
)
from fareway.plans.warehouse import Warehouse, export_fact_csv as _export_fact_csv, read_fact_csv
from fareway.session import new_work_dir
from fareway.sources.folder import GREEN, YELLOW, YELLOW_2022, TripFolder
from fareway.sources.trips import read_trip_table, union_trip_layouts, with_source_month
from fareway.streaming.ingest import stream_trip_files_to_fact as _stream_to_fact


def clean_month(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every monthly file against its own month and stage the survivors."""
    wh = Warehouse.scratch(spark, "clean")
    wh.stage_clean(TripFolder(spark, folder).trips())
    return wh.stage()


_STAGE_COLUMNS = f"""
  CAST(VendorID AS INTEGER) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
  passenger_count, trip_distance, {nan_null('RatecodeID')} AS ratecodeid, store_and_fwd_flag,
  CAST(PULocationID AS INTEGER) AS pulocationid, CAST(DOLocationID AS INTEGER) AS dolocationid,
  CAST(payment_type AS BIGINT) AS payment_type, fare_amount, {nan_null('extra')} AS extra,
  {nan_null('mta_tax')} AS mta_tax, {nan_null('tip_amount')} AS tip_amount,
  {nan_null('tolls_amount')} AS tolls_amount,
  {nan_null('improvement_surcharge')} AS improvement_surcharge, total_amount,
  coalesce({nan_null('congestion_surcharge')}, 0) AS congestion_surcharge,
  coalesce({nan_null('Airport_fee')}, 0) AS airport_fee,
  coalesce({nan_null('cbd_congestion_fee')}, 0) AS cbd_congestion_fee,
  source_file, source_month"""

CLEAN_MONTH_SQL = f"SELECT {_STAGE_COLUMNS} FROM ({raw_sql('yellow_trips')}) raw WHERE {KEEP_SQL}"


def cleaning_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write every raw trip cleaning drops, with the first rule it fails, apart
    from the clean stage."""
    wh = Warehouse.scratch(spark, "rejects")
    wh.stage_clean(TripFolder(spark, folder).trips(), with_rejects=True, with_stage=False)
    return wh.rejects()


_FIRST_FAILED = "CASE " + " ".join(
    f"WHEN NOT {rule_ok(i)} THEN '{name}'" for i, (name, _) in enumerate(RULES_SQL)
) + " END"

CLEANING_REJECTS_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
  passenger_count, trip_distance, RatecodeID AS ratecodeid, store_and_fwd_flag,
  CAST(PULocationID AS INTEGER) AS pulocationid, CAST(DOLocationID AS INTEGER) AS dolocationid,
  CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
  Airport_fee AS airport_fee, cbd_congestion_fee, source_file, source_month,
  {_FIRST_FAILED} AS reject_rule
FROM ({raw_sql('yellow_trips')}) raw
WHERE NOT ({KEEP_SQL})"""


def _loaded(spark: SparkSession, folder: str, label: str) -> tuple[Warehouse, TripFolder]:
    wh = Warehouse.scratch(spark, label)
    f = TripFolder(spark, folder)
    wh.load_star(clean_trips(f.trips()), mode="replace")
    return wh, f


def load_star_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Load every cleaned month into ``fact_trips``, replacing earlier contents,
    and write the static dimensions."""
    wh, _ = _loaded(spark, folder, "load")
    return wh.fact()


LOAD_STAR_REPLACE_SQL = FACT_CTE + "SELECT * FROM fact"


APPEND_MONTH = "2025-01"


def load_star_append(spark: SparkSession, folder: str, month: str = APPEND_MONTH) -> DataFrame:
    """Load everything, then append one month's fact rows again: no
    deduplication, so that month's rows double."""
    wh, f = _loaded(spark, folder, "append")
    again = clean_trips(f.trips().where(F.col("source_month") == month))
    wh.load_star(again, mode="append", create_dimensions=False)
    return wh.fact()


LOAD_STAR_APPEND_SQL = FACT_CTE + (
    f"SELECT * FROM fact UNION ALL SELECT * FROM fact WHERE pickup_month = '{APPEND_MONTH}'"
)


BACKFILL_YEAR = 2024


def backfill_year(spark: SparkSession, folder: str, year: int = BACKFILL_YEAR) -> DataFrame:
    """Clean and load the twelve months of a year, skipping months that fail;
    one outcome row per month."""
    wh = Warehouse.scratch(spark, "backfill")
    f = TripFolder(spark, folder)
    raw = read_trip_table(spark, f.path(YELLOW))
    return _backfill_year(wh, year, TableMonthSource(raw), zones=f.zones())


def load_zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the zone lookup and replace ``dim_taxi_zone`` with it."""
    wh = Warehouse.scratch(spark, "zones")
    wh.load_zones(TripFolder(spark, folder).zones())
    return wh.table(Warehouse.ZONES)


LOAD_ZONE_DIMENSION_SQL = ZONES_SQL


def _multi_year_fact_rows(f: TripFolder) -> DataFrame:
    raw = union_trip_layouts(
        [with_source_month(f.trips(YELLOW_2022)), with_source_month(f.trips(YELLOW))]
    )
    return fact_rows(clean_trips(raw))


def multi_year_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Load trips of the 2022 layout and the later layout into one fact table."""
    wh = Warehouse.scratch(spark, "multiyear")
    f = TripFolder(spark, folder)
    wh.write_static_dimensions()
    wh.load_fact(_multi_year_fact_rows(f), "replace")
    return wh.fact()


MULTI_YEAR_FACT_SQL = (
    f"SELECT * FROM ({fact_sql('yellow_trips_2022')}) a "
    f"UNION ALL SELECT * FROM ({fact_sql('yellow_trips', 'Airport_fee')}) b"
)

DELETE_YEAR = 2022


def delete_fact_year(spark: SparkSession, folder: str, year: int = DELETE_YEAR) -> DataFrame:
    """Starting from the multi-year fact table, remove one pickup year in place."""
    wh = Warehouse.scratch(spark, "delete")
    f = TripFolder(spark, folder)
    wh.load_fact(_multi_year_fact_rows(f), "replace")
    wh.delete_year(year)
    return wh.fact()


DELETE_FACT_YEAR_SQL = (
    f"SELECT * FROM ({MULTI_YEAR_FACT_SQL}) m WHERE pickup_month NOT LIKE '{DELETE_YEAR}-%'"
)


def cluster_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the loaded fact table clustered by pickup time, zone, payment
    type and rate code; the rows stay the same."""
    wh, _ = _loaded(spark, folder, "cluster")
    wh.cluster_fact()
    return wh.fact()


CLUSTER_FACT_TABLE_SQL = FACT_CTE + "SELECT * FROM fact"


def export_fact_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the fact rows as header-less CSV files, then read them back."""
    out = new_work_dir(spark, "csv") + "/fact_trips_csv"
    _export_fact_csv(TripFolder(spark, folder).fact(), out)
    return read_fact_csv(spark, out)


EXPORT_FACT_CSV_SQL = FACT_CTE + "SELECT * EXCLUDE (pickup_month) FROM fact"


def stream_trip_files_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed yellow trip files as a stream into ``fact_trips``."""
    checkpoint = new_work_dir(spark, "stream")
    # A pattern matches the table as one file and as a folder of files; a plain path must be a folder.
    landing = TripFolder(spark, folder).path(f"{{{YELLOW}}}")
    return _stream_to_fact(Warehouse.scratch(spark, "stream"), landing, checkpoint)


STREAM_TRIP_FILES_TO_FACT_SQL = FACT_CTE + "SELECT * FROM fact"


def reset_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the loaded fact table and dimensions; one outcome row per table."""
    wh, f = _loaded(spark, folder, "reset")
    wh.load_zones(f.zones())
    return wh.reset()


RESET_TABLES_SQL = FACT_CTE + """
SELECT 'fact_trips' AS table_name, count(*) AS rows_dropped, false AS exists_after FROM fact
UNION ALL SELECT 'dim_taxi_zone', count(*), false FROM zones
UNION ALL VALUES ('dim_payment_type', 6, false), ('dim_ratecode', 6, false)"""


def star_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys that no dimension row or more than one describes."""
    f = TripFolder(spark, folder)
    zones = (f.zones(), "location_id")
    return undescribed_keys(
        f.fact(),
        {
            "payment_type_id": (payment_type_dim(spark), "payment_type_id"),
            "ratecode_id": (ratecode_dim(spark), "ratecode_id"),
            "pulocationid": zones,
            "dolocationid": zones,
        },
    )


_KEY_CHECK = """
SELECT '{column}' AS fact_column, CAST(f.{column} AS DOUBLE) AS key_value,
       (SELECT count(*) FROM {dimension} d WHERE d.{key} = f.{column}) AS dimension_rows,
       f.trips, f.total_revenue
FROM (SELECT {column}, count(*) AS trips, sum(total_amount) AS total_revenue FROM fact GROUP BY 1) f"""

STAR_KEY_CHECK_SQL = (
    FACT_CTE
    + "SELECT * FROM ("
    + " UNION ALL ".join(
        _KEY_CHECK.format(column=column, dimension=dimension, key=key)
        for column, dimension, key in (
            ("payment_type_id", "range(1, 7)", "range"),
            ("ratecode_id", "range(1, 7)", "range"),
            ("pulocationid", "zones", "location_id"),
            ("dolocationid", "zones", "location_id"),
        )
    )
    + ") k WHERE dimension_rows <> 1"
)


def stage_all_fleets(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the cleaned trips of yellow and green taxis in every layout, with all their columns."""
    f = TripFolder(spark, folder)
    layouts = {YELLOW_2022: "yellow", YELLOW: "yellow", GREEN: "green"}
    return Warehouse.scratch(spark, "fleets").stage_fleets([fleet_trips(f.stored(t), fleet) for t, fleet in layouts.items()])


def _fleet_stage_sql(table: str, fleet: str) -> str:
    """Staged rows of one trip table; ``own`` holds the columns that only some tables have."""
    own = {"ehail_fee": "NULL", "trip_type": "NULL", "airport_fee": "NULL", "cbd_congestion_fee": "NULL"}
    times = "tpep"
    if fleet == "green":
        own |= {"ehail_fee": nan_null("ehail_fee"), "trip_type": nan_null("trip_type")}
        times = "lpep"
    else:
        own["airport_fee"] = f"coalesce({nan_null('airport_fee')}, 0)"
    if table != "yellow_trips_2022":
        own["cbd_congestion_fee"] = f"coalesce({nan_null('cbd_congestion_fee')}, 0)"
    plain = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]
    return f"""
SELECT '{fleet}' AS fleet, CAST(VendorID AS BIGINT) AS vendorid, tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
  {nan_null('RatecodeID')} AS ratecodeid, store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS pulocationid,
  CAST(DOLocationID AS BIGINT) AS dolocationid, CAST(payment_type AS DOUBLE) AS payment_type,
  {', '.join(f'{nan_null(c)} AS {c}' for c in plain)}, CAST({own['ehail_fee']} AS DOUBLE) AS ehail_fee,
  {nan_null('improvement_surcharge')} AS improvement_surcharge, total_amount, CAST({own['trip_type']} AS DOUBLE) AS trip_type,
  coalesce({nan_null('congestion_surcharge')}, 0) AS congestion_surcharge, CAST({own['airport_fee']} AS DOUBLE) AS airport_fee,
  CAST({own['cbd_congestion_fee']} AS DOUBLE) AS cbd_congestion_fee, source_file, source_month
FROM (SELECT * RENAME ({times}_pickup_datetime AS tpep_pickup_datetime, {times}_dropoff_datetime AS tpep_dropoff_datetime)
      FROM ({raw_sql(table)}) r) raw
WHERE {KEEP_SQL}"""


STAGE_ALL_FLEETS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_fleet_stage_sql(table, fleet)}) {table}"
    for table, fleet in (("yellow_trips_2022", "yellow"), ("yellow_trips", "yellow"), ("green_trips", "green"))
)
