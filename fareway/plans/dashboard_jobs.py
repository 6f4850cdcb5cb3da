"""The dashboard's questions as named jobs over a folder of raw trip tables.

Each job takes ``(spark, folder)``, builds fact rows from ``yellow_trips`` on
the fly (clean, then shape, in one narrow stage over the scan) and answers
its question under an optional month selection.  Against a loaded warehouse
the same operators run on ``Warehouse.fact()``, where the month selection
prunes ``pickup_month`` partitions.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over the raw
tables, for comparison in tests.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fareway.functions.months import validate_months
from fareway.operators import analytics, demand, fleets
from fareway.operators.joins import enrich_pickup_zone
from fareway.operators.model import PAYMENT_TYPES, RATE_CODES, payment_type_dim, ratecode_dim
from fareway.plans.dashboard import dashboard_report as _dashboard_report
from fareway.plans.result_sql import FACT_CTE, KEEP_SQL, ZONES_SQL, raw_sql
from fareway.sources.folder import GREEN, YELLOW, TripFolder

Months = Iterable[str] | None


def _selected(spark: SparkSession, folder: str, months: Months = None):
    """Fact rows of the selected months of the folder's yellow trips, and the months.

    A bad selection fails before any Spark job runs.
    """
    chosen = validate_months(months)
    return TripFolder(spark, folder).fact(months=chosen), chosen


def _selected_with_zones(spark: SparkSession, folder: str, months: Months = None):
    fact, chosen = _selected(spark, folder, months)
    return fact, TripFolder(spark, folder).zones(), chosen


def available_months(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup months present in the fact rows, for the month filter."""
    return analytics.available_months(TripFolder(spark, folder).fact())


AVAILABLE_MONTHS_SQL = FACT_CTE + "SELECT DISTINCT pickup_month AS month FROM fact ORDER BY month"


def period_summary(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """First and last pickup date and trip count of the selected months."""
    return analytics.period_summary(*_selected(spark, folder, months))


PERIOD_SUMMARY_SQL = FACT_CTE + """
SELECT min(CAST(tpep_pickup_datetime AS DATE)) AS min_date,
       max(CAST(tpep_pickup_datetime AS DATE)) AS max_date,
       count(*) AS total_trips
FROM fact"""


def daily_trips(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Trips per pickup date of the selected months."""
    return analytics.daily_trips(*_selected(spark, folder, months))


DAILY_TRIPS_SQL = FACT_CTE + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS trips
FROM fact GROUP BY 1 ORDER BY 1"""


def avg_trip_minutes(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Mean trip duration in minutes of the selected months."""
    return analytics.avg_trip_minutes(*_selected(spark, folder, months))


_MINUTES = (
    "date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0::DOUBLE"
)

AVG_TRIP_MINUTES_SQL = FACT_CTE + f"SELECT avg({_MINUTES}) AS avg_minutes FROM fact"


def zone_flows(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Trips, revenue and mean duration between every pair of zones."""
    return analytics.zone_flows(*_selected(spark, folder, months))


ZONE_FLOWS_SQL = FACT_CTE + f"""
SELECT pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, count(*) AS trips,
       sum(total_amount) AS total_revenue, avg({_MINUTES}) AS avg_minutes
FROM fact GROUP BY 1, 2"""


def incidence_rate(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Percentage of selected trips that are incidents."""
    return analytics.incidence_rate(*_selected(spark, folder, months))


_INCIDENT = (
    "CASE WHEN payment_type_id = 4 OR fare_amount <= 0 "
    "OR (payment_type_id = 1 AND tip_amount = 0) THEN 1 ELSE 0 END"
)
_RATE = f"sum({_INCIDENT}) * 100.0::DOUBLE / nullif(count(*), 0)"

INCIDENCE_RATE_SQL = FACT_CTE + f"SELECT {_RATE} AS incidence_rate FROM fact"


def cost_per_mile_by_hour(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Mean per-trip cost per mile for each pickup hour."""
    return analytics.cost_per_mile_by_hour(*_selected(spark, folder, months))


COST_PER_MILE_BY_HOUR_SQL = FACT_CTE + """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
       avg(total_amount / nullif(trip_distance, 0)) AS avg_cost_per_mile
FROM fact WHERE trip_distance > 0 AND total_amount > 0
GROUP BY 1 ORDER BY 1"""


def kpi_summary(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Period, trip count, mean duration and incidence rate in one row."""
    return analytics.kpi_summary(*_selected(spark, folder, months))


KPI_SUMMARY_SQL = FACT_CTE + f"""
SELECT min(CAST(tpep_pickup_datetime AS DATE)) AS min_date,
       max(CAST(tpep_pickup_datetime AS DATE)) AS max_date,
       count(*) AS total_trips,
       avg({_MINUTES}) AS avg_minutes,
       {_RATE} AS incidence_rate
FROM fact"""


def monthly_kpis(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Trip count, mean duration and incidence rate of each selected month."""
    return analytics.monthly_kpis(*_selected(spark, folder, months))


MONTHLY_KPIS_SQL = FACT_CTE + f"""
SELECT pickup_month AS month, count(*) AS total_trips,
       avg({_MINUTES}) AS avg_minutes, {_RATE} AS incidence_rate
FROM fact GROUP BY 1 ORDER BY 1"""


def formatted_kpis(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Trip count, mean duration and incidence rate as display text."""
    return analytics.formatted_kpis(*_selected(spark, folder, months))


FORMATTED_KPIS_SQL = FACT_CTE + f"""
SELECT format('{{:,}}', count(*)) AS trips_text,
       format('{{:.2f}}', avg({_MINUTES})) || ' min' AS minutes_text,
       format('{{:.2f}}', {_RATE}) || '%' AS rate_text
FROM fact"""


def zone_revenue(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Revenue of every pickup zone label group, largest first."""
    fact, zones, months = _selected_with_zones(spark, folder, months)
    return analytics.zone_revenue(fact, zones, months)


_ZONE_GROUPS = """
SELECT f.pulocationid AS location_id,
       coalesce(z.zone_name, 'Zona desconocida') AS zone_name,
       coalesce(z.borough, 'N/A') AS borough,
       sum(f.total_amount) AS total_revenue
FROM fact f LEFT JOIN zones z ON z.location_id = f.pulocationid
GROUP BY f.pulocationid, z.zone_name, z.borough"""

ZONE_REVENUE_SQL = FACT_CTE + _ZONE_GROUPS + " ORDER BY total_revenue DESC, location_id"


def top_zones_by_revenue(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """The ten pickup zone label groups with the largest revenue."""
    fact, zones, months = _selected_with_zones(spark, folder, months)
    return analytics.top_zones_by_revenue(fact, zones, months)


TOP_ZONES_BY_REVENUE_SQL = (
    FACT_CTE
    + _ZONE_GROUPS
    + " ORDER BY total_revenue DESC, location_id, zone_name, borough LIMIT 10"
)


def top_zones_labeled(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """The top ten revenue zones with the chart label 'zone name (id)'."""
    fact, zones, months = _selected_with_zones(spark, folder, months)
    return analytics.with_zone_label(analytics.top_zones_by_revenue(fact, zones, months))


TOP_ZONES_LABELED_SQL = FACT_CTE + f"""
SELECT *, zone_name || ' (' || CAST(location_id AS VARCHAR) || ')' AS zone_label
FROM ({_ZONE_GROUPS}) g
ORDER BY total_revenue DESC, location_id, zone_name, borough LIMIT 10"""


def top_zones_fallback(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Top ten pickup zones by revenue with placeholder labels, for when no
    zone dimension exists."""
    return analytics.top_zones_fallback(*_selected(spark, folder, months))


TOP_ZONES_FALLBACK_SQL = FACT_CTE + """
SELECT pulocationid AS location_id, sum(total_amount) AS total_revenue,
       'Zona desconocida' AS zone_name, 'N/A' AS borough
FROM fact GROUP BY pulocationid
ORDER BY total_revenue DESC, location_id LIMIT 10"""


def top_zones_by_month(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """The ten highest-revenue pickup zone label groups of every month."""
    fact, zones, months = _selected_with_zones(spark, folder, months)
    return analytics.top_zones_by_month(fact, zones, months)


TOP_ZONES_BY_MONTH_SQL = FACT_CTE + """
SELECT month, CAST(rank AS INTEGER) AS rank, location_id, zone_name, borough, total_revenue
FROM (
  SELECT f.pickup_month AS month, f.pulocationid AS location_id,
         coalesce(z.zone_name, 'Zona desconocida') AS zone_name,
         coalesce(z.borough, 'N/A') AS borough,
         sum(f.total_amount) AS total_revenue,
         row_number() OVER (PARTITION BY f.pickup_month ORDER BY sum(f.total_amount) DESC,
                            f.pulocationid, coalesce(z.zone_name, 'Zona desconocida'),
                            coalesce(z.borough, 'N/A')) AS rank
  FROM fact f LEFT JOIN zones z ON z.location_id = f.pulocationid
  GROUP BY f.pickup_month, f.pulocationid, z.zone_name, z.borough
) t
WHERE rank <= 10 ORDER BY month, rank"""


def trips_with_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips with their pickup zone's labels; unknown zones kept."""
    f = TripFolder(spark, folder)
    return enrich_pickup_zone(f.fact(), f.zones())


TRIPS_WITH_PICKUP_ZONE_SQL = FACT_CTE + """
SELECT f.*, z.borough, z.zone_name, z.service_zone
FROM fact f LEFT JOIN zones z ON z.location_id = f.pulocationid"""


def dashboard_report(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """The period summary and the five dashboard questions in one run."""
    fact, zones, months = _selected_with_zones(spark, folder, months)
    return _dashboard_report(fact, zones, months)


def payment_type_summary(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Trips, revenue and mean tip per payment type, labelled from dim_payment_type."""
    fact, months = _selected(spark, folder, months)
    return analytics.payment_type_summary(fact, payment_type_dim(spark), months)


_PAYMENT_VALUES = ", ".join(f"({code}, '{text}')" for code, text in PAYMENT_TYPES)

PAYMENT_TYPE_SUMMARY_SQL = FACT_CTE.rstrip("\n") + f""",
payments(payment_type_id, payment_description) AS (VALUES {_PAYMENT_VALUES})
SELECT f.payment_type_id, p.payment_description, f.trips, f.total_revenue, f.avg_tip
FROM (SELECT payment_type_id, count(*) AS trips, sum(total_amount) AS total_revenue,
             avg(tip_amount) AS avg_tip
      FROM fact GROUP BY payment_type_id) f
LEFT JOIN payments p ON p.payment_type_id = f.payment_type_id
ORDER BY 1"""


def ratecode_summary(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """Trips, revenue and mean distance per rate code, labelled from dim_ratecode."""
    fact, months = _selected(spark, folder, months)
    return analytics.ratecode_summary(fact, ratecode_dim(spark), months)


_RATE_VALUES = ", ".join(f"({code!r}::DOUBLE, '{text}')" for code, text in RATE_CODES)

RATECODE_SUMMARY_SQL = FACT_CTE.rstrip("\n") + f""",
rates(ratecode_id, ratecode_description) AS (VALUES {_RATE_VALUES})
SELECT f.ratecode_id, r.ratecode_description, f.trips, f.total_revenue, f.avg_distance
FROM (SELECT ratecode_id, count(*) AS trips, sum(total_amount) AS total_revenue,
             avg(trip_distance) AS avg_distance
      FROM fact GROUP BY ratecode_id) f
LEFT JOIN rates r ON r.ratecode_id = f.ratecode_id
ORDER BY 1 NULLS LAST"""


def _clean_fleets(f: TripFolder) -> DataFrame:
    tables = {"yellow": YELLOW, "green": GREEN}
    trips = [fleets.fleet_trips(f.stored(table), fleet) for fleet, table in tables.items()]
    return fleets.union_fleets(map(fleets.clean_fleet_trips, trips))


def fleet_share_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue of yellow and green taxis by pickup zone."""
    f = TripFolder(spark, folder)
    return fleets.fleet_share_by_zone(_clean_fleets(f), f.zones())


_GREEN_AS_YELLOW = (
    "SELECT * RENAME (lpep_pickup_datetime AS tpep_pickup_datetime, lpep_dropoff_datetime AS tpep_dropoff_datetime) "
    f"FROM ({raw_sql('green_trips')}) g"
)

FLEET_SHARE_BY_ZONE_SQL = f"""
WITH zones AS ({ZONES_SQL}), trips AS (
  SELECT 'yellow' AS fleet, PULocationID, total_amount FROM ({raw_sql('yellow_trips')}) y WHERE {KEEP_SQL}
  UNION ALL SELECT 'green', PULocationID, total_amount FROM ({_GREEN_AS_YELLOW}) g WHERE {KEEP_SQL})
SELECT PULocationID AS location_id, coalesce(z.zone_name, 'Zona desconocida') AS zone_name,
  coalesce(z.borough, 'N/A') AS borough,
  count(*) FILTER (WHERE fleet = 'yellow') AS yellow_trips, count(*) FILTER (WHERE fleet = 'green') AS green_trips,
  coalesce(sum(total_amount) FILTER (WHERE fleet = 'yellow'), 0) AS yellow_revenue,
  coalesce(sum(total_amount) FILTER (WHERE fleet = 'green'), 0) AS green_revenue,
  100.0 * count(*) FILTER (WHERE fleet = 'green') / count(*) AS green_share
FROM trips LEFT JOIN zones z ON z.location_id = PULocationID
GROUP BY PULocationID, z.zone_name, z.borough"""


def peak_cabs_by_hour(spark: SparkSession, folder: str, months: Months = None) -> DataFrame:
    """How many cabs the trips of each hour kept busy at once."""
    return demand.peak_cabs_by_hour(*_selected(spark, folder, months))


PEAK_CABS_BY_HOUR_SQL = FACT_CTE + """,
touched AS (
  SELECT unnest(range(date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start,
         tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
  FROM fact),
moves AS (
  SELECT hour_start, greatest(pickup, hour_start) AS moment, 1 AS change FROM touched
  UNION ALL SELECT hour_start, dropoff, -1 FROM touched WHERE dropoff < hour_start + INTERVAL 1 HOUR),
running AS (SELECT hour_start, change, sum(change) OVER (PARTITION BY hour_start ORDER BY moment, change) AS under_way FROM moves)
SELECT hour_start, count(*) FILTER (WHERE change = 1) AS trips_under_way, CAST(max(under_way) AS BIGINT) AS peak_trips
FROM running GROUP BY hour_start"""


def forecast_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """The latest month's trips per date, hour and pickup zone, as forecast and as they happened."""
    return demand.forecast_zone_demand(TripFolder(spark, folder).fact())
