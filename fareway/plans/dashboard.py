"""Every dashboard answer for one month selection, from one pass over the trips.

The selected fact rows are aggregated once into a cube of
(pickup date, pickup hour, pickup zone) cells holding the additive parts of
every figure: trip counts, revenue, duration sums, incident counts and
cost-per-mile sums.  The cube is checkpointed to the shared checkpoint folder
and each section is a small aggregate over it.  Its size is bounded by
days x 24 x zones, whatever the number of trips, and a hot zone or day is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.labels import (
    UNKNOWN_BOROUGH,
    UNKNOWN_ZONE,
    zone_label,
)
from fareway.functions.timecols import duration_minutes, pickup_date, pickup_hour
from fareway.functions.trips import cost_per_mile, incident_flag
from fareway.operators.analytics import (
    TOP_ZONES,
    label_zone_revenue,
    revenue_order,
    select_months,
    top_k,
)
from fareway.schema import DROPOFF, PICKUP
from fareway.session import shared_dir

# Report sections, in the order the dashboard shows them.
SECTIONS = [
    "period",
    "daily_trips",
    "top_zones",
    "avg_trip_minutes",
    "incidence_rate",
    "cost_per_mile_by_hour",
]


def dashboard_cube(fact: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Additive measures per (date, hour, pickup zone) of the selected trips."""
    sel = select_months(fact, months)
    minutes = duration_minutes(PICKUP, DROPOFF)
    eligible = (F.col("trip_distance") > 0) & (F.col("total_amount") > 0)
    ratio = F.when(eligible, cost_per_mile("total_amount", "trip_distance"))
    return sel.groupBy(
        pickup_date(PICKUP).alias("date"),
        pickup_hour(PICKUP).alias("hour_of_day"),
        "pulocationid",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum(minutes).alias("minutes_sum"),
        F.count(minutes).alias("minutes_n"),
        F.sum(incident_flag()).alias("incidents"),
        F.sum(ratio).alias("cpm_sum"),
        F.count(ratio).alias("cpm_n"),
    )


def dashboard_sections(
    fact: DataFrame,
    zones: DataFrame | None,
    months: Iterable[str] | None = None,
    k: int = TOP_ZONES,
) -> dict[str, DataFrame]:
    """Every dashboard answer as its own DataFrame, all from one checkpointed cube.

    Keys and columns follow the single-question functions:
    ``period`` (min_date, max_date, total_trips), ``daily_trips`` (date,
    trips), ``top_zones`` (location_id, zone_name, borough, total_revenue,
    zone_label; placeholder labels when ``zones`` is None),
    ``avg_trip_minutes`` (avg_minutes), ``incidence_rate`` (incidence_rate) and
    ``cost_per_mile_by_hour`` (hour_of_day, avg_cost_per_mile).
    """
    shared_dir(fact.sparkSession)
    cube = dashboard_cube(fact, months).checkpoint(eager=True)

    totals = cube.agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.try_divide(F.sum("minutes_sum"), F.sum("minutes_n")).alias("avg_minutes"),
        F.try_divide(F.sum("incidents") * F.lit(100.0), F.sum("trips")).alias("incidence_rate"),
    )
    daily = cube.groupBy("date").agg(F.sum("trips").alias("trips")).orderBy("date")
    hourly = (
        cube.where(F.col("cpm_n") > 0)
        .groupBy("hour_of_day")
        .agg((F.sum("cpm_sum") / F.sum("cpm_n")).alias("avg_cost_per_mile"))
        .orderBy("hour_of_day")
    )
    by_zone = cube.groupBy("pulocationid").agg(F.sum("revenue").alias("_revenue"))
    if zones is not None:
        labelled = label_zone_revenue(by_zone, zones, [])
    else:
        labelled = by_zone.select(
            F.col("pulocationid").alias("location_id"),
            F.lit(UNKNOWN_ZONE).alias("zone_name"),
            F.lit(UNKNOWN_BOROUGH).alias("borough"),
            F.col("_revenue").alias("total_revenue"),
        )
    top = top_k(labelled, k).withColumn("zone_label", zone_label("zone_name", "location_id"))
    return {
        "period": totals.select("min_date", "max_date", "total_trips"),
        "daily_trips": daily,
        "top_zones": top,
        "avg_trip_minutes": totals.select("avg_minutes"),
        "incidence_rate": totals.select("incidence_rate"),
        "cost_per_mile_by_hour": hourly,
    }


def dashboard_report(
    fact: DataFrame,
    zones: DataFrame | None,
    months: Iterable[str] | None = None,
    k: int = TOP_ZONES,
) -> DataFrame:
    """The period summary and the five questions as one long table.

    Built from ``dashboard_sections``.  Columns: section, rank (position in a
    ranked section: top zones 1 to k, hours 1 to 24; daily rows sort by their
    ISO date), item (date, hour, zone id or figure name), label (display
    text), borough, value.
    """
    parts = dashboard_sections(fact, zones, months, k)
    null_str = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    null_dbl = F.lit(None).cast("double")

    def row(section, rank, item, label, borough, value):
        return F.struct(
            F.lit(section).alias("section"),
            rank.alias("rank"),
            item.alias("item"),
            label.alias("label"),
            borough.alias("borough"),
            value.alias("value"),
        )

    period = parts["period"].select(
        F.inline(
            F.array(
                row("period", F.lit(1), F.lit("min_date"), F.col("min_date").cast("string"),
                    null_str, null_dbl),
                row("period", F.lit(2), F.lit("max_date"), F.col("max_date").cast("string"),
                    null_str, null_dbl),
                row("period", F.lit(3), F.lit("total_trips"), F.format_number("total_trips", 0),
                    null_str, F.col("total_trips").cast("double")),
            )
        )
    )
    minutes = parts["avg_trip_minutes"].select(
        F.inline(F.array(row("avg_trip_minutes", F.lit(1), F.lit("avg_minutes"), null_str,
                             null_str, F.col("avg_minutes"))))
    )
    rate = parts["incidence_rate"].select(
        F.inline(F.array(row("incidence_rate", F.lit(1), F.lit("incidence_rate"), null_str,
                             null_str, F.col("incidence_rate"))))
    )
    daily = parts["daily_trips"].select(
        F.inline(F.array(row("daily_trips", null_int, F.col("date").cast("string"), null_str,
                             null_str, F.col("trips").cast("double"))))
    )
    hourly = parts["cost_per_mile_by_hour"].select(
        F.inline(F.array(row("cost_per_mile_by_hour", F.col("hour_of_day") + 1,
                             F.col("hour_of_day").cast("string"), null_str, null_str,
                             F.col("avg_cost_per_mile"))))
    )
    ranked = parts["top_zones"].withColumn(
        "_rank",
        F.row_number().over(Window.orderBy(*revenue_order())),
    )
    top = ranked.select(
        F.inline(F.array(row("top_zones", F.col("_rank"), F.col("location_id").cast("string"),
                             F.col("zone_label"), F.col("borough"), F.col("total_revenue"))))
    )

    report = (
        period.unionByName(daily)
        .unionByName(top)
        .unionByName(minutes)
        .unionByName(rate)
        .unionByName(hourly)
    )
    section_order = F.when(F.col("section") == "period", 0)
    for i, name in enumerate(SECTIONS[1:], start=1):
        section_order = section_order.when(F.col("section") == name, i)
    return report.orderBy(section_order, "rank", "item")


def top_zones(warehouse, months: Iterable[str] | None = None, k: int = TOP_ZONES) -> DataFrame:
    """The dashboard's top pickup zones from a warehouse, with chart labels.

    Labels come from ``dim_taxi_zone``; only when that table does not exist
    are placeholder labels used.  Any other failure is raised, not hidden.
    """
    from fareway.operators import analytics

    fact = warehouse.fact()
    zones = warehouse.zones()
    if zones is None:
        top = analytics.top_zones_fallback(fact, months, k)
    else:
        top = analytics.top_zones_by_revenue(fact, zones, months, k)
    return analytics.with_zone_label(top)
