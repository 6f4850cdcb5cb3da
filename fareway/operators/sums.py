"""Small monthly sums of trips, and the dashboard's figures from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.functions.months import validate_months
from fareway.functions.timecols import duration_minutes, pickup_hour
from fareway.functions.trips import cost_per_mile, incident_flag
from fareway.operators.analytics import TOP_ZONES, label_zone_revenue, top_k
from fareway.schema import DROPOFF, PICKUP, SUMS_SCHEMA

MEASURES = ("trips", "total_revenue", "total_minutes", "incidents", "cost_per_mile_sum")


def monthly_sums(fact: DataFrame) -> DataFrame:
    """Measures of each month's trips by day of the month, hour and zone of pickup.

    Every trip counts once in each of the three ``grain`` values 'day', 'hour' and
    'zone'.  A month has a few hundred groups, so each task shuffles few rows.
    """
    members = {"day": F.dayofmonth(PICKUP), "hour": pickup_hour(PICKUP), "zone": F.col("pulocationid")}
    grains = F.array(*(F.struct(F.lit(g).alias("grain"), m.alias("member")) for g, m in members.items()))
    eligible = (F.col("trip_distance") > 0) & (F.col("total_amount") > 0)
    rows = fact.select(
        "pickup_month",
        "total_amount",
        duration_minutes(PICKUP, DROPOFF).alias("minutes"),
        incident_flag().cast("long").alias("incident"),
        F.when(eligible, cost_per_mile("total_amount", "trip_distance")).otherwise(0.0).alias("ratio"),
        F.inline(grains),
    )
    return (
        rows.groupBy("pickup_month", "grain", "member")
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("total_revenue"),
            F.sum("minutes").alias("total_minutes"),
            F.sum("incident").alias("incidents"),
            F.sum("ratio").alias("cost_per_mile_sum"),
        )
        .select(*SUMS_SCHEMA.fieldNames())
    )


def sections_from_sums(
    sums: DataFrame, zones: DataFrame, months: Iterable[str] | None = None, k: int = TOP_ZONES
) -> dict[str, DataFrame]:
    """Every dashboard answer for a month selection, without reading a trip.

    Keys and columns are those of ``plans.dashboard.dashboard_sections``, without the
    chart label of a zone.
    """
    chosen = validate_months(months)
    if chosen is not None:
        sums = sums.where(F.col("pickup_month").isin(chosen))
    days, hours, by_zone = (
        sums.where(F.col("grain") == grain)
        .groupBy(*keys, "member")
        .agg(*(F.sum(m).alias(m) for m in MEASURES))
        for grain, keys in (("day", ["pickup_month"]), ("hour", []), ("zone", []))
    )
    days = days.withColumn("date", F.to_date(F.concat_ws("-", "pickup_month", F.lpad(F.col("member").cast("string"), 2, "0"))))
    totals = days.agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.try_divide(F.sum("total_minutes"), F.sum("trips")).alias("avg_minutes"),
        F.try_divide(F.sum("incidents") * 100.0, F.sum("trips")).alias("incidence_rate"),
    )
    revenue = by_zone.select(F.col("member").alias("pulocationid"), F.col("total_revenue").alias("_revenue"))
    return {
        "period": totals.select("min_date", "max_date", "total_trips"),
        "daily_trips": days.select("date", "trips").orderBy("date"),
        "top_zones": top_k(label_zone_revenue(revenue, zones, []), k),
        "avg_trip_minutes": totals.select("avg_minutes"),
        "incidence_rate": totals.select("incidence_rate"),
        "cost_per_mile_by_hour": hours.select(
            F.col("member").alias("hour_of_day"), (F.col("cost_per_mile_sum") / F.col("trips")).alias("avg_cost_per_mile")
        ).orderBy("hour_of_day"),
    }
