"""The dashboard's questions over fact rows, under a month selection.

Every function takes fact rows (the ``fact_trips`` table, or fact rows built
on the fly from raw trips) and an optional month selection, and returns a
lazy DataFrame.  All aggregates run as partial (map-side) plus final hash
aggregates, so a pickup zone or month holding a large share of the trips adds
one row per task to the shuffle, not its trips.  Zone labels are joined after
aggregating, to at most one row per pickup zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.labels import (
    UNKNOWN_BOROUGH,
    UNKNOWN_ZONE,
    borough_or_default,
    decimal_text,
    thousands_text,
    zone_label,
    zone_name_or_default,
)
from fareway.functions.months import months_predicate, validate_months
from fareway.functions.timecols import duration_minutes, pickup_date, pickup_hour
from fareway.functions.trips import cost_per_mile, incident_flag
from fareway.schema import DROPOFF, PICKUP

TOP_ZONES = 10


def select_months(fact: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Fact rows whose pickup month is selected; ``None`` selects every month.

    An empty or malformed selection raises ``ValueError`` before any job runs.
    On the partitioned table the ``pickup_month`` test prunes partitions; the
    equivalent pickup range lets Parquet skip row groups of unpartitioned input.
    """
    chosen = validate_months(months)
    if chosen is None:
        return fact
    return fact.where(months_predicate(PICKUP, chosen) & F.col("pickup_month").isin(chosen))


def _trip_minutes() -> Column:
    return duration_minutes(PICKUP, DROPOFF)


def _incidence(flag: Column) -> Column:
    """Percentage of rows flagged; null when there are no rows."""
    return F.try_divide(F.sum(flag) * F.lit(100.0), F.count(F.lit(1)))


def available_months(fact: DataFrame) -> DataFrame:
    """Distinct pickup months ('YYYY-MM'), ascending."""
    return fact.select(F.col("pickup_month").alias("month")).distinct().orderBy("month")


def period_summary(fact: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """One row: first and last pickup date and the number of trips."""
    sel = select_months(fact, months)
    day = pickup_date(PICKUP)
    return sel.agg(
        F.min(day).alias("min_date"),
        F.max(day).alias("max_date"),
        F.count(F.lit(1)).alias("total_trips"),
    )


def daily_trips(fact: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Trips per pickup date, ascending; dates without trips have no row."""
    sel = select_months(fact, months)
    return (
        sel.groupBy(pickup_date(PICKUP).alias("date"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("date")
    )


def avg_trip_minutes(fact: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """One row: mean trip duration in fractional minutes (null if nothing is selected)."""
    sel = select_months(fact, months)
    return sel.agg(F.avg(_trip_minutes()).alias("avg_minutes"))


def zone_flows(fact: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Trips, revenue and mean minutes from each pickup zone to each drop-off zone."""
    sel = select_months(fact, months)
    return sel.groupBy(
        F.col("pulocationid").alias("pickup_location_id"), F.col("dolocationid").alias("dropoff_location_id")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg(_trip_minutes()).alias("avg_minutes"),
    )


def incidence_rate(fact: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """One row: percentage of trips that are disputes, non-positive fares or
    card payments without tip (null if nothing is selected)."""
    sel = select_months(fact, months)
    return sel.agg(_incidence(incident_flag()).alias("incidence_rate"))


def cost_per_mile_by_hour(fact: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Mean of per-trip total/distance for each pickup hour, ascending.

    It is the mean of ratios, not total money over total miles; trips need a
    positive distance and total.
    """
    sel = select_months(fact, months).where(
        (F.col("trip_distance") > 0) & (F.col("total_amount") > 0)
    )
    return (
        sel.groupBy(pickup_hour(PICKUP).alias("hour_of_day"))
        .agg(F.avg(cost_per_mile("total_amount", "trip_distance")).alias("avg_cost_per_mile"))
        .orderBy("hour_of_day")
    )


def kpi_summary(fact: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """One row with the headline figures, all from one aggregate over one scan."""
    sel = select_months(fact, months)
    day = pickup_date(PICKUP)
    return sel.agg(
        F.min(day).alias("min_date"),
        F.max(day).alias("max_date"),
        F.count(F.lit(1)).alias("total_trips"),
        F.avg(_trip_minutes()).alias("avg_minutes"),
        _incidence(incident_flag()).alias("incidence_rate"),
    )


def monthly_kpis(fact: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Trip count, mean duration and incidence rate of each selected month."""
    sel = select_months(fact, months)
    return (
        sel.groupBy(F.col("pickup_month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.avg(_trip_minutes()).alias("avg_minutes"),
            _incidence(incident_flag()).alias("incidence_rate"),
        )
        .orderBy("month")
    )


def formatted_kpis(fact: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """The three headline numbers as display text: '529,066', '15.73 min', '12.34%'."""
    kpis = kpi_summary(fact, months)
    return kpis.select(
        thousands_text("total_trips").alias("trips_text"),
        F.concat(decimal_text("avg_minutes"), F.lit(" min")).alias("minutes_text"),
        F.concat(decimal_text("incidence_rate"), F.lit("%")).alias("rate_text"),
    )


def zone_label_groups(zones: DataFrame) -> DataFrame:
    """Zone rows counted per (id, zone name, borough): a repeated id with the
    same labels is one group whose revenue counts once per copy."""
    groups = zones.groupBy(
        F.col("location_id").alias("_zone_id"), "zone_name", "borough"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    return groups


def label_zone_revenue(
    by_zone: DataFrame, zones: DataFrame, keys: list[str]
) -> DataFrame:
    """Join revenue per pickup zone to the zone labels, one row per label group.

    Equal to summing ``total_amount`` over trips left-joined to every matching
    zone row, grouped by pickup zone and raw labels.
    """
    groups = zone_label_groups(zones)
    joined = by_zone.join(groups, by_zone["pulocationid"] == groups["_zone_id"], "left")
    return joined.select(
        *keys,
        F.col("pulocationid").alias("location_id"),
        zone_name_or_default("zone_name").alias("zone_name"),
        borough_or_default("borough").alias("borough"),
        (F.col("_revenue") * F.coalesce(F.col("_copies"), F.lit(1))).alias("total_revenue"),
    )


def zone_revenue(
    fact: DataFrame,
    zones: DataFrame,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Revenue (sum of ``total_amount``) of every pickup zone label group, largest first."""
    sel = select_months(fact, months)
    by_zone = sel.groupBy("pulocationid").agg(F.sum("total_amount").alias("_revenue"))
    out = label_zone_revenue(by_zone, zones, [])
    return out.orderBy(*revenue_order())


def revenue_order() -> list[Column]:
    """Largest revenue first (an unknown revenue before all, as in SQL's
    descending order), ties by zone id and labels."""
    return [
        F.desc_nulls_first("total_revenue"),
        F.asc("location_id"),
        F.asc("zone_name"),
        F.asc("borough"),
    ]


def top_k(df: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    """The ``k`` rows with the largest ``total_revenue``; ties broken by id then labels.

    Planned as a take-ordered: each task keeps its own top k, one task merges.
    """
    return df.orderBy(*revenue_order()).limit(k)


def top_zones_by_revenue(
    fact: DataFrame,
    zones: DataFrame,
    months: Iterable[str] | None = None,
    k: int = TOP_ZONES,
) -> DataFrame:
    """The ``k`` pickup zone label groups with the largest revenue."""
    return top_k(zone_revenue(fact, zones, months), k)


def top_zones_fallback(
    fact: DataFrame, months: Iterable[str] | None = None, k: int = TOP_ZONES
) -> DataFrame:
    """Top pickup zones by revenue without a zone dimension, with placeholder labels."""
    sel = select_months(fact, months)
    by_zone = sel.groupBy(F.col("pulocationid").alias("location_id")).agg(
        F.sum("total_amount").alias("total_revenue")
    )
    ranked = by_zone.orderBy(F.desc_nulls_first("total_revenue"), F.asc("location_id")).limit(k)
    return ranked.select(
        "location_id",
        "total_revenue",
        F.lit(UNKNOWN_ZONE).alias("zone_name"),
        F.lit(UNKNOWN_BOROUGH).alias("borough"),
    )


def with_zone_label(top: DataFrame) -> DataFrame:
    """Add the chart label 'zone name (id)'."""
    return top.withColumn("zone_label", zone_label("zone_name", "location_id"))


def top_zones_by_month(
    fact: DataFrame,
    zones: DataFrame,
    months: Iterable[str] | None = None,
    k: int = TOP_ZONES,
) -> DataFrame:
    """The ``k`` highest-revenue pickup zone label groups of every month at once.

    Revenue is aggregated to one row per (month, pickup zone) before the
    labels are joined and the window ranks within a month, so the window only
    sees months times zones rows, however many trips there are.
    """
    sel = select_months(fact, months)
    by_zone = sel.groupBy(F.col("pickup_month").alias("month"), "pulocationid").agg(
        F.sum("total_amount").alias("_revenue")
    )
    labelled = label_zone_revenue(by_zone, zones, ["month"])
    window = Window.partitionBy("month").orderBy(*revenue_order())
    ranked = labelled.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select(
        "month", "rank", "location_id", "zone_name", "borough", "total_revenue"
    ).orderBy("month", "rank")


def payment_type_summary(
    fact: DataFrame, payment_types: DataFrame, months: Iterable[str] | None = None
) -> DataFrame:
    """Trips, revenue and mean tip per payment type, with its description.

    Aggregated per code first, then joined to the dimension (broadcast once its
    size is checked); codes without a description keep a null one.
    """
    sel = select_months(fact, months)
    by_code = sel.groupBy("payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("tip_amount").alias("avg_tip"),
    )
    labelled = by_code.join(payment_types, "payment_type_id", "left")
    return labelled.select(
        "payment_type_id", "payment_description", "trips", "total_revenue", "avg_tip"
    ).orderBy("payment_type_id")


def ratecode_summary(
    fact: DataFrame, ratecodes: DataFrame, months: Iterable[str] | None = None
) -> DataFrame:
    """Trips, revenue and mean distance per rate code, with its description."""
    sel = select_months(fact, months)
    by_code = sel.groupBy("ratecode_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    labelled = by_code.join(ratecodes, "ratecode_id", "left")
    return labelled.select(
        "ratecode_id", "ratecode_description", "trips", "total_revenue", "avg_distance"
    ).orderBy(F.asc_nulls_last("ratecode_id"))
