"""How many cabs trips keep busy, and how many trips to expect."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.timecols import pickup_date, pickup_hour
from fareway.operators.analytics import select_months
from fareway.schema import DROPOFF, PICKUP

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"

#: Days whose trips set the level of a forecast, and how many days of ordinary trips steady a weekday's factor.
LEVEL_DAYS = 91
STEADY_DAYS = 30


def peak_cabs_by_hour(fact: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """For every hour the trips under way in it, and the most under way at one moment.

    A trip is under way from its pickup up to, not including, its drop-off, and
    counts in every hour it touches.  Starts and ends are first netted by second, so
    an hour has 3,600 rows at most to add up in order, however many its trips.
    """
    trips = select_months(fact, months).select(
        F.timestamp_diff("SECOND", F.expr(_EPOCH), PICKUP).alias("start"),
        F.timestamp_diff("SECOND", F.expr(_EPOCH), DROPOFF).alias("end"),
    )
    hours = trips.where("end > start").withColumn("hour", F.explode(F.expr("sequence(start div 3600, (end - 1) div 3600)")))
    moves = hours.select(
        "hour",
        F.inline(
            F.expr(
                """filter(array(struct(greatest(start, hour * 3600) AS second, 1L AS change, 1L AS entered),
                                struct(end AS second, -1L AS change, 0L AS entered)), m -> m.second < hour * 3600 + 3600)"""
            )
        ),
    )
    netted = moves.groupBy("hour", "second").agg(F.sum("change").alias("change"), F.sum("entered").alias("entered"))
    under_way = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    return (
        netted.withColumn("under_way", under_way)
        .groupBy("hour")
        .agg(F.sum("entered").alias("trips_under_way"), F.max("under_way").alias("peak_trips"))
        .select(F.expr(f"timestampadd(HOUR, cast(hour AS int), {_EPOCH})").alias("hour_start"), "trips_under_way", "peak_trips")
    )


def _day_factors(days: dict[date, int], target: list[date]) -> list[float]:
    """What share of an average day's trips to expect on each target day.

    The level is that of the latest days with trips, weekdays differ from it as they
    did before, drawn towards no difference where they were seen seldom.
    """
    mean = sum(days.values()) / len(days)
    latest = sorted(days)[-LEVEL_DAYS:]
    level = sum(days[d] for d in latest) / len(latest) / mean
    factors = []
    for weekday in range(7):
        own = [n for d, n in days.items() if d.weekday() == weekday]
        factors.append((sum(own) / mean + STEADY_DAYS) / (len(own) + STEADY_DAYS))
    return [level * factors[d.weekday()] for d in target]


def forecast_zone_demand(fact: DataFrame) -> DataFrame:
    """Forecast the latest month's trips per date, hour and pickup zone, beside what happened.

    A zone's mean trips in an hour of the day, over all earlier dates with trips, are
    scaled by what is expected of the date: the recent level and its weekday.  Only
    earlier months are learned from; every zone seen there has a row for each hour.
    Returns date, hour_of_day, location_id, trips and predicted_trips.
    """
    latest = fact.agg(F.max("pickup_month")).first()[0]
    history = fact.where(F.col("pickup_month") < (latest or ""))
    days = dict(history.groupBy(pickup_date(PICKUP)).count().collect())  # a row per date
    year, month = (int(x) for x in (latest or "2000-01").split("-"))
    target = [date(year, month, d + 1) for d in range(calendar.monthrange(year, month)[1])]
    expected = zip(target, _day_factors(days, target) if days else [0.0] * len(target), strict=True)
    dates = F.array(*(F.struct(F.lit(d).alias("date"), F.lit(f / max(1, len(days))).alias("factor")) for d, f in expected))

    hour, zone = pickup_hour(PICKUP).alias("hour_of_day"), F.col("pulocationid").alias("location_id")
    usual = history.groupBy(zone, hour).agg(F.count("*").alias("usual"))
    grid = usual.select("location_id").distinct().withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    actual = fact.where(F.col("pickup_month") == latest).groupBy(pickup_date(PICKUP).alias("date"), hour, zone)
    keys = ["date", "hour_of_day", "location_id"]
    return (
        grid.join(usual, ["location_id", "hour_of_day"], "left")
        .select("location_id", "hour_of_day", F.coalesce("usual", F.lit(0)).alias("usual"), F.inline(dates))
        .join(actual.agg(F.count("*").alias("trips")), keys, "left")
        .select(*keys, F.coalesce("trips", F.lit(0)).alias("trips"), (F.col("usual") * F.col("factor")).alias("predicted_trips"))
    )
