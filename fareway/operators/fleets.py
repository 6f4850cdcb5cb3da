"""Trips of several taxi fleets side by side, with every column their files bring."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions.labels import borough_or_default, zone_name_or_default
from fareway.operators.analytics import zone_label_groups
from fareway.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from fareway.schema import DROPOFF, FLEET_SCHEMA, PICKUP
from fareway.sources.trips import lowercase_columns, with_source_month

#: What the meter times are called in the stage of all fleets.
TIMES = {PICKUP: "pickup_datetime", DROPOFF: "dropoff_datetime"}
#: What fleets call them in their files: the yellow and the green one.
FILE_TIMES = {f"{prefix}{name}": name for prefix in ("tpep_", "lpep_") for name in TIMES.values()}

_KNOWN = {f.name: f.dataType for f in FLEET_SCHEMA.fields}


def fleet_trips(raw: DataFrame, fleet: str) -> DataFrame:
    """Trips as one fleet's file has them, tagged with the fleet and their file's month.

    Column names are lower-cased and the meter times get common names.  Every
    column stays.  Known ones get the types of the common stage, others the widest
    one of their kind, so that later files can only fit in: no number changes.
    """
    raw = lowercase_columns(raw).withColumnsRenamed(FILE_TIMES)
    columns = []
    for field in raw.schema.fields:
        kind = _KNOWN.get(field.name, field.dataType)
        if isinstance(kind, T.IntegralType):
            kind = T.LongType()
        elif isinstance(kind, T.FloatType):
            kind = T.DoubleType()
        columns.append(F.col(f"`{field.name}`").cast(kind).alias(field.name))
    return with_source_month(raw.select(*columns)).withColumn("fleet", F.lit(fleet))


def clean_fleet_trips(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The rows of ``fleet_trips`` that pass the cleaning rules, each against its own file's month."""
    metered = trips.withColumnsRenamed({name: meter for meter, name in TIMES.items()})
    return clean_trips(metered, rules=rules).withColumnsRenamed(TIMES)


def union_fleets(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name; a column that a frame lacks is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def fleet_share_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue of the yellow and the green fleet by pickup zone, and the green share of trips.

    ``trips`` are cleaned trips of both fleets.  They are summed per pickup zone
    before the labels are joined; a repeated zone id counts a trip once per matching
    zone row, an unknown zone shows placeholder labels.
    """
    sums = []
    for fleet in ("yellow", "green"):
        own = F.col("fleet") == fleet
        sums.append(F.count_if(own).alias(f"{fleet}_trips"))
        sums.append(F.sum(F.when(own, F.col("total_amount")).otherwise(0.0)).alias(f"{fleet}_revenue"))
    by_zone = trips.groupBy(F.col("pulocationid").cast("int").alias("location_id")).agg(*sums)
    groups = zone_label_groups(zones).withColumnRenamed("_zone_id", "location_id")
    copies = F.coalesce("_copies", F.lit(1))
    measures = [(F.col(f"{fleet}_{m}") * copies).alias(f"{fleet}_{m}") for m in ("trips", "revenue") for fleet in ("yellow", "green")]
    return by_zone.join(groups, "location_id", "left").select(
        "location_id",
        zone_name_or_default("zone_name").alias("zone_name"),
        borough_or_default("borough").alias("borough"),
        *measures,
        (F.col("green_trips") * 100.0 / (F.col("yellow_trips") + F.col("green_trips"))).alias("green_share"),
    )
