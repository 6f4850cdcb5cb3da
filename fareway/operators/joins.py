"""Joins of trips to the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def enrich_pickup_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows with their pickup zone's borough, zone name and service zone.

    Left outer equi-join on ``pulocationid = location_id``: a trip matching k
    zone rows appears k times, a trip matching none once with null labels.
    The planner knows the size of the zone side and broadcasts it when small, so
    the fact side is not shuffled then.
    """
    dim = zones.select(
        F.col("location_id").alias("_zone_id"), "borough", "zone_name", "service_zone"
    )
    joined = fact.join(
        dim,
        fact["pulocationid"] == F.col("_zone_id"),
        "left",
    )
    return joined.drop("_zone_id")
