"""A folder of trip tables stored as Parquet under their dataset names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fareway.functions.months import months_predicate, validate_months
from fareway.operators.cleaning import clean_trips
from fareway.operators.model import fact_rows
from fareway.schema import PICKUP
from fareway.sources.trips import read_trip_table, with_source_month
from fareway.sources.zones import read_zone_lookup

YELLOW = "yellow_trips"
YELLOW_2022 = "yellow_trips_2022"
GREEN = "green_trips"
ZONE_LOOKUP = "zone_lookup"


class TripFolder:
    """Trip tables of one folder: ``<folder>/<name>.parquet``.

    ``yellow_trips`` (current layout), ``yellow_trips_2022`` (2022 layout),
    ``green_trips`` and ``zone_lookup``.  Trip rows carry ``source_file``, the
    monthly file that delivered them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._trips: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stored(self, name: str) -> DataFrame:
        """A table exactly as stored: original column names and types."""
        return self.spark.read.parquet(self.path(name))

    def trips(self, name: str = YELLOW) -> DataFrame:
        """Raw trips with lower-cased, standard-typed columns and ``source_month``."""
        if name not in self._trips:
            self._trips[name] = with_source_month(read_trip_table(self.spark, self.path(name)))
        return self._trips[name]

    def zones(self) -> DataFrame:
        """The zone lookup shaped as ``dim_taxi_zone``."""
        return read_zone_lookup(self.spark, self.path(ZONE_LOOKUP))

    def fact(self, name: str = YELLOW, months: Iterable[str] | None = None) -> DataFrame:
        """Fact rows built from raw trips on the fly: clean, then shape.

        The same rows a load writes to ``fact_trips``, computed in one narrow
        stage over the scan, for questions asked straight from the files.  With
        ``months`` the range of raw pickup times reaches the Parquet reader.
        """
        trips = self.trips(name)
        chosen = validate_months(months)
        if chosen is not None:
            trips = trips.where(months_predicate(PICKUP, chosen))
        return fact_rows(clean_trips(trips))
