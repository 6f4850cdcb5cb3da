"""The taxi zone lookup: one row per zone id with borough, name and service zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.schema import ZONE_DIM_SCHEMA

# Text values that the lookup file uses for a missing value.  They match
# exactly: padded or differently cased text stays text.
MISSING_VALUE_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

_RENAMES = {"locationid": "location_id", "zone": "zone_name"}


def normalize_zone_lookup(raw: DataFrame) -> DataFrame:
    """Shape a zone lookup as ``dim_taxi_zone``.

    Header names are trimmed and lower-cased, ``locationid`` becomes
    ``location_id`` and ``zone`` becomes ``zone_name``.  Missing-value tokens
    become null; every other value is kept as it is, repeated ids included.
    """
    renamed = raw.toDF(*[_RENAMES.get(c.strip().lower(), c.strip().lower()) for c in raw.columns])
    cols = []
    for field in ZONE_DIM_SCHEMA.fields:
        c = F.col(field.name)
        if isinstance(renamed.schema[field.name].dataType, T.StringType):
            c = F.when(c.isin(MISSING_VALUE_TOKENS), F.lit(None)).otherwise(c)
        cols.append(c.cast(field.dataType.simpleString()).alias(field.name))
    return renamed.select(*cols)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """A zone lookup stored as Parquet, normalised."""
    return normalize_zone_lookup(spark.read.parquet(path))


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """A zone lookup CSV with a header row, normalised.

    Every field is read as text, so the missing-value tokens are seen before
    the id is cast to an integer.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return normalize_zone_lookup(raw)
