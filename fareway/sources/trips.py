"""Trip records: monthly files or combined tables whose layouts drift.

Layouts differ across years in name case (``airport_fee`` / ``Airport_fee``),
in added columns (``cbd_congestion_fee``) and in integer widths (bigint ids
and passenger counts).  A single Parquet scan cannot merge a column that is
bigint in one file and double in another, so each layout is read on its own,
with the schema it carries, then renamed, cast and combined by name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions.months import source_month_of, source_month_or_null
from fareway.schema import RAW_TRIP_SCHEMA

_RAW_TYPES = {f.name: f.dataType for f in RAW_TRIP_SCHEMA.fields}


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name (names are not trimmed)."""
    return df.toDF(*[c.lower() for c in df.columns])


def cast_known_columns(df: DataFrame) -> DataFrame:
    """Cast the known trip columns present in ``df`` to their standard types.

    Unknown columns pass through unchanged; missing ones are not added.
    """
    exprs = []
    for field in df.schema.fields:
        name = field.name
        target = _RAW_TYPES.get(name)
        if target is not None and field.dataType != target:
            exprs.append(f"CAST(`{name}` AS {target.simpleString()}) AS `{name}`")
        else:
            exprs.append(f"`{name}`")
    return df.selectExpr(*exprs)


def with_source_month(
    df: DataFrame, expected_month: str | None = None, strict: bool = True
) -> DataFrame:
    """Add ``source_month``: the month the delivering file stands for.

    An explicit ``expected_month`` wins; otherwise it is read from the row's
    ``source_file``, and a name without 'YYYY-MM.parquet' is an error.  Rows
    that already carry ``source_month`` keep it.  With ``strict=False`` a name
    without a month gives a null month instead of an error.
    """
    if expected_month is not None:
        return df.withColumn("source_month", F.lit(expected_month))
    if "source_month" in df.columns:
        return df
    month_of = source_month_of if strict else source_month_or_null
    return df.withColumn("source_month", month_of("source_file"))


def _prepare(df: DataFrame, file_path_fallback: bool) -> DataFrame:
    df = lowercase_columns(df)
    if "source_file" not in df.columns:
        if not file_path_fallback:
            raise ValueError("trip rows need a source_file column naming their monthly file")
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return cast_known_columns(df)


def read_trip_table(spark: SparkSession, *paths: str) -> DataFrame:
    """A trip table (one or more Parquet files of one layout) as stored.

    Column names are lower-cased and known columns cast to the standard types.
    Rows keep their ``source_file``; a table without one takes the path of the
    file each row was read from.
    """
    return _prepare(spark.read.parquet(*paths), file_path_fallback=True)


def read_trip_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Monthly trip files of one layout, tagged with the file each row came from."""
    raw = spark.read.parquet(*list(paths))
    raw = lowercase_columns(raw).withColumn("source_file", F.col("_metadata.file_path"))
    return cast_known_columns(raw)


def conform_trips(
    df: DataFrame,
    schema: T.StructType = RAW_TRIP_SCHEMA,
    keep: tuple[str, ...] = ("source_month",),
) -> DataFrame:
    """The columns of ``schema`` in its order and types, then those of ``keep``
    that ``df`` has.

    A column that a layout lacks is null there; other columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        source = f"`{field.name}`" if field.name in present else "NULL"
        cols.append(f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`")
    cols.extend(f"`{c}`" for c in keep if c in present)
    return df.selectExpr(*cols)


def union_trip_layouts(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union of trip frames of different layouts, matched by column name."""
    frames = [conform_trips(f) for f in frames]
    if not frames:
        raise ValueError("no trip layouts to combine")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
