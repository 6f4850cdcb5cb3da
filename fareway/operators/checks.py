"""Checks of a loaded star schema: rows against their source, keys against the dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.schema import FACT_COLUMNS


def months_apart(sides: DataFrame) -> DataFrame:
    """Expected and stored rows of each month, and whether its rows differ.

    ``sides`` holds fact rows with their number of expected (``e``) and stored
    copies (``s``).  Two sums of row hashes stand for a month's rows; a null is
    hashed with its column.  Each task shuffles one row per month.
    """
    values = [*FACT_COLUMNS, *(F.col(c).isNull() for c in FACT_COLUMNS)]
    sign = F.col("e") - F.col("s")
    hashes = {"one": F.xxhash64(*values), "other": F.xxhash64(F.lit(1), *values)}
    sums = [F.sum(value.cast("decimal(20,0)") * sign).alias(name) for name, value in hashes.items()]
    return (
        sides.groupBy(F.col("pickup_month").alias("month"))
        .agg(F.sum("e").alias("expected_rows"), F.sum("s").alias("stored_rows"), *sums)
        .select("month", "expected_rows", "stored_rows", F.expr("one != 0 or other != 0").alias("differs"))
    )


def compare_fact_rows(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Missing and surplus fact rows per pickup month.

    Rows are compared on every fact column, null equal to null, and repeats
    count: a row expected twice and stored once is missing once.  Only months whose
    hash sums differ are compared row by row, so the shuffle grows with what is
    wrong, not with the table; equal copies are counted before it.
    """
    sides = expected.select(*FACT_COLUMNS, F.lit(1).alias("e"), F.lit(0).alias("s")).unionByName(
        stored.select(*FACT_COLUMNS, F.lit(0).alias("e"), F.lit(1).alias("s"))
    )
    months = months_apart(sides).collect()  # a row per month
    month = F.col("pickup_month")
    differing = month.isNull() | month.isin([r.month for r in months if r.differs])
    rows = sides.where(differing).groupBy(*FACT_COLUMNS).agg(F.sum("e").alias("e"), F.sum("s").alias("s"))
    found = rows.groupBy(month.alias("month")).agg(
        F.sum("e").alias("expected_rows"),
        F.sum("s").alias("stored_rows"),
        F.sum(F.greatest(F.col("e") - F.col("s"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("s") - F.col("e"), F.lit(0))).alias("surplus_rows"),
    )
    same = [(r.month, r.expected_rows, r.stored_rows, 0, 0) for r in months if r.month is not None and not r.differs]
    return found.union(expected.sparkSession.createDataFrame(same, found.schema)).orderBy("month")


def undescribed_keys(fact: DataFrame, dimensions: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Fact keys without exactly one dimension row, with their trips and revenue.

    ``dimensions`` maps a fact column to its dimension and that one's key.  A
    null key matches nothing.  All columns are counted in one pass over the
    facts; only one row per distinct key meets the dimensions.
    """
    keys = F.array(
        *(
            F.struct(F.lit(name).alias("fact_column"), F.col(name).cast("double").alias("key_value"))
            for name in dimensions
        )
    )
    used = (
        fact.select("total_amount", F.inline(keys))
        .groupBy("fact_column", "key_value")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("total_revenue"))
    )
    described = None
    for name, (dimension, key) in dimensions.items():
        part = dimension.select(F.lit(name).alias("fact_column"), F.col(key).cast("double").alias("key_value"))
        described = part if described is None else described.union(part)
    described = described.groupBy("fact_column", "key_value").agg(F.count("*").alias("n"))
    found = F.coalesce("n", F.lit(0).cast("bigint"))
    return (
        used.join(described, ["fact_column", "key_value"], "left")
        .where(found != 1)
        .select("fact_column", "key_value", found.alias("dimension_rows"), "trips", "total_revenue")
        .orderBy("fact_column", "key_value")
    )
