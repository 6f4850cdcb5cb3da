"""A row order in which filters on any of several keys skip most of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.schema import PICKUP

#: Keys with few distinct values; the bits of the pickup time come before theirs.
CODES = ("pulocationid", "payment_type_id", "ratecode_id")
#: Bits of a key's rank within its month; all keys together split a month into 2^24 cells.
RANK_BITS = 6
_KEYS = len(CODES) + 1


def _spread(rank: Column, place: int) -> Column:
    """The bits of a rank, with room between them for those of the other keys."""
    spread = [sum((r >> b & 1) << (b * _KEYS + _KEYS - 1 - place) for b in range(RANK_BITS)) for r in range(2**RANK_BITS)]
    return F.get(F.lit(spread), rank.cast("int"))


def interleaved(fact: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Fact rows sorted by month and, within it, by the interleaved ranks of all keys.

    A value's rank is the share of the month's trips below it and half of its own;
    the rank of a pickup time is its place in the month.  Taking one bit of each
    rank in turn halves a month by every key before it halves it again by any, so
    files and row groups cover a small range of each key.  The ranks come from one
    count per month and combination of codes, a small table whatever the data.
    """
    month = Window.partitionBy("pickup_month")
    cells = fact.groupBy("pickup_month", *CODES).agg(F.count("*").alias("n"))
    total, ranks = F.sum("n").over(month), {}
    for key in CODES:
        below = F.sum("n").over(month.orderBy(key)) - F.sum("n").over(Window.partitionBy("pickup_month", key)) / 2
        ranks[f"_{key}"] = F.floor(below * 2**RANK_BITS / total)
    ranked = cells.withColumns(ranks)
    code = sum((_spread(F.col(f"_{key}"), place) for place, key in enumerate(CODES, 1)), F.lit(0))
    cells = ranked.select(*(F.col(c).alias(f"_{c}") for c in ("pickup_month", *CODES)), code.alias("_code"))
    same = F.col("pickup_month") == F.col("_pickup_month")
    for key in CODES:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    hours = (F.dayofmonth(PICKUP) - 1) * 24 + F.hour(PICKUP)
    when = F.floor(hours * 2**RANK_BITS / (31 * 24))
    placed = fact.join(cells, same).withColumn("_cell", F.col("_code") + _spread(when, 0))
    order = ["pickup_month", "_cell", *CODES, PICKUP]
    ranged = placed.repartitionByRange(num_partitions, *order) if num_partitions else placed.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order).select(*fact.columns)
