"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import stored


def _closest(links: DataFrame) -> DataFrame:
    """Each node of a two-way link table with the smallest node next to it or itself."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    ``links`` has two columns of ids; direction, repeats and links of a node to
    itself do not matter, and links with a null end are ignored.  Returns
    ``node`` and ``component`` for every node with a link to another node; an
    empty table gives no rows.

    Each pass hangs every node's larger neighbours, then its smaller ones, on
    the smallest node nearby.  The table never holds more links than it began
    with and becomes one star per component after about log(nodes) passes.  A
    node's smallest neighbour is found by a partially aggregated minimum and
    joined back, so a node with very many links needs no task of its own.
    """
    a, b = links.columns[:2]
    edges = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select("b", "a"))
        large = (
            both.join(_closest(both), "a")
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = stored(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", F.col("low").alias("b")))
            .where(F.col("a") != F.col("b"))
            .distinct()
        )
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free hash of a link table, to see whether a pass changed it."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())
