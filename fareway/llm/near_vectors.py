"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors of a label again and again along random
directions, at medians of a bounded sample; vectors close to a split go to both
sides.  Vectors are placed by their distance from the centre of their label, so
one set of splits halves every label, wherever it lies.  Each split parts some close pairs all the same, so deeper forests have
more trees.  Vectors are compared within leaves only, and a pair found in several
leaves counts in one of them.  Leaves too large for one task are compared in
pairs of blocks, so every leaf is compared whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.components import connected_components
from fareway.llm.storage import stored

MIN_COSINE = 0.93
LEAST_TREES = 4
LEAF_VECTORS = 1500
BLOCK_VECTORS = 2000
SAMPLE_VECTORS = 20_000
MOST_SPLITS = 12
#: Vectors of a label whose mean is taken as its centre.
CENTRE_VECTORS = 100


def unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length one in double precision, and which ones can be.

    Null and zero vectors, and those with null or non-finite components, can't.
    """
    rows = [np.array([np.nan if x is None else x for x in v], float) for v in vectors.to_pylist() if v]
    width = len(rows[0]) if rows else 0
    if any(len(r) != width for r in rows):
        raise ValueError("vectors differ in length")
    fine = np.array([bool(v) for v in vectors.to_pylist()])
    values = np.full((len(vectors), width), np.nan)
    if rows:
        values[fine] = rows
    largest = np.abs(values).max(axis=1, initial=0.0)
    fine &= np.isfinite(largest) & (largest > 0)
    values[~fine] = 0
    values[fine] /= largest[fine, None]
    values[fine] /= np.sqrt((values[fine] ** 2).sum(axis=1))[:, None]
    return values, fine


def grow_forest(sample: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Directions and split points of each tree: node n splits into 2n+1 and 2n+2."""
    forest = []
    for tree in range(max(LEAST_TREES, depth + 1) if depth else 0):
        directions = np.random.default_rng([tree, depth]).normal(size=(depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        heights = sample @ directions.T
        splits, node = np.zeros(2**depth - 1), np.zeros(len(sample), int)
        for level in range(depth):
            for at in range(2**level - 1, 2 ** (level + 1) - 1):
                inside = heights[node == at, level]
                splits[at] = np.median(inside) if len(inside) else 0.0
            node = 2 * node + 1 + (heights[:, level] > splits[node])
        forest.append((directions, splits))
    return forest


def leaves_of(units: np.ndarray, forest: list, spill: float) -> list[list[int]]:
    """The leaves of each vector over all trees; without trees there is one leaf."""
    found: list[list[int]] = [[] if forest else [0] for _ in units]
    for tree, (directions, splits) in enumerate(forest):
        heights = units @ directions.T
        rows, node = np.arange(len(units)), np.zeros(len(units), int)
        for level in range(len(directions)):
            above = heights[rows, level] - splits[node]
            left, right = above <= spill, above > -spill
            rows = np.concatenate([rows[left], rows[right]])
            node = np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
        for row, leaf in zip(rows.tolist(), node.tolist(), strict=True):
            found[row].append(leaf * len(forest) + tree)
    return found


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, fine = unit_vectors(batch.column(1))
        units = [v.tobytes() if ok else None for v, ok in zip(values, fine, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(units, pa.binary()), batch.column(2)], ["id", "unit", "label"]
        )


def _compare(min_cosine: float):
    """Count the links of the vectors of one block, or between those of two."""

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        leaf, one, other = (table.column(c)[0].as_py() for c in ("leaf", "one", "other"))
        units = np.array([np.frombuffer(x) for x in table.column("unit").to_pylist()])
        lists = table.column("leaves").to_pylist()
        leaves = np.full((len(ids), max(map(len, lists))), -1)
        for i, own in enumerate(lists):
            leaves[i, : len(own)] = own

        left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
        found = [np.empty((2, 0), int)]
        for part in np.array_split(left, len(left) // 500 + 1):
            a, b = np.nonzero(units[part] @ units[right].T >= min_cosine)
            a, b = part[a], right[b]
            new = ids[a] < ids[b] if one == other else np.ones(len(a), bool)
            for column in leaves.T:  # a pair counts in the first leaf that both are in
                before = new & (column[a] >= 0) & (column[a] < leaf)
                new[before] = (leaves[b[before]] != column[a[before], None]).all(axis=1)
            found.append(np.array([a[new], b[new]]))
        a, b = np.concatenate(found, axis=1)

        links, lowest, before = np.zeros(len(ids), np.int64), ids.copy(), None
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while before is None or (lowest != before).any():
            before = lowest.copy()
            np.minimum.at(lowest, a, lowest[b])
            np.minimum.at(lowest, b, lowest[a])
        held = links > 0
        return pa.table({"id": ids[held], "links": links[held], "lowest": lowest[held]})

    return compare


def _centre(table: pa.Table) -> pa.Table:
    units = np.array([np.frombuffer(x) for x in table.column("unit").to_pylist()])
    return pa.table({"label": table.column("label")[:1], "centre": pa.array([units.mean(axis=0).tobytes()])})


def _in_leaves(classes: DataFrame, label: str, min_cosine: float) -> DataFrame:
    """The leaves of every vector; labels that fit in one leaf need no trees."""
    total, largest = (
        classes.groupBy("label").count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0)))
    ).first()
    depth = min(MOST_SPLITS, max(0, math.ceil(math.log2(max(1, largest) / LEAF_VECTORS))))
    if not depth:
        return classes.select("id", "label", F.array(F.lit(0).cast("long")).alias("leaves"))
    some = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id")))
    centres = stored(
        classes.select("label", "unit", some.alias("n"))
        .where(F.col("n") <= CENTRE_VECTORS)
        .select("label", "unit")
        .groupBy("label")
        .applyInArrow(_centre, f"label {label}, centre binary")
    )
    drawn = classes.sample(min(1.0, SAMPLE_VECTORS / total), seed=1).join(centres, "label").select("unit", "centre").toArrow()
    sample = np.array([np.frombuffer(u) - np.frombuffer(c) for u, c in zip(*(x.to_pylist() for x in drawn.columns), strict=True)])
    spill = math.sqrt((1 - min_cosine) / 2 / sample.shape[-1])
    shared = classes.sparkSession.sparkContext.broadcast(grow_forest(sample, depth))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, centres = (np.array([np.frombuffer(x) for x in batch.column(c).to_pylist()]) for c in ("unit", "centre"))
            leaves = leaves_of(units - centres, shared.value, spill) if len(batch) else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(leaves, pa.list_(pa.int64()))], ["id", "label", "leaves"]
            )

    return (
        classes.join(centres, "label").select("id", "label", "unit", "centre").mapInArrow(place, f"id long, label {label}, leaves array<long>")
    )


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Link vectors of equal label whose cosine is ``min_cosine`` or more.

    Returns one row per vector: its id, ``n_links`` (other vectors linked to
    it), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether it is that id).  Ids are unique integers and
    all vectors have one length.  A vector that is null, zero or holds a null or
    non-finite component has no links, nor has one without a label.  An empty
    table gives no rows; other columns are ignored.

    Every vector is indexed; only the split points come from a sample, of at
    most about ``SAMPLE_VECTORS``.  Equal vectors are reduced to one with a
    count.  No pair below the threshold is linked; a few above it may be missed.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")
    )
    label = rows.schema["label"].dataType.simpleString()
    units = stored(rows.mapInArrow(_units, f"id long, unit binary, label {label}"))
    classes = stored(
        units.dropna().groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    placed = stored(_in_leaves(classes, label, min_cosine))
    members = placed.select("id", "label", "leaves", F.explode("leaves").alias("leaf"))
    blocks = members.groupBy("label", "leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    pairs = (
        members.join(blocks, ["label", "leaf"])
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")})
    )
    found = stored(
        pairs.join(classes.select("id", "unit", "copies"), "id")
        .groupBy("label", "leaf", "one", "other")
        .applyInArrow(_compare(min_cosine), "id long, links long, lowest long")
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "lowest"))
    described = (
        classes.join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "unit",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        units.join(described, ["label", "unit"], "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col("component_id") == F.col(id_col))
    )
