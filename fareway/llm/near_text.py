"""Near-duplicate documents by min-max hashing of word shingles.

Both the smallest and the largest value of a document's shingles under each
hash function go into its signature, so a signature of a given length needs
half as many hash functions.  Documents that agree on a band of the signature
share a bucket, and two documents of a bucket are linked only if their full
shingle sets are similar enough.

A bucket of near copies would need a comparison for every pair in it, though
its documents mostly form one component already after each has been compared
with the bucket's first document.  So only documents that are still in
different components are compared further, in blocks of bounded size, inside
tasks that return the links they find and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.components import connected_components
from fareway.llm.hashing import ODD, mixed, word_codes
from fareway.llm.storage import stored

SHINGLE_WORDS = 5
MIN_PERCENT = 75
HASHES = 75
BAND_ROWS = 5
#: Shingles of the documents that a task compares with those of another block at once.
BLOCK_SHINGLES = 250_000

_FACTORS = np.random.default_rng(75).integers(0, 2**63, (HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as sorted 64-bit hashes.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; one without words has none.
    """
    codes = word_codes(text)
    if not len(codes):
        return codes
    width = min(width, len(codes))
    size = len(codes) - width + 1
    joined = np.full(size, width, np.uint64)
    for i in range(width):
        joined += codes[i : size + i] * ODD[i]
    joined = np.sort(mixed(joined))
    return joined[np.concatenate(([True], joined[1:] != joined[:-1]))]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the min-max signature of a non-empty shingle set."""
    low = np.full(HASHES, 2**64 - 1, np.uint64)
    high = np.zeros(HASHES, np.uint64)
    for start in range(0, len(shingles), 2048):
        values = shingles[None, start : start + 2048] * _FACTORS
        low = np.minimum(low, values.min(axis=1))
        high = np.maximum(high, values.max(axis=1))
    bands = np.concatenate([low, high]).reshape(-1, BAND_ROWS)
    keys = (bands * ODD[:BAND_ROWS]).sum(axis=1, dtype=np.uint64)
    return mixed(keys + np.arange(len(bands), dtype=np.uint64) * ODD[61])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, prints, bands = [], [], []
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            shingles = shingle_set(text)
            counts.append(len(shingles))
            prints.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            bands.append(band_keys(shingles).view(np.int64) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(counts, pa.int64()),
                pa.array(prints, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc", "n_shingles", "print", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t).view(np.int64) for t in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc", "shingles"]
        )


def _links_in_block(min_percent: int):
    """Links between the documents of one block that join different components."""

    def find(table: pa.Table) -> pa.Table:
        sets = table.column("shingles").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        docs = table.column("doc").to_numpy()
        group = table.column("component").to_numpy().copy()
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        held = np.zeros(codes.max() + 1, np.int64)
        found = []
        for i in np.flatnonzero(asks):
            own = codes[starts[i] : starts[i] + sizes[i]]
            held[own] = 1
            both = np.add.reduceat(held[codes], starts)
            held[own] = 0
            near = 100 * both >= min_percent * (sizes[i] + sizes - both)
            for j in np.flatnonzero(near & (group != group[i])):
                if group[j] != group[i]:
                    found.append((docs[i], docs[j]))
                    group[group == group[j]] = group[i]
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return find


def _links_with_first(buckets: DataFrame, sets: DataFrame, firsts: DataFrame, min_percent: int) -> DataFrame:
    """Links between each document and the first document of its buckets."""
    pairs = (
        buckets.join(firsts, "key").where("doc != first").groupBy("doc", "first").agg(F.lit(1).alias("one"))
    )
    shared = F.size(F.array_intersect("shingles", "others"))
    return (
        pairs.join(sets, "doc")
        .join(sets.select(F.col("doc").alias("first"), F.col("shingles").alias("others")), "first")
        .select("doc", "first", shared.alias("shared"), (F.size("shingles") + F.size("others")).alias("total"))
        .where(f"100 * shared >= {min_percent} * (total - shared)")
        .select(F.col("doc").alias("a"), F.col("first").alias("b"))
    )


def _links_across(
    buckets: DataFrame, sets: DataFrame, firsts: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    """Links between documents of a bucket that are still in different components.

    In each bucket the documents outside its largest component ask, and all
    documents answer.  Both sides are dealt into blocks of as many shingles, so a
    group stays about as small however large its bucket and the documents are.
    """
    members = (
        buckets.join(firsts, "key")
        .where("doc != first")
        .join(components.withColumnRenamed("node", "doc"), "doc", "left")
        .select("key", "doc", "size", F.coalesce("component", "doc").alias("component"))
    )
    counted = members.groupBy("key", "component").agg(F.sum("size").alias("n"))
    mixed = (
        counted.groupBy("key")
        .agg(F.count("*").alias("parts"), F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"))
        .where("parts > 1")
        .select(
            "key",
            F.col("main.component").alias("main"),
            F.ceil(F.col("n") / BLOCK_SHINGLES).alias("answer_blocks"),
            F.ceil((F.col("n") - F.col("main.n")) / BLOCK_SHINGLES).alias("ask_blocks"),
        )
    )
    placed = stored(members.join(mixed, "key"))
    block = F.xxhash64("doc")
    answering = placed.select(
        "key",
        "doc",
        "component",
        F.lit(False).alias("asks"),
        F.pmod(block, "answer_blocks").alias("answer"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("ask_blocks") - 1)).alias("ask"),
    )
    asking = placed.where("component != main").select(
        "key",
        "doc",
        "component",
        F.lit(True).alias("asks"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("answer_blocks") - 1)).alias("answer"),
        F.pmod(block, "ask_blocks").alias("ask"),
    )
    return (
        answering.union(asking)
        .join(sets, "doc")
        .groupBy("key", "answer", "ask")
        .applyInArrow(_links_in_block(min_percent), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Group documents whose word shingles overlap by ``min_percent`` or more.

    Returns one row per document: its id, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (whether it is that id).  Ids are unique integers.  A null or
    blank text has no shingles and no links; exact copies always share a
    component; an empty table gives no rows; other columns are ignored.

    Documents with equal shingle sets are first reduced to one.  Two documents
    at the threshold share none of the 30 bands with probability 0.0003.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sketches = stored(
        texts.mapInArrow(_sketches, "doc long, n_shingles long, print binary, bands array<long>")
    )
    classes = stored(sketches.where("print is not null").groupBy("print").agg(F.min("doc").alias("same")))
    buckets = sketches.join(classes, F.col("doc") == F.col("same"), "leftsemi").select(
        "doc", F.col("n_shingles").alias("size"), F.explode("bands").alias("key")
    )
    firsts = stored(
        buckets.groupBy("key").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    buckets = stored(buckets.join(firsts, "key", "leftsemi"))
    wanted = buckets.select("doc").distinct()
    sets = stored(texts.join(wanted, "doc").mapInArrow(_sets, "doc long, shingles array<long>"))

    links = stored(_links_with_first(buckets, sets, firsts, min_percent))
    components = stored(connected_components(links))
    more = _links_across(buckets, sets, firsts, components, min_percent)
    components = connected_components(links.union(more)).select(F.col("node").alias("same"), "component")

    found = (
        sketches.select("doc", "n_shingles", "print")
        .join(classes, "print", "left")
        .join(components, "same", "left")
        .select(
            F.col("doc").alias(id_col),
            "n_shingles",
            F.coalesce("component", "same", "doc").alias("component_id"),
        )
    )
    return found.withColumn("kept", F.col("component_id") == F.col(id_col))
