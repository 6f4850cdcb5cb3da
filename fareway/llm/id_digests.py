"""A digest of the ids in each group, for comparing groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_IDS = 50_000


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of (group, id) as runs of ids in one text."""
    group, ids = None, []
    for batch in batches:
        found = []
        for own, one in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if ids and (own != group or len(ids) == RUN_IDS):
                found.append((group, ids[0], ",".join(map(str, ids))))
                ids = []
            group = own
            ids.append(one)
        yield _table(found)
    yield _table([(group, ids[0], ",".join(map(str, ids)))] if ids else [])


def _table(rows: list[tuple]) -> pa.RecordBatch:
    groups, firsts, texts = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(groups, pa.binary()), pa.array(firsts, pa.int64()), pa.array(texts, pa.string())],
        ["group", "first", "text"],
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs as one SHA-256 for each group; only one run is held at a time."""
    group, digest = None, None
    for batch in batches:
        groups, digests = [], []
        for own, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if own == group:
                digest.update(b"," + text.encode())
                continue
            if digest:
                groups.append(group)
                digests.append(digest.hexdigest())
            group, digest = own, hashlib.sha256(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array(groups, pa.binary()), pa.array(digests, pa.string())], ["group", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([digest.hexdigest()])], ["group", "sha256"])


def id_digests(members: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """SHA-256 (lower-case hex) of each group's ids as decimals in ascending order, joined by commas.

    Groups are binary keys, ids integers; rows with a null in either are left
    out.  Returns the group column and ``sha256``.  Ids are sorted over all tasks
    and reach a group's digest as long runs, so a group may be of any size.
    """
    rows = members.select(F.col(group_col).alias("group"), F.col(id_col).cast("long").alias("id")).dropna()
    runs = (
        rows.repartitionByRange("group", "id")
        .sortWithinPartitions("group", "id")
        .mapInArrow(_runs, "group binary, first long, text string")
    )
    found = runs.repartition("group").sortWithinPartitions("group", "first")
    return found.mapInArrow(_digests, "group binary, sha256 string").withColumnRenamed("group", group_col)
