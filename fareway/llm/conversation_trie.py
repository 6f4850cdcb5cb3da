"""Prefix tree of conversations: which beginnings conversations share, and what sharing them saves.

Each task puts its conversations into a z-fast trie, which holds only places
where conversations part or end.  A place hangs on a hash of the beginning up to
its handle, the depth on its edge that the highest power of two divides, so a
conversation finds where it leaves the trie by a few lookups, however long it is.
The edges are then expanded to one node for each turn and added up over all
tasks: a beginning that very many conversations share leaves each task once.

Every node belongs to its smallest member, so a conversation owns the lower end
of its own path.  Totals over subtrees are sums along these ends, and each end
adds its sum to the nodes above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.storage import stored

#: Key of the empty beginning.
ROOT = bytes(16)
#: Turns of a conversation in one row, and turns that a task's trie holds at most before it is written out.
PIECE_TURNS = 10_000
HELD_TURNS = 400_000


class PrefixTree(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


def handle_depth(above: int, below: int) -> int:
    """The number in (above, below] that the highest power of two divides."""
    return below & (-1 << ((above ^ below).bit_length() - 1))


class FatTrie:
    """A z-fast trie over lists of prefix keys that all begin with the same key."""

    def __init__(self) -> None:
        self.paths: list[list[bytes]] = []  # a conversation through each place
        self.sizes: list[list[int]] = []
        self.depths: list[int] = []
        self.above: list[int] = []
        self.members: list[int] = []
        self.smallest: list[int] = []
        self.handles: dict[bytes, int] = {}
        self.edges: dict[bytes, int] = {}  # by the first key below the place above
        self.turns = 0

    def exit_place(self, path: list[bytes]) -> int:
        """The lowest place that lies wholly on a path, or -1, by fat binary search."""
        low, high, found = 0, len(path), -1
        while low < high:
            middle = handle_depth(low, high)
            place = self.handles.get(path[middle - 1])
            if place is None:
                high = middle - 1
                continue
            depth = self.depths[place]
            if depth > len(path) or self.paths[place][depth - 1] != path[depth - 1]:
                return self.above[place]  # the path leaves on the edge to this place
            low, found = depth, place
        return found

    def _hang(self, place: int) -> None:
        """Enter a place under its handle and its edge."""
        top = self.depths[self.above[place]] if self.above[place] >= 0 else 0
        path, depth = self.paths[place], self.depths[place]
        self.handles[path[handle_depth(top, depth) - 1]] = place
        self.edges[path[top]] = place

    def _new(self, path: list[bytes], sizes: list[int], depth: int, above: int) -> int:
        for column, value in (
            (self.paths, path), (self.sizes, sizes), (self.depths, depth), (self.above, above),
            (self.members, 0), (self.smallest, 2**63 - 1),
        ):
            column.append(value)
        return len(self.paths) - 1

    def insert(self, path: list[bytes], sizes: list[int], conversation: int) -> None:
        """Add a conversation by the keys of all its beginnings."""
        place = self.exit_place(path)
        depth = self.depths[place] if place >= 0 else 0
        if depth < len(path):
            below = self.edges.get(path[depth])
            if below is not None:  # it leaves within an edge, which is split there
                other, low, high = self.paths[below], depth + 1, min(len(path), self.depths[below])
                while low < high:
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if other[middle - 1] == path[middle - 1] else (low, middle - 1)
                del self.handles[other[handle_depth(depth, self.depths[below]) - 1]]
                place, depth = self._new(other, self.sizes[below], low, place), low
                self._hang(place)
                self.above[below] = place
                self._hang(below)
            if depth < len(path):
                place = self._new(path, sizes, len(path), place)
                self._hang(place)
                self.turns += len(path)
        self.members[place] += 1
        self.smallest[place] = min(self.smallest[place], conversation)

    def expanded(self) -> Iterator[tuple]:
        """Each turn of each edge: key, key above, depth, bytes, members and the smallest of them."""
        for place in sorted(range(len(self.paths)), key=self.depths.__getitem__, reverse=True):
            above, path, sizes = self.above[place], self.paths[place], self.sizes[place]
            members, smallest = self.members[place], self.smallest[place]
            if above >= 0:
                self.members[above] += members
                self.smallest[above] = min(self.smallest[above], smallest)
            for at in range(self.depths[above] if above >= 0 else 0, self.depths[place]):
                yield path[at], path[at - 1] if at else None, at, sizes[at], members, smallest


PIECES = pa.schema(
    [("conv", pa.int64()), ("start", pa.int64()), ("above", pa.binary()), ("keys", pa.list_(pa.binary())),
     ("sizes", pa.list_(pa.int64())), ("last", pa.bool_())]
)
NODES = pa.schema(
    [("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()),
     ("members", pa.int64()), ("conv", pa.int64())]
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as conversations with a key for every beginning, in pieces of bounded length."""
    conv, start, above, keys, sizes = None, 0, None, [], []
    for batch in batches:
        found = []
        for own, code, size in zip(*(batch.column(c).to_pylist() for c in ("conv", "code", "size")), strict=True):
            if own != conv:
                if conv is not None:
                    found.append((conv, start, above, keys, sizes, True))
                conv, start, above, keys, sizes = own, 0, None, [ROOT], [0]
            if code is None:
                continue
            if len(keys) == PIECE_TURNS:
                found.append((conv, start, above, keys, sizes, False))
                start, above, keys, sizes = start + len(keys), keys[-1], [], []
            keys.append(xxhash.xxh3_128_digest((keys[-1] if keys else above) + code))
            sizes.append(size)
        yield _batch(found, PIECES)
    if conv is not None:
        yield _batch([(conv, start, above, keys, sizes, True)], PIECES)


def _shared_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of this task's conversations.  Those of several pieces pass the trie by."""
    trie = FatTrie()
    for batch in batches:
        long_ones = []
        for conv, start, above, keys, sizes, last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if last and not start:
                trie.insert(keys, sizes, conv)
            else:
                parents = [above, *keys[:-1]]
                depths = range(start, start + len(keys))
                long_ones += [(k, p, d, s, 1, conv) for k, p, d, s in zip(keys, parents, depths, sizes, strict=True)]
        if long_ones:
            yield _batch(long_ones, NODES)
        if trie.turns > HELD_TURNS:
            yield from _written(trie)
            trie = FatTrie()
    yield from _written(trie)


def _written(trie: FatTrie) -> Iterator[pa.RecordBatch]:
    rows = []
    for row in trie.expanded():
        rows.append(row)
        if len(rows) == 20_000:
            yield _batch(rows, NODES)
            rows = []
    yield _batch(rows, NODES)


def prefix_tree(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    ids: DataFrame | None = None,
) -> PrefixTree:
    """The tree of all beginnings of conversations, down to whole conversations.

    A beginning is a sequence of turns, each a role and a text; the root is the
    empty one, of depth 0.  Turns are ordered by number, null first, and turns of
    equal number by their hash.  A null role or text is an empty one, and turns
    without a conversation id are left out.  ``ids`` may list conversations that
    have no turns; they end at the root.

    ``nodes`` has a row for each distinct beginning: ``node`` (its key), ``conv_id``
    (the smallest conversation that begins so), ``depth``, ``parent_conv_id`` (that
    of the node above, null at the root), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children at or below it) and ``saved_bytes``, what storing each
    last turn at or below it once saves in UTF-8 bytes of text.  ``ends`` has each
    conversation's id and the node where it ends.  An empty table has no nodes.

    Beginnings are compared by 128-bit hashes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    told = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"),
        F.col(turn_col).alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))).alias("code"),
        F.octet_length(text).cast("long").alias("size"),
    )
    if ids is not None:
        named = ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv"))
        told = told.unionByName(named, allowMissingColumns=True)
    order = ["conv", F.asc_nulls_first("turn"), F.asc_nulls_first("code")]
    pieces = stored(
        told.repartition("conv")
        .sortWithinPartitions(*order)
        .select("conv", "code", "size")
        .mapInArrow(
            _pieces, "conv long, start long, above binary, keys array<binary>, sizes array<long>, last boolean"
        )
    )
    nodes = stored(
        pieces.mapInArrow(_shared_nodes, "key binary, parent binary, depth long, size long, members long, conv long")
        .groupBy("key", "parent", "depth", "size")
        .agg(F.sum("members").alias("members"), F.min("conv").alias("conv"))
    )

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv").alias("parent_conv"))
    placed = (
        nodes.join(children, "key", "left")
        .join(parents, "parent", "left")
        .select(
            "key",
            "depth",
            "conv",
            "parent_conv",
            "members",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("leaves"),
            ((F.col("members") - 1) * F.col("size")).alias("saved"),
        )
    )
    upward = Window.partitionBy("conv").orderBy(F.desc("depth"))
    summed = stored(
        placed.withColumns({"leaves": F.sum("leaves").over(upward), "saved": F.sum("saved").over(upward)})
    )
    tops = summed.groupBy("conv").agg(
        F.min("depth").alias("top"), F.max("leaves").alias("more_leaves"), F.max("saved").alias("more_saved")
    )
    above = F.slice("keys", 1, F.least(F.size("keys"), (F.col("top") - F.col("start")).cast("int")))
    added = (
        pieces.join(tops, "conv")
        .where("start < top")
        .select(F.explode(above).alias("key"), "more_leaves", "more_saved")
        .groupBy("key")
        .agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
    )
    described = summed.join(added, "key", "left").select(
        F.col("key").alias("node"),
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("parent_conv").alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_bytes"),
    )
    ends = pieces.where("last").select(F.col("conv").alias("conv_id"), F.element_at("keys", -1).alias("node"))
    return PrefixTree(described, ends)
