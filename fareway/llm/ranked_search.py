"""Exact top-k text search by norm buckets of impact vectors.

A document's impact vector holds what each term of the items can add to a score,
so a score is the product of that vector and the counts of an item's terms.
Vectors are ordered by length over all tasks.  The longest ones are searched
first and give every item a score to beat.  By the Cauchy-Schwarz inequality an
item then skips every bucket whose longest vector is too short for it.  Inside a
bucket the item's rarest terms are looked up, and what the other terms could
still add bounds each score from above.  Only documents that may reach the score
to beat are scored in full, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.plain_words import word_lists
from fareway.llm.storage import stored

BEST = 10
#: Items whose terms travel to the tasks together: so many of them, or with so many terms.
BLOCK_ITEMS = 2000
BLOCK_TERMS = 200_000
#: Share of the vectors, the longest ones, that are searched first.
FIRST_SHARE = 0.02
RARE_TERMS = 6
SCALE = 1_000_000_000


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, Counter]]]:
    """Items with a term and the counts of their terms, in blocks of bounded size.

    Items come to the driver a partition at a time; a block is never empty.
    """
    block, terms = [], 0
    for item, text in items.select(id_col, text_col).distinct().toLocalIterator():
        counts = Counter(word for part in word_lists((text or "").encode()) for word in part)
        if not counts:
            continue
        if block and (len(block) == BLOCK_ITEMS or terms + len(counts) > BLOCK_TERMS):
            yield block
            block, terms = [], 0
        block.append((item, counts))
        terms += len(counts)
    if block:
        yield block


def _counted(words: dict[bytes, int]):
    """For each document with a term its number of terms, and those of ``words`` with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, totals, terms, counts = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                total, held = 0, []
                for part in word_lists(text.as_py()):
                    total += len(part)
                    held.append(np.array([c for c in map(words.get, part) if c is not None], np.int32))
                if total:
                    found, times = np.unique(np.concatenate(held), return_counts=True)
                    docs.append(doc)
                    totals.append(total)
                    terms.append(found.tobytes())
                    counts.append(times.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(totals, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                ["doc", "n", "terms", "counts"],
            )

    return count


def _holders(width: int):
    """How many of a task's documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=width)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    return count


def _impacts(weights: np.ndarray, docs: int, length: int):
    """The impact vector of each document that holds a term, and its length."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, impacts = [], []
            for total, terms, counts in zip(*(batch.column(c).to_pylist() for c in ("n", "terms", "counts")), strict=True):
                damping = 100 - 75 + 75 * total * docs // length
                times = np.frombuffer(counts, np.int64)
                own = weights[np.frombuffer(terms, np.int32)] * (SCALE * times // (1000 * times + 8 * damping))
                norms.append(float(np.sqrt((own.astype(float) ** 2).sum())))
                impacts.append(own.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(norms, pa.float64()), batch.column("terms"), pa.array(impacts, pa.binary())],
                ["doc", "norm", "terms", "impacts"],
            )

    return weigh


class Bucket:
    """Some documents' impact vectors, longest first."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.docs = batch.column("doc").to_numpy()
        self.norms = batch.column("norm").to_numpy()
        terms = batch.column("terms").to_pylist()
        self.sizes = np.array([len(t) for t in terms]) // 4
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = np.frombuffer(b"".join(terms), np.int32)
        self.impacts = np.frombuffer(b"".join(batch.column("impacts").to_pylist()), np.int64)
        order = np.argsort(self.terms, kind="stable")
        self.by_term = np.repeat(np.arange(len(self.docs)), self.sizes)[order], self.impacts[order]
        self.edges = np.searchsorted(self.terms[order], np.arange(width + 1))

    def possible(self, terms: np.ndarray, counts: np.ndarray, least: float) -> np.ndarray:
        """Documents whose score may reach ``least``; the item's terms come rarest first."""
        long_enough = int(np.searchsorted(-self.norms, -least / np.linalg.norm(counts), side="right"))
        seen, squares = np.zeros(long_enough), np.zeros(long_enough)
        for term, count in zip(terms[:RARE_TERMS], counts[:RARE_TERMS], strict=True):
            rows, impacts = (column[self.edges[term] : self.edges[term + 1]] for column in self.by_term)
            inside = np.searchsorted(rows, long_enough)
            seen[rows[:inside]] += count * impacts[:inside]
            squares[rows[:inside]] += impacts[:inside].astype(float) ** 2
        unseen = np.sqrt(np.maximum(self.norms[:long_enough] ** 2 - squares, 0) + 1)
        return np.flatnonzero(seen + np.linalg.norm(counts[RARE_TERMS:]) * unseen >= least)

    def scores(self, rows: np.ndarray, item: np.ndarray) -> np.ndarray:
        """The exact scores of documents for an item given as the count of every term."""
        sizes = self.sizes[rows]
        starts = np.cumsum(sizes) - sizes
        flat = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - starts, sizes)
        return np.add.reduceat(self.impacts[flat] * item[self.terms[flat]], starts)


def _search(items: list[tuple[np.ndarray, np.ndarray]], least: np.ndarray, width: int, best: int):
    """Each item's best documents of a task with at least the score to beat."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        to_beat, item = least.copy(), np.zeros(width, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            bucket = Bucket(batch, width)
            for i, (terms, counts) in enumerate(items):
                bound = max(1, to_beat[i]) * (1 - 1e-9)  # rounding must not lose a document
                rows = bucket.possible(terms, counts, bound)
                if not len(rows):
                    continue
                item[terms] = counts
                scores = bucket.scores(rows, item)
                item[terms] = 0
                good = scores >= max(1, to_beat[i])
                scores, docs = np.append(held[i][0], scores[good]), np.append(held[i][1], bucket.docs[rows[good]])
                first = np.lexsort((docs, -scores))[:best]
                held[i] = scores[first], docs[first]
                if len(first) == best:
                    to_beat[i] = max(to_beat[i], scores[first[-1]])
        found = np.repeat(np.arange(len(items)), [len(s) for s, _ in held])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), *(pa.array(np.concatenate([h[c] for h in held])) for c in (0, 1))], ["item", "score", "doc"]
        )

    return search


def _ranked(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search_block(texts: DataFrame, block: list[tuple[object, Counter]], best: int) -> DataFrame | None:
    """Rank all documents for the items of one block; None if no document has a term."""
    words = {word: i for i, word in enumerate(sorted({w for _, counts in block for w in counts}))}
    counted = stored(texts.mapInArrow(_counted(words), "doc long, n long, terms binary, counts binary"))
    docs, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not docs:
        return None
    holders = np.zeros(len(words), np.int64)
    of_terms = counted.select("terms").mapInArrow(_holders(len(words)), "term long, n long").groupBy("term").agg(F.sum("n"))
    for term, n in of_terms.collect():  # a row for each term of the block
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    items = []
    for _, counts in block:
        terms = np.array([words[w] for w in counts], np.int64)
        order = np.argsort(-weights[terms], kind="stable")
        items.append((terms[order], np.array(list(counts.values()), np.int64)[order]))
    vectors = stored(
        counted.where("length(terms) > 0")
        .mapInArrow(_impacts(weights, docs, length), "doc long, norm double, terms binary, impacts binary")
        .repartitionByRange(F.desc("norm"), "doc")
        .sortWithinPartitions(F.desc("norm"))
    )
    cut = vectors.approxQuantile("norm", [1 - FIRST_SHARE], 0.001)
    longest = F.col("norm") >= (cut[0] if cut else 0.0)

    def search(part: DataFrame, least: np.ndarray) -> DataFrame:
        return _ranked(part.mapInArrow(_search(items, least, len(words), best), "item long, score long, doc long"), best)

    first = stored(search(vectors.where(longest), np.zeros(len(items), np.int64)))
    least = np.zeros(len(items), np.int64)
    for i, score in first.where(F.col("rank") == best).select("item", "score").collect():  # at most one row for each item
        least[i] = score
    rest = search(vectors.where(~longest), least)
    return _ranked(first.union(rest).drop("rank"), best)


def search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    best: int = BEST,
) -> DataFrame:
    """The ``best`` documents for each item by a BM25 score in whole numbers.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    With N documents that hold a term, L terms in all, n in a document and df
    documents holding a term, its weight is floor(1000 ln((2N+2)/(2df+1))), a
    document's damping m is 25 + 75nN div L, and each term of the item adds its
    weight times (10^9 tf div (1000 tf + 8m)), repeats included.

    Returns the item column, ``rank`` (from 1), the document's id and ``score``,
    for scores above 0; equal scores rank by ascending id.  Ids of documents are
    unique integers.  A null text has no terms, and an item without terms finds
    nothing; rows equal in id and text are one item.  Empty tables give no rows;
    other columns are ignored.

    Items are searched in blocks of bounded size, each against all documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    kind = items.schema[item_col].dataType.simpleString()
    session = docs.sparkSession
    result = session.createDataFrame([], f"`{item_col}` {kind}, rank int, `{id_col}` long, score long")
    for block in item_blocks(items, item_col, item_text_col):
        found = _search_block(texts, block, best)
        if found is None:
            break
        names = session.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item long, name {kind}")
        result = result.union(
            found.join(names, "item").select(
                F.col("name").alias(item_col), "rank", F.col("doc").alias(id_col), "score"
            )
        )
    return result
