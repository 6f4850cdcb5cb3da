"""Remove passages that repeat across documents, by sliding spans of sentences.

Every run of consecutive sentences with eighteen words or just over is hashed.
A run found in several documents stays in the one with the smallest id, and a
run found twice in a document stays in its first place; each sentence that
another such run covers goes.  Sliding by one sentence finds a passage wherever
it starts.

Sentences also end inside every window of nine words, at the word with the
smallest hash.  Away from its first and last eight words a passage is so cut in
the same places wherever it stands, and one of 51 words or more always holds a
whole run.  A few words may stay at each end of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from fareway.llm.hashing import ODD, mixed, word_codes
from fareway.llm.storage import stored

SPAN_WORDS = 18
SHORT_TEXT_WORDS = 10
CUT_WINDOW = 9
_BACK = np.uint64(pow(int(ODD[3]), -1, 2**64))


def sentence_spans(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the sentences of a UTF-8 text start, a hash for the run from each one on, and the sentence after it.

    A run goes on until it has eighteen words.  The hash is 0 where the text ends
    before, but a whole text of ten words or more is a run.  A sentence ends with
    a stop, its line or the word with the smallest hash among any nine in a row,
    the last one of equals.
    """
    codes = word_codes(text)
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.frombuffer(text, np.uint8)
    blank = (letters == 32) | ((letters >= 9) & (letters <= 13))
    before = np.concatenate(([True], blank[:-1]))
    starts = np.flatnonzero(~blank & before)
    ends = np.append(np.flatnonzero(blank & ~before), len(letters))[: len(starts)]
    lines = np.cumsum(letters == 10)
    last = letters[ends - 1]
    stop = (last == 46) | (last == 33) | (last == 63)
    stop[:-1] |= lines[starts[1:]] > lines[starts[:-1]]
    if len(codes) >= CUT_WINDOW:
        windows = np.lib.stride_tricks.sliding_window_view(codes, CUT_WINDOW)
        stop[np.arange(len(windows)) + CUT_WINDOW - 1 - windows[:, ::-1].argmin(axis=1)] = True

    first = np.concatenate(([0], np.flatnonzero(stop[:-1]) + 1))
    edges = np.append(first, len(codes))
    after = np.searchsorted(edges, first + SPAN_WORDS)
    if len(codes) >= SHORT_TEXT_WORDS:
        after[0] = min(after[0], len(first))
    whole = after < len(edges)
    after = np.minimum(after, len(first))
    powers = np.cumprod(np.full(len(codes), ODD[3], np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers)))
    back = np.cumprod(np.full(len(codes), _BACK, np.uint64))  # makes the sum the same wherever the run starts
    spans = np.where(whole, mixed((sums[edges[after]] - sums[first]) * back[first]), np.uint64(0))
    bounds = starts[first]
    bounds[0] = 0
    return bounds, spans.view(np.int64), after


def without(text: bytes, gone: np.ndarray) -> tuple[bytes, int, int]:
    """The text without spans in ``gone`` or met before, its sentences and how many went."""
    bounds, spans, after = sentence_spans(text)
    if not len(bounds):
        return text, 0, 0
    again = np.ones(len(spans), bool)
    again[np.unique(spans, return_index=True)[1]] = False
    found = np.flatnonzero((again | np.isin(spans, gone)) & (spans != 0))
    if not len(found):
        return text, len(bounds), 0
    change = np.zeros(len(bounds) + 1, np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, after[found], -1)
    covered = np.cumsum(change[:-1]) > 0
    edges = np.append(bounds, len(text))
    left = b"".join(text[edges[i] : edges[i + 1]] for i in np.flatnonzero(~covered))
    return left, len(bounds), int(covered.sum())


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [np.unique(sentence_spans(t)[1]) for t in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.int64()))], ["doc", "spans"])


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, gone in zip(batch.column("text").cast(pa.binary()), batch.column("gone"), strict=True):
            left, count, covered = without(text.as_py() or b"", np.array(gone.as_py() or [], np.int64))
            texts.append(left if text.is_valid else None)
            counts.append(count)
            removed.append(covered)
        yield pa.RecordBatch.from_arrays(
            [batch.column("rest"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(removed)],
            ["rest", "text", "n_sentences", "n_removed"],
        )


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove sentences of passages that stand in an earlier document or place.

    Sentences are compared by their words, A-Z lower-cased.  Returns ``text``
    (what is left, otherwise unchanged), ``n_sentences`` (before), ``n_removed``
    and ``rest``, a struct with the input's other columns under their own names.
    Ids are unique integers.  A null text stays null; a copy of an earlier
    document becomes empty if it has ten words or more; an empty table gives no
    rows.

    Spans are compared by 64-bit hashes: among a trillion different spans one
    in twenty million is taken for another.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col))
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"), others.alias("rest"))
    spans = stored(rows.select("doc", "text").mapInArrow(_spans, "doc long, spans array<long>")).select(
        "doc", F.explode("spans").alias("span")
    ).where("span != 0")
    repeated = stored(  # apart from the join, so that Spark can split a very common span there
        spans.groupBy("span").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    gone = spans.join(repeated, "span").where("doc != first").groupBy("doc").agg(F.collect_list("span").alias("gone"))
    schema = StructType().add("rest", rows.schema["rest"].dataType).add("text", StringType())
    schema = schema.add("n_sentences", LongType()).add("n_removed", LongType())
    return rows.join(gone, "doc", "left").select("rest", "text", "gone").mapInArrow(_without_spans, schema)
