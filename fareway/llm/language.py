"""Language identification by naive Bayes over hashed character n-grams.

Training counts the n-grams of a bounded sample per language; the model is one
matrix of log-probabilities, of a size set by the number of buckets and
languages, and goes to the executors as a broadcast.  Whole batches of texts
are scored at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.word_tokens import slices

BUCKETS = 1 << 16
NGRAMS = (1, 2, 3)
LEAD = "\0" * (max(NGRAMS) - 1)
DOCS_PER_LANGUAGE = 3000
#: Texts that are scored at once, and code points of a longer text.
SLICE_BYTES = 500_000
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    log_probabilities: np.ndarray  # bucket x language


def letter_codes() -> np.ndarray:
    """For each code point the code of its lower-case letter, or 0 for no letter.

    The last entry stands for all code points from U+20000 on, ideographs.
    """
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x20001)], np.uint32)


def ngrams(texts: pa.Array, letters: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams of texts put end to end, each text's start, and the letters.

    A text begins with two blanks and owns the n-grams from there on, so none holds
    letters of two texts.
    """
    strings = [t or "" for t in texts.to_pylist()]
    points = np.frombuffer("".join([*(LEAD + s for s in strings), LEAD]).encode("utf-32-le", "replace"), np.uint32)
    codes = letters[np.minimum(points, len(letters) - 1)]
    starts = np.cumsum([0, *(len(s) + len(LEAD) for s in strings)])[:-1]
    rolling, grams = np.zeros(len(codes), np.uint32), []
    for n in range(1, max(NGRAMS) + 1):
        rolling = rolling * np.uint32(0x01000193)
        rolling[: len(codes) - n + 1] += codes[n - 1 :]
        if n in NGRAMS:
            mixed = (rolling + np.uint32(n)) * np.uint32(0x9E3779B1)
            grams.append((mixed >> np.uint32(32 - BUCKETS.bit_length() + 1))[: -len(LEAD)])
    return grams, starts, codes[: -len(LEAD)]


def gram_parts(text: str, letters: np.ndarray) -> Iterator[tuple[list[np.ndarray], bool]]:
    """A text's n-grams in parts of bounded size, each with whether it has a letter."""
    for start in range(0, max(1, len(text)), SLICE_BYTES):
        end = start + SLICE_BYTES
        grams, _, codes = ngrams(pa.array([text[start : end + len(LEAD)]]), letters)
        first = len(LEAD) if start else 0  # only the text's own beginning has blanks before it
        last = len(codes) if end >= len(text) else len(LEAD) + SLICE_BYTES
        yield [own[first:last] for own in grams], bool(codes.any())


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Learn from rows with a text and a label.

    At most about ``DOCS_PER_LANGUAGE`` different texts are used for each label,
    chosen by their hash; each counts once and whole, however many copies it has.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("lang")).dropna()
    code = F.xxhash64("text")
    share = rows.groupBy("lang").agg((F.lit(DOCS_PER_LANGUAGE) / F.count_distinct(code)).alias("share"))
    # A row for each language, as many as the model has columns: small enough to go to every task.
    chosen = rows.join(F.broadcast(share), "lang").where(F.pmod(code, F.lit(1_000_000)) < F.col("share") * 1_000_000)
    sample = chosen.dropDuplicates(["lang", "text"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, counts = letter_codes(), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for grams, _ in gram_parts(text.as_py(), letters):
                    for own in grams:
                        total += np.bincount(own, minlength=BUCKETS)
        for lang, total in counts.items():
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(held)), pa.array(held), pa.array(total[held])], ["lang", "bucket", "n"]
            )

    counted = (
        sample.select("lang", "text")
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = counted.column("lang").to_pylist()
    languages = sorted(set(names))
    counts = np.ones((BUCKETS, len(languages)))
    column = {lang: i for i, lang in enumerate(languages)}
    counts[counted.column("bucket").to_numpy(), [column[n] for n in names]] += counted.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most probable language of every whole text.

    Returns the id column, ``lang_pred`` and ``score``, the probability of that
    language given the text and equal shares of all languages.  A text that is
    null or has no letter is ``und`` with score 0, as is every text if the model
    has learned no language; an empty table gives no rows; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table = shared.value
        letters = letter_codes()
        for batch in batches:
            row = 0
            for texts in slices(batch.column(1), SLICE_BYTES):
                best, sure = np.full(len(texts), -1), np.zeros(len(texts))
                if len(texts) == 1 and len(texts[0].as_py() or "") > SLICE_BYTES:
                    sums, known = np.zeros((1, len(languages))), np.zeros(1, bool)
                    for grams, has_letter in gram_parts(texts[0].as_py(), letters):
                        sums += sum(table[own].sum(axis=0, dtype=np.float64) for own in grams)
                        known |= has_letter
                else:
                    grams, starts, codes = ngrams(texts, letters)
                    known = np.add.reduceat(codes > 0, starts, dtype=np.int64) > 0
                    sums = sum(np.add.reduceat(table[g], starts, axis=0, dtype=np.float64) for g in grams)
                if languages:
                    best = np.where(known, sums.argmax(axis=1), -1)
                    sure = np.where(known, 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
                names = [languages[i] if i >= 0 else UNKNOWN for i in best]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                    ["id", "lang_pred", "score"],
                )
                row += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
