"""Rule-based quality filtering as a short-circuit cascade of column expressions.

A document is rejected by the first rule it breaks, so the order of the rules
changes the cost but not the verdict.  The order is measured: each rule runs
alone over a small sample, and rules that reject most per second come first.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SAMPLE_DOCS = 2000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it as often as ``body`` needs it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The runs of a text without ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def word_chars(parts: Column) -> Column:
    """Characters inside words."""
    return F.length(F.array_join(parts, "")).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters of markup and filler: ``# * $ % & | < >``."""
    return F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def _covered(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once."""

    def places(ordered: Column) -> Column:
        following = F.slice(ordered, F.lit(2), F.size(ordered))
        left = F.zip_with(ordered, following, lambda a, b: F.when(a["hash"] == b["hash"], a["at"]))
        right = F.zip_with(ordered, following, lambda a, b: F.when(a["hash"] == b["hash"], b["at"]))
        return F.sort_array(F.array_distinct(F.array_compact(F.concat(left, right))))

    def covered(at: Column) -> Column:
        following = F.slice(at, F.lit(2), F.size(at))
        steps = F.zip_with(at, following, lambda a, b: F.least(F.lit(WINDOW_WORDS), b - a))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return let(let(ordered, places), covered)


def repeated_words(parts: Column) -> Column:
    """Words inside 8-word windows that occur twice or more, first occurrences included."""

    def joined(hashes: Column, step: int) -> Column:
        """Hashes of runs twice as long, from each one and the one ``step`` places on."""
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, F.lit(step + 1), F.size(h)), lambda a, b: F.xxhash64(a, b)))

    windows = F.slice(joined(joined(joined(parts, 1), 2), 4), F.lit(1), F.size(parts) - (WINDOW_WORDS - 1))
    counted = let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(_covered(w)),
    )
    return F.when(F.size(parts) > WINDOW_WORDS, counted).otherwise(F.lit(0).cast("long"))


class Measures(NamedTuple):
    """What the rules look at, as columns; each is computed only where a rule needs it."""

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, text: Column, parts: Column) -> Measures:
        return cls(
            F.size(parts).cast("long"),
            word_chars(parts),
            symbol_count(text),
            duplicate_lines(text),
            repeated_words(parts),
        )


#: Each rule: whether a document with these measures is rejected.
RULES: dict[str, Callable[[Measures], Column]] = {
    "few_words": lambda m: m.n_words < MIN_WORDS,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.word_chars,
    "duplicate_lines": lambda m: 20 * m.n_dup_lines > m.n_words,
    "word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 25 * m.n_words),
}
BASE_RULES = ("few_words", "repeated_passages")


def cascade_order(docs: DataFrame, text_col: str = "text", rules: tuple[str, ...] = tuple(RULES)) -> list[str]:
    """Order rules by the share of documents they reject per second of work.

    Both are measured on about ``SAMPLE_DOCS`` documents; the verdicts do not
    depend on them.
    """
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    sample = docs.select(F.col(text_col).alias("text")).sample(share, seed=1).persist()
    gain = {}
    try:
        total = max(1, sample.count())
        for name in rules:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(~passes(F.col("text"), [name]))).first()[0]
            gain[name] = rejected / total / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def verdict(measures: Measures, order: list[str]) -> Column:
    """True unless a rule rejects the document; later rules run only if earlier ones pass."""
    passed = F.lit(True)
    for name in reversed(order):
        passed = F.when(RULES[name](measures), F.lit(False)).otherwise(passed)
    return passed


def passes(text: Column, order: list[str]) -> Column:
    """The verdict on a text, measuring no more than the rules up to the first failure need."""
    return let(words(text), lambda parts: verdict(Measures.of(text, parts), order))


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text no rule rejects.

    A null, empty or very short text is rejected; an empty table stays empty.
    """
    return docs.where(passes(F.col(text_col), cascade_order(docs, text_col)))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's measures and verdict.

    Returns the id column, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too
    short or too repetitive) and ``kept`` (no rule rejects it).  A null text has
    no words and fails; repeated rows are judged alike; an empty table gives no
    rows; other columns are ignored.
    """
    text = F.col("text")
    order = cascade_order(docs, text_col, tuple(r for r in RULES if r not in BASE_RULES))

    def measured(parts: Column) -> Column:
        columns = Measures.of(text, parts)._asdict()
        return F.struct(*(column.alias(name) for name, column in columns.items()))

    def judged(found: Column) -> Column:
        measures = Measures(*(found[name] for name in Measures._fields))
        failed = ~verdict(measures, list(BASE_RULES))
        return F.struct(
            found.alias("measures"),
            failed.alias("base_failed"),
            F.when(failed, False).otherwise(verdict(measures, order)).alias("kept"),
        )

    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .select("id", let(let(words(text), measured), judged).alias("found"))
        .select(F.col("id").alias(id_col), "found.measures.*", "found.base_failed", "found.kept")
    )
