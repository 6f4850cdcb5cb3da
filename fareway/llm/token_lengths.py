"""An exact histogram of document lengths that answers every context limit.

Documents are counted by their number of tokens.  Suffix sums over that small
table then tell, for any limit, how many documents are longer and how many
tokens remain when each document is cut at the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.storage import stored
from fareway.llm.word_tokens import TOKENIZER_FILE, WordEncoder, shared_file, slices, tokenizer_path

RANGE_TOKENS = 1024


def token_counts(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """The number of tokens of every document's whole text, in a column ``n_tokens``."""
    vocabulary = shared_file(docs.sparkSession, tokenizer or tokenizer_path(TOKENIZER_FILE))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary.value)
        for batch in batches:
            for texts in slices(batch.column(0)):
                counts = np.diff(encoder.encode(texts)[1], prepend=0)
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "n_tokens long")


def length_histogram(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """One row per length that occurs, with the totals for a limit of that length.

    Columns: ``n_tokens``; ``n_docs`` of exactly that length; ``docs_longer``
    and ``tokens_longer`` (documents above the limit and their tokens);
    ``tokens_truncated`` (what is left of all documents when each is cut at the
    limit); ``share_covered`` (share of documents at or below the limit, so the
    first row at or above q holds the q-quantile).  A null or empty text counts
    as zero tokens; an empty table gives no rows; other columns are ignored.
    """
    lengths = stored(token_counts(docs, text_col, tokenizer).groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    return with_suffix_sums(lengths)


def with_suffix_sums(lengths: DataFrame) -> DataFrame:
    """Add the totals of :func:`length_histogram` to rows of ``n_tokens`` and ``n_docs``.

    The sums run inside ranges of 1,024 lengths and over the ranges' totals, so
    no task sorts the whole table.
    """
    ranged = lengths.select(
        "n_tokens", "n_docs", F.floor(F.col("n_tokens") / RANGE_TOKENS).alias("span")
    ).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = (
        ranged.groupBy("span")
        .agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens"))
        .select(
            "span",
            F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
            F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
            F.sum("docs").over(whole).alias("all_docs"),
            F.sum("tokens").over(whole).alias("all_tokens"),
        )
    )
    inside = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("docs_above") + F.coalesce(F.sum("n_docs").over(inside), F.lit(0))
    tokens = F.col("tokens_above") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return (
        ranged.join(spans, "span")
        .withColumns({"docs_longer": longer, "tokens_longer": tokens})
        .select(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "tokens_longer",
            (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias(
                "tokens_truncated"
            ),
            (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_covered"),
        )
    )
