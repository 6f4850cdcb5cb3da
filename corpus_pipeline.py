"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes what its predecessor kept.  ``run`` writes every stage's rows
as Parquet to a new folder under the shared checkpoint folder and reads them
again, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm import lines, near_text, packing, quality, spans
from fareway.session import new_work_dir

COMMON_LINE_DOCS = 10


def _with_text(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from a result that holds the new text apart from the rest."""
    return found.select("rest.*", "text").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.good_documents(docs)


def unshared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that stand in ten documents or more from all but the first.

    Copies share lines too, but have to stay alike for the next stage to find them.
    So lines of fewer documents stay, and a document that would lose over a third of
    its text keeps it.
    """
    return _with_text(lines.without_shared_lines(docs, min_docs=COMMON_LINE_DOCS, most_lost=1 / 3), docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_text.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "leftsemi")


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop passages that an earlier document holds, and documents of which that leaves too few words."""
    found = spans.without_repeated_passages(docs)
    enough = F.size(quality.words(F.col("text"))) >= quality.MIN_WORDS
    return _with_text(found.where((F.col("n_removed") == 0) | enough), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into full sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", unshared_lines),
    ("near dedup", no_near_duplicates),
    ("passage dedup", no_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
