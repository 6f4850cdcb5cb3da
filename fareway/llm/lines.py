"""Drop lines that many documents share, wherever they stand in a document.

Each document gives every line key it holds once, so counting rows per key
counts documents; only keys travel, the texts are joined with the positions to
drop in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from fareway.llm.storage import stored

MIN_LETTERS = 10
MIN_DOCS = 2


def line_key(line: bytes) -> bytes:
    """A UTF-8 line without ASCII white space at its ends, A-Z lower-cased."""
    return line.strip().lower()


def _keys(min_letters: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, hashes, positions = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                held: dict[bytes, list[int]] = {}
                for at, line in enumerate((text.as_py() or b"").split(b"\n")):
                    key = line_key(line)
                    if len(key) >= min_letters and len(key.decode("utf-8", "replace")) >= min_letters:
                        held.setdefault(xxhash.xxh3_128_digest(key), []).append(at)
                docs += [doc] * len(held)
                hashes += held.keys()
                positions += held.values()
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(hashes, pa.binary()), pa.array(positions, pa.list_(pa.int32()))],
                ["doc", "key", "positions"],
            )

    return keys


def _without_lines(most_lost: float):
    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("gone"), strict=True):
                text = text.as_py()
                lines = (text or "").split("\n")
                gone = {at for positions in gone.as_py() or [] for at in positions}
                if sum(len(lines[at]) for at in gone) > most_lost * len(text or ""):
                    gone = set()
                texts.append("\n".join([x for at, x in enumerate(lines) if at not in gone]) if gone else text)
                counts.append(len(lines))
                dropped.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array(texts, pa.string()), pa.array(counts), pa.array(dropped)],
                ["rest", "text", "n_lines", "n_dropped"],
            )

    return without


def without_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_letters: int = MIN_LETTERS,
    min_docs: int = MIN_DOCS,
    most_lost: float = 1.0,
) -> DataFrame:
    r"""Remove lines found in ``min_docs`` documents or more from all but the first.

    Lines end at ``\n`` and are compared without white space at their ends and
    in lower case (A-Z); keys under ``min_letters`` characters always stay.  The
    document with the smallest id keeps all its lines of a shared key.  A document
    keeps all its lines if more than the share ``most_lost`` of its characters would
    go: it is a copy as a whole, for near-duplicate removal to find.

    Returns ``text`` (the lines left), ``n_lines`` (before), ``n_dropped`` and
    ``rest``, a struct with the input's other columns under their own names.
    Ids are unique integers.  A null text stays null and counts as one empty
    line; an empty table gives no rows.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col))
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"), others.alias("rest"))
    keys = stored(
        rows.select("doc", "text").mapInArrow(_keys(min_letters), "doc long, key binary, positions array<int>")
    )
    shared = stored(  # apart from the join, so that Spark can split a very common key there
        keys.groupBy("key")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("n"))
        .where((F.col("n") >= min_docs) & (F.col("first") < F.col("last")))
        .select("key", "first")
    )
    gone = (
        keys.join(shared, "key").where("doc != first").groupBy("doc").agg(F.collect_list("positions").alias("gone"))
    )
    schema = StructType().add("rest", rows.schema["rest"].dataType).add("text", StringType())
    schema = schema.add("n_lines", LongType()).add("n_dropped", LongType())
    return rows.join(gone, "doc", "left").select("rest", "text", "gone").mapInArrow(_without_lines(most_lost), schema)
