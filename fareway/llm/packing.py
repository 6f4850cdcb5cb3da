"""Pack tokenized documents into training sequences of several context sizes.

Each document fills as many of the longest windows as it can; what remains goes
to the shortest context size that holds it.  Every size is then packed on its
own: a window takes the longest remainder left in its tier, the gap is filled
with whole remainders of shorter tiers, and what still is open with the
beginning of one more, whose rest goes back to its tier.  Windows are therefore
full.  The last tokens of a task fill windows that halve in size, so nothing is
padded.

Packing needs no shuffle: a task packs the documents it reads, keeps only a
bounded pool of remainders, and numbers its sequences by its partition.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fareway.llm.word_tokens import TOKENIZER_FILE, WordEncoder, shared_file, slices, tokenizer_path

CONTEXT_SIZES = (512, 1024, 2048, 4096)
END_ID = 2
POOL_TOKENS = 1_000_000
STEP_TOKENS = 65_536
BATCH_TOKENS = 2_000_000

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "context_size int, step_group long, ids binary"
)


class Packer:
    """Packs the documents of one task."""

    def __init__(self, task: int, sizes: tuple[int, ...]):
        self.sizes = sorted(sizes)
        self.first = task << 33
        self.sequences = 0
        self.by_size: Counter = Counter()
        self.tiers: list[list[tuple]] = [[] for _ in self.sizes]
        self.pooled = 0
        self.pieces: list[tuple] = []
        self.packed = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Give a document full windows of the longest size and pool the rest."""
        longest, total = self.sizes[-1], len(ids)
        for start in range(0, total - longest + 1, longest):
            self._window([(longest, doc_id, start, total, ids[start : start + longest])], longest)
        self._pool(doc_id, total - total % longest, total, ids[total - total % longest :])
        if self.pooled > POOL_TOKENS:
            self.pack(self.sizes[-1])

    def _pool(self, doc_id: int, start: int, total: int, ids: np.ndarray) -> None:
        if len(ids):
            tier = self.tiers[bisect.bisect_left(self.sizes, len(ids))]
            bisect.insort(tier, (len(ids), doc_id, start, total, ids), key=lambda x: x[:3])
            self.pooled += len(ids)

    def _longest(self, most: int) -> tuple | None:
        """Take the longest remainder of at most ``most`` tokens out of the pool."""
        for tier in reversed(self.tiers):
            at = bisect.bisect_right(tier, most, key=lambda x: x[0])
            if at:
                self.pooled -= tier[at - 1][0]
                return tier.pop(at - 1)
        return None

    def _window(self, parts: list[tuple], size: int) -> None:
        group = self.by_size[size] * size // STEP_TOKENS
        self.by_size[size] += 1
        offset = 0
        for length, doc_id, start, total, ids in parts:
            step = self.first + (group << 13) + size.bit_length()
            self.pieces.append(
                (doc_id, start, length, total, self.first + self.sequences, offset, size, step, ids.tobytes())
            )
            offset += length
            self.packed += length
        self.sequences += 1

    def _fill(self, size: int) -> None:
        """Pack one full window out of a pool that holds enough tokens for it."""
        parts, gap = [], size
        while gap:
            part = self._longest(gap)
            if part is None:  # every remainder is longer than the gap: cut the shortest
                tier = next(t for t in self.tiers if t)
                length, doc_id, start, total, ids = tier.pop(0)
                self.pooled -= length
                self._pool(doc_id, start + gap, total, ids[gap:])
                part = (gap, doc_id, start, total, ids[:gap])
            parts.append(part)
            gap -= part[0]
        self._window(parts, size)

    def pack(self, keep: int) -> None:
        """Pack the pool tier by tier until fewer than ``keep`` tokens are left."""
        for size, tier in zip(reversed(self.sizes), reversed(self.tiers), strict=True):
            while tier and self.pooled >= max(size, keep):
                self._fill(size)

    def finish(self) -> None:
        """Pack all that is left, the last tokens into windows that halve in size."""
        self.pack(0)
        while self.pooled:
            self._fill(min(self.sizes[-1], 1 << (self.pooled.bit_length() - 1)))

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.pieces, strict=True)) or [[]] * 9
        self.pieces, self.packed = [], 0
        kinds = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
        names = [x.split()[0] for x in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    sizes: tuple[int, ...] = CONTEXT_SIZES,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize whole documents and pack them into full sequences.

    ``sizes`` are the context sizes, powers of two.  Returns one row per piece
    of a document: ``doc_id``, ``start`` and ``length`` (its place among the
    document's ids), ``doc_tokens`` (all ids of the document, ``end_id``
    included), ``sequence_id`` and ``offset`` (its place in a sequence),
    ``context_size`` (tokens of the sequence), ``step_group`` (sequences of one
    size that make up a training step of 65,536 tokens) and ``ids`` (little-endian
    32-bit integers).  Each id of each document is in exactly one piece.  A null
    or empty text is a document of ``end_id`` alone; repeated rows are packed as
    often as they occur; an empty table gives no rows; other columns are ignored.
    """
    vocabulary = shared_file(docs.sparkSession, tokenizer or tokenizer_path(TOKENIZER_FILE))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary.value)
        packer = Packer(TaskContext.get().partitionId(), sizes)
        for batch in batches:
            row = 0
            for texts in slices(batch.column(1)):
                ids, ends = encoder.encode(texts)
                for own in np.split(ids, ends[:-1]):
                    packer.add(batch.column(0)[row].as_py(), np.append(own, np.uint32(end_id)))
                    row += 1
                if packer.packed > BATCH_TOKENS:
                    yield packer.taken()
        packer.finish()
        yield packer.taken()

    return docs.selectExpr(f"cast(`{id_col}` as bigint) as doc_id", f"`{text_col}` as text").mapInArrow(
        pack, PIECES
    )
