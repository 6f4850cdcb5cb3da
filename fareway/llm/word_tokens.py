"""Token ids of whole texts under a tokenizer that never joins words.

A tokenizer whose tokens never span white space gives a text the ids of its
words one after another, so each worker encodes a word once and remembers it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 500_000
CACHED_WORD_LETTERS = 40
SLICE_BYTES = 4_000_000

#: Latin letters, which the tokenizer lower-cases and keeps together.
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

#: Marks that end a word; the tokenizer makes a word of its own of them.  Without
#: those of its special tokens and the apostrophe, which may begin a suffix.
WORD_THEN_MARK = r"([a-z0-9])([!-&(-/:;=?@\[-`{}~]+)(\s)"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file's text, sent to the executors, which need no copy of it.

    Its size is that of the vocabulary, whatever the data.
    """
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a string array of about ``most_bytes``, one text at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield texts.slice(start, end - start)
        start = end


def joined_ids(words: pa.ListArray, encoder: dict) -> tuple[np.ndarray, np.ndarray]:
    """The ids of lists of words, end to end, and where each list's ids end.

    ``encoder`` gives a word's ids as little-endian 32-bit integers; it is asked
    once for every different word.
    """
    coded = words.flatten().dictionary_encode()
    at = coded.indices.to_numpy()
    found = [encoder[w] if w else b"" for w in coded.dictionary.to_numpy(zero_copy_only=False)]
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[at]
    ends = np.cumsum(lengths)
    places = np.repeat(starts[at] - (ends - lengths), lengths)
    places += np.arange(len(places))
    bounds = words.offsets.to_numpy()
    return np.frombuffer(b"".join(found), "<u4")[places], np.concatenate(([0], ends))[bounds[1:] - bounds[0]]


class WordEncoder(dict):
    """Ids of words as little-endian 32-bit integers, remembered up to a bound."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word):
            letters = word.lower() if word.isascii() else map(self.letters.__getitem__, word.lower().encode())
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize("".join(letters))])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= CACHED_WORD_LETTERS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts, end to end, and where each text's ids end.

        Every different word of the texts is looked up once.  A null or blank
        text has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        marked = pc.replace_substring_regex(pc.ascii_lower(texts), WORD_THEN_MARK, r"\1 \2\3")
        words = pc.ascii_split_whitespace(marked)
        return joined_ids(words, self)
