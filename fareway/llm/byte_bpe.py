"""Byte-level BPE encoding without merging, and decoding through a byte table.

A sequence of tokens is what the merges make of its bytes exactly when every
two neighbours in it are what the merges make of their own bytes.  So a word is
encoded left to right: an Aho-Corasick automaton gives the longest token at
each place, a table of compatible pairs tells whether it may follow the last
token, and if not a shorter token, or a shorter predecessor, is tried.  Places
found to lead nowhere are not entered again, which keeps the time linear.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.word_tokens import byte_letters, joined_ids, shared_file, slices, tokenizer_path

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_WORDS = 500_000
CACHED_WORD_LETTERS = 40

#: How byte-level vocabularies of this family cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Marks that end a word, which the pattern keeps apart from it.
WORD_THEN_MARK = r"([A-Za-z0-9])([!-&(-/:-@\[-`{-~]+)(\x00)"


class CompatiblePairs(dict):
    """The pair-compatibility table, filled in as pairs of tokens turn up."""

    def __init__(self, compatible: Callable[[int, int], bool]):
        self.compatible = compatible

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[pair] = self.compatible(*pair)
        return self[pair]


class ByteBpe(dict):
    """A byte-level BPE vocabulary; as a dict, the ids of words it has met."""

    def __init__(self, tokenizer_json: str):
        parsed = json.loads(tokenizer_json)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        pieces = {i: bytes(map(byte_of.__getitem__, t)) for t, i in parsed["model"]["vocab"].items()}
        self.ids = {piece: i for i, piece in pieces.items()}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        pieces |= {i: text.encode() for text, i in self.special.items()}
        self.pieces = [pieces[i] for i in range(len(pieces))]
        self.offsets = np.cumsum([0, *map(len, self.pieces)])
        self.bytes = np.frombuffer(b"".join(self.pieces), np.uint8)

        merges = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
        own = parsed["model"]["vocab"]
        self.ranks = {(own[left], own[right]): rank for rank, (left, right) in enumerate(merges)}
        self.parts = {own_id: None for own_id in own.values()}
        for (left, right), rank in self.ranks.items():
            self.parts[self.ids[self.pieces[left] + self.pieces[right]]] = (left, right, rank)
        self.edges: tuple[dict, dict] = ({}, {})
        self.pairs = CompatiblePairs(self.compatible)

        self.id_bytes = [i.to_bytes(4, "little") for i in range(len(self.pieces))]
        self.sizes = [len(piece) for piece in self.pieces]
        self.shorter = [self.longest_prefix(piece) for piece in self.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece.decode("latin-1"), (len(piece), i))
        self.automaton.make_automaton()
        self.words = regex.compile(WORDS)
        specials = "|".join(map(regex.escape, self.special))
        self.specials = regex.compile(f"({specials})")
        self.irregular = r"\x00| (?:[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]|$)" + "|" * bool(specials) + specials

    def longest_prefix(self, piece: bytes) -> int | None:
        """The longest token that ``piece`` begins with and is longer than, if any."""
        prefixes = (self.ids.get(piece[:size]) for size in range(len(piece) - 1, 0, -1))
        return next((i for i in prefixes if i is not None), None)

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one end (0 left, 1 right) of a token while it is merged.

        Each comes with the rank of the merge that ends it, the token itself
        with a rank beyond all merges.
        """
        known = self.edges[side].get(token)
        if known is None:
            known = [(token, len(self.ranks))]
            while parts := self.parts[known[-1][0]]:
                known.append((parts[side], parts[2]))
            self.edges[side][token] = known
        return known

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges, given the bytes of both tokens, make these two of them.

        They do unless some merge across the border comes before the merges
        that end its two halves.  Of equal merges the leftmost comes first.
        """
        rank_of, none = self.ranks.get, len(self.ranks) + 1
        return not any(
            rank_of((a, b), none) < a_ends and rank_of((a, b), none) <= b_ends
            for a, a_ends in self.edge(left, 1)
            for b, b_ends in self.edge(right, 0)
        )

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word."""
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        longest = [0] * len(word)
        for end, (size, i) in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - size] = i  # ends come in order, so the longest token stays
        dead = bytearray(len(word) + 1)
        path: list[int] = []
        sizes, shorter, pairs = self.sizes, self.shorter, self.pairs
        at, token = 0, longest[0]
        while True:
            if token is None:
                dead[at] = 1
                token = path.pop()
                at -= sizes[token]
            elif not dead[at + sizes[token]] and (not path or pairs[path[-1], token]):
                path.append(token)
                at += sizes[token]
                if at == len(word):
                    return path
                token = longest[at]
                continue
            token = shorter[token]

    def __missing__(self, text: str) -> bytes:
        parts = self.words.findall(text)
        if len(parts) > 1:
            return b"".join(map(self.__getitem__, parts))
        ids = b"".join(map(self.id_bytes.__getitem__, self.encode_word(text.encode())))
        if len(text) <= CACHED_WORD_LETTERS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[text] = ids
        return ids

    def encode_text(self, text: str) -> np.ndarray:
        """The ids of one text; special tokens written out in it become those tokens."""
        parts = self.specials.split(text) if self.special else [text]
        found = (
            self.special[part].to_bytes(4, "little")
            if part in self.special
            else b"".join(map(self.__getitem__, self.words.findall(part)))
            for part in parts
        )
        return np.frombuffer(b"".join(found), "<u4")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of whole texts.

        A word takes the space before it along, so a text falls into words at
        its spaces, which lets each different word be looked up once.  Texts
        with a space that no word follows, or with special tokens, are cut by
        the vocabulary's pattern instead.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        irregular = pc.match_substring_regex(texts, self.irregular)
        regular = pc.replace_substring(pc.if_else(irregular, "", texts), " ", "\0 ")
        regular = pc.replace_substring_regex(regular, WORD_THEN_MARK, "\\1\0\\2\\3")
        ids, ends = joined_ids(pc.split_pattern(regular, "\0"), self)
        found = np.split(ids, ends[:-1]) if len(ends) else []
        for row in np.flatnonzero(irregular.to_numpy(zero_copy_only=False)):
            found[row] = self.encode_text(texts[row].as_py())
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become U+FFFD."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids.astype(np.int64) + 1] - starts
        ends = np.cumsum(sizes)
        places = np.repeat(starts - (ends - sizes), sizes)
        places += np.arange(len(places))
        return self.bytes[places].tobytes().decode("utf-8", "replace")


def encode_and_decode(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None
) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns the id column under its own name, ``ids`` (array of integers) and
    ``decoded`` (string), one row per input row.  Special tokens are recognised
    where their strings stand in a text, and none are added.  A null or empty
    text has no ids and decodes to an empty string; an empty table gives no
    rows; other columns are ignored.
    """
    vocabulary = shared_file(docs.sparkSession, tokenizer or tokenizer_path(BYTE_TOKENIZER_FILE))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(vocabulary.value)
        for batch in batches:
            start = 0
            for texts in slices(batch.column(1)):
                found = bpe.encode(texts)
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.array(np.concatenate(found).view("<i4"), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.ListArray.from_arrays(pa.array(ends), ids),
                        pa.array(map(bpe.decode, found), pa.string()),
                    ],
                    ["id", "ids", "decoded"],
                )
                start += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(convert, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
