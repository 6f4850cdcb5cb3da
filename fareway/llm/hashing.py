"""64-bit hashes of words and of combinations of them, as numpy arrays."""

from __future__ import annotations

import re

import numpy as np
import xxhash

#: Bytes of a text whose words are held at once.
SLICE_BYTES = 4_000_000
_BLANK = re.compile(rb"[ \t-\r]")

#: Odd factors, the same in every process.
ODD = np.random.default_rng(20).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HALF = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all their bits."""
    values = (values ^ (values >> _HALF)) * ODD[62]
    return (values ^ (values >> _HALF)) * ODD[63]


def word_codes(text: bytes | None) -> np.ndarray:
    """A hash for each word of a UTF-8 text, A-Z lower-cased, in order.

    Words are runs without ASCII white space.
    """
    text = (text or b"").lower()
    parts, start = [np.empty(0, np.uint64)], 0
    while start < len(text):
        blank = _BLANK.search(text, start + SLICE_BYTES)
        end = blank.start() if blank else len(text)
        parts.append(np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, text[start:end].split())), np.uint64))
        start = end
    return np.concatenate(parts)
