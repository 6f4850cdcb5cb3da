"""Words as runs of letters, digits and non-ASCII characters, A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

SLICE_BYTES = 4_000_000

#: For each byte of a UTF-8 text what it counts as: itself, its lower-case letter or a blank.
PLAIN_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def word_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists of bounded size."""
    text = text or b""
    start = 0
    while start < len(text):
        end = start + SLICE_BYTES
        part = text[start:end].translate(PLAIN_BYTES)
        if end < len(text) and (blank := part.rfind(b" ")) > 0:
            part = part[:blank]
        elif end < len(text):  # a word longer than a slice
            part = text[start:].translate(PLAIN_BYTES)
            part = part[: part.find(b" ", SLICE_BYTES)] if b" " in part[SLICE_BYTES:] else part
        yield part.split()
        start += len(part)
