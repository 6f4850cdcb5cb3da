"""Licence notices in texts: phrases that name a licence, and identifier tags.

One Aho-Corasick automaton finds all phrases in a single pass over a text's
words.  One of the phrases is the tag ``SPDX-License-Identifier``; what follows
it on its line is a licence expression such as ``(MIT OR GPL-2.0-only WITH
Classpath-exception-2.0) AND CC-BY-4.0``, which a shunting-yard parser evaluates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.plain_words import PLAIN_BYTES

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

#: How freely a text under a licence may be used, by the licence's label.
FREEDOM = {
    "cc0": 1.0, "public-domain": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache": 0.9, "cc-by": 0.9,
    "mpl": 0.6, "lgpl": 0.6, "epl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2,
    "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nc-nd": 0.1, "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.3

EXPRESSION_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
VERSION = re.compile(r"-v?\d.*|\+$")
BINDING = {"or": 1, "and": 2, "with": 3}


def licence_label(identifier: str) -> str:
    """The licence of an identifier without its version: ``GPL-3.0-or-later`` is ``gpl``."""
    return VERSION.sub("", identifier.lower())


def evaluate(text: bytes, at: int = 0) -> tuple[list[str], float] | None:
    """The licences of the expression at a place of a text and how free it leaves a user.

    ``or`` leaves the freer choice, ``and`` the stricter of both, and an exception
    after ``with`` lifts half of what its licence forbids.  ``with`` binds closest,
    then ``and``.  The expression ends with its line, or before what can't go on with
    it; None if it is malformed.
    """
    labels: list[str] = []
    values: list[float] = []
    waiting: list[str] = []
    operand_next = True

    def reduce() -> None:
        right, left = values.pop(), values.pop()
        operator = waiting.pop()
        values.append(max(left, right) if operator == "or" else min(left, right) if operator == "and" else (left + 1) / 2)

    while found := EXPRESSION_TOKEN.match(text, at):
        token = found[1].decode()
        word = token.lower()
        if operand_next == (word in BINDING or token == ")") or (token == ")" and "(" not in waiting):
            break
        at = found.end()
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                reduce()
            waiting.pop()
        elif word in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[word]:
                reduce()
            waiting.append(word)
            operand_next = True
        else:
            if not waiting or waiting[-1] != "with":
                labels.append(licence_label(token))
            values.append(FREEDOM.get(licence_label(token), UNKNOWN_FREEDOM))
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    while waiting:
        reduce()
    return labels, values[0]


def automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    """Finds phrases between blanks in words that single blanks join."""
    machine = ahocorasick.Automaton()
    for phrase in phrases:
        machine.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    machine.make_automaton()
    return machine


def notices_in(text: bytes | None, machine: ahocorasick.Automaton, phrases: dict[str, str]) -> tuple:
    """The number of words of a UTF-8 text, its notices as (phrase, label, first word), and their freedom."""
    raw = np.frombuffer(text or b"", np.uint8)
    plain = np.frombuffer(PLAIN_BYTES, np.uint8)[raw]
    kept = plain != 32
    kept[1:] |= kept[:-1].copy()  # and the blank after each word
    joined = plain[kept]
    blanks = np.flatnonzero(joined == 32)
    count = len(blanks) + int(len(joined) > 0 and joined[-1] != 32)
    places = None
    found, freedom = [], []
    for end, phrase in machine.iter(" " + joined.tobytes().decode("latin-1") + " "):
        first = int(np.searchsorted(blanks, end - len(phrase.encode()) - 1))
        if phrase != TAG:
            found.append((phrase, phrases[phrase], first))
            freedom.append(FREEDOM.get(phrases[phrase], UNKNOWN_FREEDOM))
            continue
        places = np.append(np.flatnonzero(kept), len(raw)) if places is None else places
        after = int(places[end - 1])  # of the byte after the tag
        if value := evaluate(text, after + (text[after : after + 1] == b":")):
            found += [(phrase, label, first) for label in value[0]]
            freedom.append(value[1])
    return count, found, min(freedom, default=0.0)


NOTICE = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])


def licence_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] | None = None
) -> DataFrame:
    """Every licence notice of every whole text.

    Returns the id column, ``n_words``, ``notices`` (structs of the ``phrase``
    found, the licence's ``label`` and the ``word`` it begins at, counted from 0)
    and ``freedom``, from 0 (all rights reserved, or no notice) to 1 (public
    domain): that of the strictest notice.  An identifier tag gives a notice for
    each licence of its expression and none if that is malformed.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    ``phrases`` maps phrases of such words to labels; the standard ones are
    ``PHRASES`` and ``NOTICES``.  A null or empty text has no words; an empty
    table gives no rows; other columns are ignored.
    """
    known = {**PHRASES, **NOTICES} if phrases is None else phrases

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton({**known, TAG: ""})
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            counts, found, freedom = [], [], []
            for text in texts:
                count, notices, free = notices_in(text.as_py(), machine, known)
                counts.append(count)
                found.append([dict(zip(("phrase", "label", "word"), n, strict=True)) for n in notices])
                freedom.append(free)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(NOTICE)), pa.array(freedom)],
                ["id", "n_words", "notices", "freedom"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    notices = "array<struct<phrase: string, label: string, word: long>>"
    found = rows.mapInArrow(scan, f"id {kind}, n_words long, notices {notices}, freedom double")
    return found.withColumnRenamed("id", id_col)
