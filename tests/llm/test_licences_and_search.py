"""Licence notices and ranked search against brute-force versions, odd rows included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from fareway.llm import licences, plain_words, ranked_search

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ODD = [None, "", " \n", "one", "cc by", "CC-BY, mit License", "é" * 40, "MIT " * 4000 + "license", "mit\x00license\x7f"]


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("size", [1, 3, 17, 4_000_000])
def test_words_in_slices(monkeypatch, size):
    monkeypatch.setattr(plain_words, "SLICE_BYTES", size)
    for text in [*ODD, "a bc  DEF-g\nhijklmnop q", " x", "x "]:
        found = [w.decode() for part in plain_words.word_lists(text and text.encode()) for w in part]
        assert found == words(text)


def test_phrases_equal_brute_force(spark):
    rng = random.Random(5)
    parts = "gnu General public LICENSE apache cc by nc mit bsd é x2 , - \n".split(" ")
    texts = ODD + [" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(200)]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, notices string, id int")
    known = {**licences.PHRASES, **licences.NOTICES}
    for row in licences.licence_notices(table).collect():
        own = words(texts[row.doc_id])
        expected = [
            (phrase, label, at)
            for phrase, label in known.items()
            for at in range(len(own))
            if own[at : at + len(phrase.split())] == phrase.split()
        ]
        assert row.n_words == len(own) and sorted(map(tuple, row.notices)) == sorted(expected)
        assert row.freedom == min((licences.FREEDOM[label] for _, label, _ in expected), default=0.0)
    assert licences.licence_notices(table.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("expression", "labels", "freedom"),
    [
        ("MIT", ["mit"], 0.9),
        ("GPL-3.0-or-later", ["gpl"], 0.4),
        ("LGPL-2.1+ ", ["lgpl"], 0.6),
        ("MIT OR GPL-2.0-only AND AGPL-3.0", ["mit", "gpl", "agpl"], 0.9),
        ("(MIT OR GPL-2.0-only) AND AGPL-3.0", ["mit", "gpl", "agpl"], 0.3),
        ("GPL-2.0 WITH Classpath-exception-2.0 and mit", ["gpl", "mit"], 0.7),
        ("MIT) and more", ["mit"], 0.9),
        ("MIT see the file", ["mit"], 0.9),
        ("MIT\nAND GPL-2.0", ["mit"], 0.9),
        ("(MIT", None, None),
        ("MIT AND", None, None),
        ("OR MIT", None, None),
        ("", None, None),
    ],
)
def test_expressions(expression, labels, freedom):
    found = licences.evaluate(expression.encode())
    assert found == ((labels, pytest.approx(freedom)) if labels else None)


def test_tags(spark):
    text = "// SPDX-License-Identifier: MIT OR Apache-2.0 */\nx\n# spdx-license-identifier: BSD-3-Clause\nSPDX-License-Identifier"
    row = licences.licence_notices(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert [(n.label, n.word) for n in row.notices] == [("mit", 0), ("apache", 0), ("bsd", 9)]


def brute_search(texts: dict, items: dict, best: int) -> set:
    terms = {i: Counter(words(t)) for i, t in texts.items()}
    terms = {i: c for i, c in terms.items() if c}
    number, length = len(terms), sum(c.total() for c in terms.values())
    df = Counter(w for c in terms.values() for w in c)
    found = set()
    for item, text in items.items():
        ranked = []
        for doc, own in terms.items():
            m = 25 + 75 * own.total() * number // length
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * df[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * m))
                for w in words(text)
            )
            if score > 0:
                ranked.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:best], 1)}
    return found


@pytest.mark.parametrize("block_items", [3, 2000])
def test_search_equals_brute_force(spark, monkeypatch, block_items):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(ranked_search, "FIRST_SHARE", 0.2)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    draw = lambda most: " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=rng.randint(1, most)))
    texts = dict(enumerate([*ODD, *(draw(80) for _ in range(400))]))
    texts |= {1000 + i: texts[60] for i in range(30)}  # ties
    items = dict(enumerate([None, "", "--", "unknown words", "W1 w1 w1", "mit license", texts[60], *(draw(30) for _ in range(8))]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, score int")
    asked = spark.createDataFrame([(i, t, 1) for i, t in items.items()], "item_id int, text string, doc int")
    found = ranked_search.search(docs.repartition(5), asked.union(asked)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_search(texts, items, 10)
    assert ranked_search.search(docs.limit(0), asked).collect() == []
    assert ranked_search.search(docs, asked.limit(0)).collect() == []
