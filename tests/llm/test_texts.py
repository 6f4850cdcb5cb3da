"""Text operators against brute-force versions on small tables, odd rows included."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fareway.llm import byte_bpe, hashing, language, lines, near_text, packing, quality, spans, token_lengths

WORD = re.compile("[^\x20\x09-\x0d]+")
BASE = [f"word{i} stands{i % 7} here{i % 5}" for i in range(60)]


def long_text(start: int, count: int) -> str:
    return " ".join(BASE[start : start + count])


ODD = [None, "", "   \n\t ", "one", "Two words", "a b c d e", "A B C D E", "\n\n", "é" * 30, "x " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: odd ones, copies, near copies and a shared line, with clashing extra columns."""
    texts = ODD + [long_text(0, 40), long_text(0, 40), long_text(1, 40), long_text(20, 40), long_text(2, 39) + " end"]
    texts += [f"Shared line of some length\n{long_text(i, 12)}\n shared LINE of some length " for i in (3, 30, 44)]
    rows = [(i * 3, t, "kept", 1.5, "component") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_links double, rest string").repartition(3)


def shingles(text: str | None) -> set:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_text.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert len(set(group.values())) < len(texts) - 3


def test_lines_equal_brute_force(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    holders: dict[str, set] = {}
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    gone = lambda i, x: len(key(x)) >= 10 and len(holders[key(x)]) > 1 and i != min(holders[key(x)])
    for r in lines.without_shared_lines(docs).collect():
        own = (texts[r.rest.doc_id] or "").split("\n")
        left = [x for x in own if not gone(r.rest.doc_id, x)]
        assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(left), len(own), len(own) - len(left))
        assert r.rest.kept == "kept" and r.rest.rest == "component"


def test_passages_stay_once(spark):
    passage = " ".join(f"copied{i * 7919 % 1000}" for i in range(60))
    own = [" ".join(f"own{d}x{i * 31 % 997}" for i in range(80)) for d in range(4)]
    texts = [own[0], f"{own[1]} {passage} {own[1][::-1]}", f"{own[2]}. {passage}\n{own[2][::-1]}", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.rest.doc_id: r.text for r in spans.without_repeated_passages(docs).collect()}
    assert [left[i] for i in (0, 1, 3, 4)] == [texts[i] for i in (0, 1, 3, 4)]
    words = Counter(w[:3] for w in left[2].split())
    assert words["cop"] <= 20 and own[2][:200] in left[2]


def test_every_long_passage_shares_a_span():
    """Made-up passages without stops, and with one after every word, between other words."""
    rng = np.random.default_rng(7)
    for i in range(4000):
        end = "." if i % 4 == 0 else ""
        copied, *around = (" ".join(f"{w}{end}" for w in rng.integers(0, 10**6, n)) for n in (51, 20, 20, 20, 20))
        one, other = (f"{a} {copied} {b}".encode() for a, b in (around[:2], around[2:]))
        spans_of_one = spans.sentence_spans(one)[1]
        left = spans.without(other, spans_of_one[spans_of_one != 0])[0].split()
        assert len(left) <= 91 - 18 and left[:20] == around[2].encode().split()


def test_quality_measures_equal_brute_force(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality.quality_report(docs).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        full = [x for x in text.split("\n") if WORD.search(x)]
        measured = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        symbols = len(re.findall("[#*$%&|<>]", text))
        assert measured == (len(words), sum(map(len, words)), symbols, len(full) - len(set(full)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert {r.doc_id for r in quality.good_documents(docs).collect()} == {
        r.doc_id for r in quality.quality_report(docs).collect() if r.kept
    }


def test_byte_bpe_equals_the_tokenizers_library(docs, data_root, spark):
    from tokenizers import Tokenizer

    file = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.BYTE_TOKENIZER_FILE))
    odd = ["a  b \n c ", "x<|endoftext|> y <|endoftext|>", "don't we'll\x1c 12a b  ", "\0 \0a", "日本語 text 🙂"]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    real = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("doc_id + 2000", "text")
    for r in docs.select("doc_id", "text").union(more).union(real).join(
        byte_bpe.encode_and_decode(docs.select("doc_id", "text").union(more).union(real)), "doc_id"
    ).collect():
        ids = file.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == file.decode(ids, skip_special_tokens=False)


def test_packing_places_every_id_once(docs, data_root, spark):
    from tokenizers import Tokenizer

    file = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = docs.select("doc_id", "text").union(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("doc_id + 2000", "text")
    )
    pieces = packing.pack_documents(docs).collect()
    ids: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = ids.setdefault(p.doc_id, [])
        assert p.start == len(own) and p.length == len(p.ids) // 4
        own += np.frombuffer(p.ids, "<u4").tolist()
    expected = {r.doc_id: [*file.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    assert ids == expected
    sequences: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        sequences.setdefault(p.sequence_id, []).append(p)
    for own in sequences.values():
        ends = np.cumsum([p.length for p in own]).tolist()
        assert [p.offset for p in own] == [0, *ends[:-1]] and {p.context_size for p in own} == {ends[-1]}
        assert ends[-1] <= 4096 and ends[-1].bit_count() == 1


def test_length_totals(docs):
    counts = [r.n_tokens for r in token_lengths.token_counts(docs).collect()]
    rows = token_lengths.length_histogram(docs).collect()
    assert {r.n_tokens: r.n_docs for r in rows} == Counter(counts)
    for r in rows:
        longer = [n for n in counts if n > r.n_tokens]
        assert (r.docs_longer, r.tokens_longer) == (len(longer), sum(longer))
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in counts)


def test_language_on_held_out_documents(spark, data_root, docs):
    real = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.train(real.where("doc_id % 4 != 0"))
    held = real.where("doc_id % 4 = 0")
    found = held.join(language.identify(held, model), "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert found > 0.95
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert odd[0] == odd[3] == odd[6] == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in odd.values())


def test_long_texts_in_parts_score_as_whole_ones(spark, monkeypatch):
    """Against naive Bayes by its definition; the texts are made up."""
    rows = [("the cat and the hat " * 3, "en"), ("der hund und das haus", "de"), ("le chat et la maison é", "fr")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    letters = language.letter_codes()
    texts = [t for t, _ in rows] + ["und the haus", "...", "a", "é" * 70, "la " * 50 + "\U00020001"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        sums = sum(model.log_probabilities[g].sum(axis=0, dtype=float) for g in language.ngrams(pa.array([text]), letters)[0])
        chances = np.exp(sums - sums.max()) / np.exp(sums - sums.max()).sum()
        known = any(c.isalpha() for c in text)
        expected[i] = (model.languages[chances.argmax()], pytest.approx(chances.max())) if known else ("und", 0.0)
    for size in (500_000, 7, 1):
        monkeypatch.setattr(language, "SLICE_BYTES", size)
        assert {r.doc_id: (r.lang_pred, r.score) for r in language.identify(table, model).collect()} == expected
        again = language.train(spark.createDataFrame(rows, "text string, lang string"))
        assert np.array_equal(again.log_probabilities, model.log_probabilities)


def test_words_of_long_texts_in_slices(monkeypatch):
    text = " ".join(f"Word{i}\n" for i in range(500)).encode()
    whole = hashing.word_codes(text)
    monkeypatch.setattr(hashing, "SLICE_BYTES", 50)
    assert np.array_equal(hashing.word_codes(text), whole) and len(whole) == 500


def test_languages_of_a_few_texts_are_learned(spark, monkeypatch):
    """Made-up texts: each language has one text with many copies, and one of them a second text."""
    monkeypatch.setattr(language, "DOCS_PER_LANGUAGE", 3)
    rows = [(f"{c * 3} {c * 5}", c) for c in "abcdefgh" for _ in range(400)]
    model = language.train(spark.createDataFrame([*rows, ("aa", "a")], "text string, lang string"))
    assert model.languages == list("abcdefgh")
    once = language.train(spark.createDataFrame([*sorted(set(rows)), ("aa", "a")], "text string, lang string"))
    assert np.array_equal(model.log_probabilities, once.log_probabilities)


@pytest.mark.parametrize(
    "operator",
    [
        near_text.near_duplicates,
        lines.without_shared_lines,
        spans.without_repeated_passages,
        quality.quality_report,
        quality.good_documents,
        byte_bpe.encode_and_decode,
        packing.pack_documents,
        token_lengths.length_histogram,
        lambda d: language.identify(d, language.train(d.withColumn("lang", d.kept))),
    ],
)
def test_empty_tables_stay_empty(docs, operator):
    assert operator(docs.limit(0)).collect() == []
