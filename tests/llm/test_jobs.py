"""The jobs over a folder of tables: what they learn from, and digests against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fareway.llm import jobs, language


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_languages_equal_naive_bayes_learned_without_held_out_labels(spark, folder, texts):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    letters = language.letter_codes()

    def grams(text):  # of letters in lower case, with blanks before and after the text
        points = [0, 0, *(int(letters[min(ord(c), len(letters) - 1)]) for c in text), 0, 0]
        return Counter(tuple(points[i : i + n]) for i in range(len(points) - 2) for n in (1, 2, 3))

    learned: dict[str, Counter] = {}
    known = {(langs[i], t) for i, t in texts.items() if t is not None and langs[i] and zlib.crc32(str(i).encode()) % 4 != 2}
    for lang, text in known:
        learned.setdefault(lang, Counter()).update(grams(text))
    totals = {lang: c.total() + language.BUCKETS for lang, c in learned.items()}
    agreed = 0
    found = jobs.document_languages(spark, folder).collect()
    for row in found:
        text = texts[row.doc_id]
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) and 0 <= row.score <= 1
        if not any(c.isalpha() for c in text or ""):
            assert row.lang_pred == "und"
            agreed += 1
            continue
        own = grams(text)
        sums = {g: sum(n * math.log((c[x] + 1) / totals[g]) for x, n in own.items()) for g, c in learned.items()}
        agreed += row.lang_pred == max(sums, key=sums.get)
    assert len(found) == len(texts) and agreed >= 0.98 * len(texts)  # n-grams may share a bucket


def test_token_digests_equal_the_tokenizers_library(spark, folder, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.no_truncation()
    plain.no_padding()
    for row in jobs.token_round_trip(spark, folder).collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert row.decoded_sha256 == sha(plain.decode(ids, skip_special_tokens=False))


def test_pieces_cover_every_document_once(spark, folder, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain.no_truncation()
    plain.no_padding()
    pieces: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for row in jobs.packed_sequences(spark, folder).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert set(pieces) == set(texts)
    for doc, own in pieces.items():
        ids = np.array([*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for row in sorted(own, key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096


def test_length_totals_count_every_document(spark, folder, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain.no_truncation()
    plain.no_padding()
    lengths = Counter(len(plain.encode(t or "", add_special_tokens=False).ids) for t in texts.values())
    found = jobs.token_length_totals(spark, folder)
    named = {r[found.columns[0]]: r.asDict() for r in found.collect()}
    assert set(named) == set(lengths)
    assert {n: r["n_docs"] for n, r in named.items()} == dict(lengths)


def test_shared_lines_and_page_texts(spark, folder, texts):
    rows = jobs.shared_lines(spark, folder).collect()
    assert {r.doc_id: r.n_lines for r in rows} == {i: (t or "").count("\n") + 1 for i, t in texts.items()}
    assert all(r.kept_sha256 == sha(texts[r.doc_id] or "") for r in rows if not r.n_dropped)
    assert all(r.n_chars == len(r.text) for r in jobs.page_texts(spark, folder).collect())
