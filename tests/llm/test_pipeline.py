"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from fareway.llm import near_text

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "rin sal tom ven wix zor pel nad".split()]


def prose(rng: random.Random, lines: int) -> list[str]:
    return [" ".join(rng.choices(WORDS, k=rng.randint(8, 14))).capitalize() + "." for _ in range(lines)]


def corpus() -> tuple[list[tuple[int, str | None]], dict[int, int]]:
    """Rows of id and text, and the group of each good document."""
    rng = random.Random(12)
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "too short"), (3, "again " * 200)]
    groups = {}
    footer = "All of this is shared by many documents here."
    for group in range(60):
        own = prose(rng, 12)
        copies = 14 if group == 0 else 3 if group < 6 else 1
        for copy in range(copies):
            text = list(own)
            if copy % 3 == 1:  # a near copy: a word differs in one line
                text[copy % 12] = text[copy % 12].replace(" ", f" other{copy} ", 1)
            if copy % 3 == 2:
                text.append(" ".join(rng.choices(WORDS, k=6)))
            groups[len(rows)] = group
            rows.append((len(rows), "\n".join([*text, footer] if group % 2 else text)))
    return rows, groups


def test_one_document_of_each_group_is_packed(spark, scratch):
    rows, groups = corpus()
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    table.repartition(4).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed}
    assert Counter(groups[i] for i in kept) == dict.fromkeys(range(60), 1)
    assert all(sum(p.length for p in packed if p.doc_id == i) > 20 for i in kept)


def test_stages_keep_the_columns_and_take_effect(spark):
    rows, groups = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    good = corpus_pipeline.good_quality(spark, docs, "").cache()
    assert {r.doc_id for r in good.collect()} == set(groups)
    lines = corpus_pipeline.unshared_lines(spark, good, "").cache()
    assert lines.columns == docs.columns and lines.count() == good.count()
    assert sum("shared by many" in r.text for r in lines.collect()) == 1
    left = corpus_pipeline.no_near_duplicates(spark, lines, "")
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in near_text.near_duplicates(lines).where("kept").collect()}
    assert corpus_pipeline.no_repeated_passages(spark, docs.limit(0), "").columns == docs.columns
