"""Page text and near-duplicate vectors on small made-up tables."""

from __future__ import annotations

import time

import numpy as np
import pytest

from fareway.llm import components, html_text, near_vectors


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    """The pages are made up; each wraps its article in menus, adverts and comments."""
    around = (
        "<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div>{}<div id=comments><p>First!</p></div>"
        "<footer>&copy; us</footer></body></html>"
    )
    pages = [
        around.format("<article><h1>One &amp; two</h1><p>First\n  block<br>goes on<p>Second<form>Mail</form></article>"),
        around.format("<article><h1>Three</h1><aside>Also read</aside><p>Only <b>block</b></p></article>"),
        "<div class=menu>Menu</div><div><p>No article here",
        None,
        "",
    ]
    rows = [(i, f"http://site{i // 2}.example/{i}" if i < 3 else None, p, "x") for i, p in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in html_text.main_text(table).collect()}
    assert found == {
        0: "One & two\n\nFirst block goes on\n\nSecond",
        1: "Three\n\nOnly block",
        2: "No article here",
        3: "",
        4: "",
    }
    assert html_text.main_text(table.limit(0)).collect() == []
    wrapper = {r.place: r for r in html_text.infer_wrappers(table).where("host = 'site0.example'").collect()}
    assert wrapper["html/body/article/aside"].optional and wrapper["html/body/article/p"].repeated
    assert wrapper["html/body/article/h1"].slot and not wrapper["html/body/article/h1"].optional


def texts_of(spark, pages: list[str]) -> list[str]:
    """The main texts of pages of one host."""
    table = spark.createDataFrame([(i, f"http://a.example/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_text.main_text(table).orderBy("page_id").collect()]


def test_names_around_an_article_do_not_hide_it(spark):
    """The pages are made up."""
    figure = "<figure><pre>code</pre><figcaption>Caption</figcaption></figure>"
    pages = [
        "<body class='with-sidebar search'><article><p>Text</article>",
        "<body><div class='content no-sidebar'><p>Text</div>",
        "<body><article class='post comments-open related'><p>Text</article>",
        "<body><form id=page><div class='widget search'><article><p>Text</article></div></form>",
        f"<body><article><p>Text</p>{figure}</article><figure>Logo</figure>",
        "<head><title>Title</title><body><main class=banner><p>Text</main>",
        "<main><article><p>Text</article><div id=comments><article class=comment><p>A longer remark</article></div></main>",
        "<body><div class='sidebar'><p>Aside</div><div><p>Text</div>",
    ]
    assert texts_of(spark, pages) == ["Text"] * 4 + ["Text\n\ncode\n\nCaption"] + ["Text"] * 3


def test_links_and_copies_do_not_hide_text(spark):
    """The pages are made up."""
    linked = "<article><ul>" + "<li><a href=/>A link to follow</a>" * 4 + "{}</ul></article>"
    anchor = "<div><a name=top><p>Text after an anchor</div>"
    menu = "<ul><li><a href=/a>Here</a><li><a href=/b>There</a><li>or</ul><ul><li>Plain item</ul>"
    found = texts_of(spark, [linked.format("<li>Plain item"), linked.format(""), anchor, menu])
    links = ["A link to follow"] * 4
    assert found == ["\n\n".join([*links, "Plain item"]), "\n\n".join(links), "Text after an anchor", "Plain item"]
    assert texts_of(spark, ["<h1>Title</h1><div><p>Only text</div>"] * 4) == ["Title\n\nOnly text"] * 4


def test_a_notice_beside_the_text_is_left_out(spark):
    """The pages are made up; notice and text have the same place."""
    page = "<div><p>Prices may change without warning.</div><div><p>Text {0}<p>More {0}</div>"
    assert texts_of(spark, [page.format(i) for i in "abcd"]) == [f"Text {i}\n\nMore {i}" for i in "abcd"]


def test_teasers_do_not_replace_the_story(spark):
    """The pages are made up."""
    teaser = "<div class=more><h2>More stories</h2><article><a href=/x>Teaser</a></article></div>"
    page = f"<body><div class=content><h1>Story {{0}}</h1><p>What happened {{0}}.<p>And then {{0}}.</div>{teaser}"
    found = texts_of(spark, [page.format(i) for i in "abcd"])
    assert found == [f"Story {i}\n\nWhat happened {i}.\n\nAnd then {i}." for i in "abcd"]


@pytest.mark.parametrize(
    "piece", ["<a ", "<a \"", "<a '<a \"", "</ ", "<div>x", "<div>x</p>", "<!", "<p class=a>", "<li>", "<ul><li>x", "&amp", "<div><p></div>"]
)
def test_broken_pages_take_linear_time(piece):
    """A megabyte of made-up markup that never ends."""
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    html_text.blocks(page)
    assert time.process_time() - start < 20


def test_vectors_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 900)] + 0.15 * rng.normal(size=(900, 16))).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(vectors)]
    rows += [(900 + i, vectors[0].tolist(), 0) for i in range(40)]
    rows += [(950, None, 0), (951, [0.0] * 16, 0), (952, [float("nan")] * 16, 0), (953, vectors[0].tolist(), None)]
    rows += [(954, [None] + [1.0] * 15, 0)]
    monkeypatch.setattr(near_vectors, "LEAF_VECTORS", 100)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 60)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}

    fine = [r for r in rows if r[0] < 950]
    units = np.array([r[1] for r in fine])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in fine])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    counts = near.sum(axis=1)
    assert sum(found[r[0]].n_links for r in fine) >= 0.97 * counts.sum()
    assert all(found[r[0]].n_links <= n for r, n in zip(fine, counts, strict=True))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(950, 955))
    assert near_vectors.near_vectors(table.limit(0)).collect() == []


def test_leaves_stay_small_where_labels_lie_apart(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF_VECTORS", 100)
    rng = np.random.default_rng(9)
    units = np.repeat(2 * rng.normal(size=(6, 24)), 800, axis=0) + rng.normal(size=(4800, 24))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rows = [(i, i // 800, u.tobytes()) for i, u in enumerate(units)]
    classes = spark.createDataFrame(rows, "id long, label int, unit binary")
    leaves = near_vectors._in_leaves(classes, "int", 0.93).selectExpr("label", "explode(leaves) leaf")
    sizes = [r[2] for r in leaves.groupBy("label", "leaf").count().collect()]
    assert max(sizes) < 400 and leaves.groupBy("label").count().count() == 6


def test_deep_forests_keep_close_pairs_together():
    """Pairs just above the threshold, in one large group of near copies."""
    rng = np.random.default_rng(6)
    units = rng.normal(size=64) + 0.265 * rng.normal(size=(4000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    forest = near_vectors.grow_forest(units, 11)
    leaves = near_vectors.leaves_of(units[:800], forest, np.sqrt((1 - near_vectors.MIN_COSINE) / 2 / 64))
    cosines = (units[:400] * units[400:800]).sum(axis=1)
    pairs = np.flatnonzero((cosines >= near_vectors.MIN_COSINE) & (cosines < 0.95))
    assert len(pairs) > 100
    assert np.mean([not set(leaves[i]).isdisjoint(leaves[i + 400]) for i in pairs]) >= 0.99


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(500, i) for i in range(400, 500)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (900, 900)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, **{i: 400 for i in range(400, 501)}}
    assert components.connected_components(links.limit(0)).collect() == []
