from __future__ import annotations

import itertools
import math
import time

import numpy as np
from pyspark.sql import functions as F

from logsift.llm import embedding_duplicates, hard_negatives, nearest, page_text
from logsift.llm.hilbert import hilbert_keys

VECTORS = "vec_id long, embedding array<float>, label int"
ODD = [(9000, None, 1), (9001, [0.0] * 8, 1), (9002, [float("nan")] + [1.0] * 7, 1), (9003, [None] + [1.0] * 7, 1),
       (9004, [1.0, 2.0], 1)]


def vectors(spark, count=600):
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(count // 6, 8))
    rows = np.repeat(centres, 6, axis=0) + draw.normal(size=(count, 8)) * np.tile([0.02, 0.1, 0.3], count // 3)[:, None]
    rows[5] = rows[4]
    rows = rows.astype(np.float32)
    data = [(i, [float(x) for x in row], None if i % 50 == 7 else i % 2) for i, row in enumerate(rows)]
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    return spark.createDataFrame([*data, *ODD], VECTORS), unit @ unit.T, [label for _, _, label in data]


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_reaches_the_true_neighbours(spark):
    rows, near, _ = vectors(spark)
    found = nearest.nearest(spark, rows, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for query in range(0, 600, 50):
        true = sorted((j for j in range(600) if j != query), key=lambda j: (-near[query, j], j))[:5]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - near[query, r["vec_id"]]) < 1e-12 for r in own)
        hits += len({r["vec_id"] for r in own} & set(true))
    assert hits >= 0.9 * 60


def test_linked_vectors_match_all_pairs(spark):
    rows, near, labels = vectors(spark)
    linked = np.array([[a is not None and a == b for b in labels] for a in labels]) & (near >= 0.93)
    np.fill_diagonal(linked, False)
    component = np.arange(600)
    while True:
        new = np.minimum(component, np.where(linked, component, 600).min(axis=1))
        if (new == component).all():
            break
        component = new
    found = {r["vec_id"]: r for r in embedding_duplicates.embedding_duplicates(spark, rows).collect()}
    assert [found[i]["n_links"] for i in range(600)] == linked.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(600)] == component.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _, _ in ODD)


def test_vectors_of_empty_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert nearest.nearest(spark, none, F.col("vec_id") % 50 == 0).count() == 0
    assert embedding_duplicates.embedding_duplicates(spark, none).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><header><h1>Big &amp; small</h1></header><p>First <b>bold</b>
 words.<br>More.<p>Second&nbsp;one.<div class="ad">Buy!</div><p>Third.</p><script>var t = "</p>";</script>
<form><button>Send</button></form><section id="comments"><p>A reader says so.</p></section></article>
<aside>See also</aside><footer>(c)</footer>"""


def test_main_text_leaves_everything_else_out(spark):
    text = "Big & small\nFirst bold words. More.\nSecond one.\nThird."
    weights = page_text.fit([PAGE])
    assert page_text.main_text(PAGE, weights) == text
    pages = spark.createDataFrame([(PAGE,), (None,), ("",), ("<nav>only</nav>",), ("<p <!-- <" * 1000,)], "html string")
    found = pages.select(page_text.extract(spark, F.col("html"), weights).alias("t")).collect()
    assert [r["t"] for r in found[:4]] == [text, "", "", ""]


def test_wrappers_of_a_page_do_not_hide_its_text():
    text = "It rained all day, and the river rose. People left their houses.\nBy night the water fell again."
    body = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    other = '<nav><a href="/">Home</a></nav>{}<div class="related"><article><a href="/x">More</a></article></div>'
    weights = page_text.fit([PAGE, other.format(f"<article>{body}</article>")] * 20)
    for page in (f"<form id='page'>{other.format(f'<main>{body}</main>')}</form>",
                 f"<form id='page'>{other.format(f'<div>{body}</div>')}</form>",
                 f"<div class='has-sidebar'>{other.format(f'<div>{body}</div>')}</div>",
                 f"<div class='layout no-sidebar'>{other.format(f'<article>{body}</article>')}</div>",
                 f"<div class='sidebar-right'>{other.format(f'<article>{body}</article>')}</div>",
                 other.format(f"<article class='post comments-open'>{body}</article>")):
        assert page_text.main_text(page, weights) == text, page


def test_short_articles_are_kept():
    """Little text in plain or oddly named elements, beside a menu and comments; all of it made up."""
    weights = page_text.fit([PAGE] * 20)
    text = "The bakery on the corner opens again on Monday. It was closed for two weeks because the oven had to be replaced."
    other = '<nav><a href="/">Home</a></nav>{}<div class="comments"><p>I love their bread, and I have missed it.</p></div>'
    for page in (f"<div>{text}</div>", f"<div><p>{text}</p></div>", f"<div class='elementor-widget'><article>{text}</article></div>",
                 f"<div class='ad-free'><p>{text}</p></div>"):
        assert page_text.main_text(other.format(page), weights) == text, page
    assert page_text.main_text("Closed on Sunday.", weights) == "Closed on Sunday."
    assert page_text.main_text(other.format(""), weights) == ""


def test_pages_with_very_many_containers_take_little_time():
    weights = page_text.fit([PAGE] * 20)
    page = "".join(f"<div><div>{'Some words here. ' * (i * 7 % 12)}x</div></div>" for i in range(25_000))
    start = time.monotonic()
    assert page_text.main_text(page, weights)
    assert time.monotonic() - start < 15


def test_minimum_cut_against_all_labellings():
    draw = np.random.default_rng(1)
    for _ in range(50):
        gain = draw.normal(size=6).tolist()
        ties = [(i, j, float(draw.random())) for i in range(6) for j in range(i) if draw.random() < 0.5]

        def cost(content):
            return (sum(g for g, c in zip(gain, content) if g > 0 and not c) - sum(g for g, c in zip(gain, content) if g < 0 and c)
                    + sum(w for a, b, w in ties if content[a] != content[b]))

        best = min(cost(c) for c in itertools.product([False, True], repeat=6))
        assert abs(cost(page_text.minimum_cut(gain, ties)) - best) < 1e-6


def test_links_of_a_dense_group_count_for_both_ends(spark, monkeypatch):
    """Many small shards of one dense group, copies among them, and a pair of shorter vectors."""
    monkeypatch.setattr(embedding_duplicates, "SHARD", 64)
    draw = np.random.default_rng(3)
    rows = (draw.normal(size=8) + draw.normal(size=(500, 8)) * 0.35).astype(np.float32)
    rows[100:120] = rows[99]
    table = [(i, [float(x) for x in row], 1) for i, row in enumerate(rows)]
    table += [(600, [1.0, -9.0], 2), (601, [1.0, -9.0], 2), (602, [-9.0, 1.0], 2)]
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    expected = ((unit @ unit.T >= 0.93).sum(axis=1) - 1).tolist()
    found = {r["vec_id"]: r for r in embedding_duplicates.embedding_duplicates(
        spark, spark.createDataFrame(table, VECTORS)).collect()}
    assert [found[i]["n_links"] for i in range(500)] == expected and min(expected) < 100 < max(expected)
    assert [(found[i]["n_links"], found[i]["component_id"]) for i in (600, 601, 602)] == [(1, 600), (1, 600), (0, 602)]


def test_products_of_quarters_are_exact():
    draw = np.random.default_rng(1)
    for m, k, n in [(1, 1, 1), (33, 70, 129), (64, 64, 64), (200, 3, 77), (5, 0, 4), (101, 99, 97)]:
        a, b = draw.integers(-1 << 40, 1 << 40, (m, k)), draw.integers(-1 << 40, 1 << 40, (k, n))
        assert (hard_negatives.multiply(a, b) == a @ b).all()


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    for name, size in (("ANCHORS", 7), ("ROWS", 60), ("STEP", 16)):
        monkeypatch.setattr(hard_negatives, name, size)
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(draw.normal(size=5), 1)], int(draw.integers(4)) if i % 20 else None)
            for i in range(1, 400)]
    rows += [(1000 + i, vector, 1) for i, vector in enumerate([None, [], [float("nan")] * 5, [None] * 5, [0.0] * 5, [1.0, 2.0]])]
    rows += [(2000, [1.0] * 5, 9), (2001, [float("inf")] * 5, 1), (None, [1.0] * 5, 1), rows[4], rows[4]]
    table = spark.createDataFrame(rows, VECTORS).withColumn("ranges", F.lit(1)).withColumn("a.b", F.lit(1))
    whole = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for a in (i for i in whole if i % 10 == 3 or i >= 1000):
        vector, label = whole[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in whole.items()
                        if i != a and len(v) == len(vector))
        for minus, p, _ in [s for s in scores if s[2] == label][:5]:
            window = [s for s in scores if s[2] != label and -80 * minus <= -100 * s[0] <= -100 * minus][:5]
            expected += [(a, p, rank, n, -minus, -score) for rank, (score, n, _) in enumerate(window, 1)]
    anchors = (F.col("vec_id") % 10 == 3) | (F.col("vec_id") >= 1000)
    found = hard_negatives.hard_negatives(spark, table, anchors)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert len(expected) > 500
    assert hard_negatives.hard_negatives(spark, table.limit(0), anchors).collect() == []
