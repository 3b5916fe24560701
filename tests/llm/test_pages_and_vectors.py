"""Main text of pages and exact top-k search."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from jsonweave.llm.main_text import main_text, main_texts
from jsonweave.llm.nearest import nearest

PAGE = """<!DOCTYPE html><html class="has-sidebar"><head><title>Not this</title><style>p{}</style><script>var t="</p>";</script></head>
<body><header><h1>The site</h1></header><nav><ul><li><a href="/a">Menu, one, two, three</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, as everybody does, to serve you better.</div>
<div id="page"><article><header><h1>Title &amp; more</h1></header><p><b>Bold lead.<br>Next&nbsp;line<p>A paragraph, with   commas,
and a <a href="#">link</a> &eacute;.</p><ul><li>one<li>two</ul><div class="ad">Buy this, now</div><table><tr><td>cell<td>other</table>
<form><input><p>Your name</form><section class="comments"><p>I like this, said a reader, very much, really.</section></article>
<aside><p>See also, perhaps, these</aside></div><footer>&copy; us</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n\n") == [
        "Title & more", "Bold lead. Next line", "A paragraph, with commas, and a link é.", "one", "two", "cell", "other"]


def test_best_container_and_its_siblings():
    text = "A sentence of the text, long enough, with commas. "
    page = f"<div><div class=top><a href=x>{text}</a></div><div><p>{text * 5}</p><p>{text * 3}</p></div><div><p>{text}</p></div></div>"
    assert main_text(page).split("\n\n") == [(text * 5).strip(), (text * 3).strip(), text.strip()]


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<nav>menu</nav>", ""), ("plain &lt; text", "plain < text"), ("<p>open<script>x", "open"),
    ("</div></p><p>x</b></i>", "x"), ("<div>" * 5000 + "deep", "deep"), ("<p>" + "long, " * 50000, ("long, " * 50000).strip())])
def test_odd_pages(html, text):
    assert main_text(html) == text


LONG = "A long paragraph, with commas, and words."


@pytest.mark.parametrize(("html", "text"), [
    (f'<div class="elementor-widget"><p>{LONG}</div><footer>us</footer>', [LONG]),
    (f'<div class="share-price"><p>{LONG}</div>', [LONG]),
    (f'<div class="widget"><p>{LONG}</p></div><div class="ad"><p>Buy, buy, buy, and buy this too</div>', [LONG]),
    (f'<aside>Other</aside><article class="post comment-open"><p>{LONG}</article>', [LONG]),
    (f"<div>Text beside it.<div><p>{LONG}<p>{LONG}</div></div>", ["Text beside it.", LONG, LONG]),
    (f"<div><div><h1>Title</h1></div></div><div><div><div><p>{LONG}<p>{LONG}</div></div></div>", ["Title", LONG, LONG]),
    ('<div class="cookie-notice"><p>We use cookies, as everybody does, to serve you.</div>', [""])])
def test_names_do_not_cost_an_article(html, text):
    assert main_text(html).split("\n\n") == text


def test_pages_without_article_against_a_recursive_scoring():
    """Made-up nested boxes; the score of each is computed by its definition."""
    draw = random.Random(5)

    def box(depth):
        inner = []
        for _ in range(draw.randint(1, 4)):
            if depth and draw.random() < 0.5:
                inner.append(box(depth - 1))
            else:
                inner.append((", ".join(["word"] * draw.randint(1, 30)), draw.random() < 0.2))
        return inner

    def html(node):
        if isinstance(node, list):
            return f"<div>{''.join(map(html, node))}</div>"
        return f"<p><a href=x>{node[0]}</a></p>" if node[1] else f"<p>{node[0]}</p>"

    def texts(node):
        return [t for part in node for t in texts(part)] if isinstance(node, list) else [node]

    def points(node):
        own = [p for p in node if isinstance(p, tuple)]
        return sum((len(t) >= 25) + t.count(",") + min(len(t) / 100, 3) for t, _ in own) + sum(points(p) / 2 for p in node if isinstance(p, list))

    def linked(node):
        return sum(len(t) for t, link in texts(node) if link) / sum(len(t) for t, _ in texts(node))

    def boxes(node, parent=None):
        yield node, parent
        for part in node:
            if isinstance(part, list):
                yield from boxes(part, node)

    for _ in range(200):
        page = [box(4), box(4)]  # the page itself is a container too
        best, parent = max(boxes(page), key=lambda b: points(b[0]) * (1 - linked(b[0])))
        kept = [best] if parent is None else [p for p in parent if p is best or linked(p) * 2 < 1]
        assert main_text("".join(map(html, page))).split("\n\n") == [t for part in kept for t, _ in texts(part)]


def test_time_grows_with_the_page_not_its_depth():
    def seconds(count):
        start = time.process_time()
        assert len(main_text("<div>text" * count).split("\n\n")) >= 1
        return time.process_time() - start

    seconds(1000)
    assert seconds(40000) < 30 * seconds(4000)


def test_main_texts_of_a_table(spark):
    rows = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (None, None, None)], "page_id long, url string, html string")
    found = main_texts(rows.withColumn("text", F.lit("other"))).collect()
    assert sorted((r["page_id"] or 0, r["text"]) for r in found) == [(0, ""), (1, main_text(PAGE)), (1, main_text(PAGE))]
    assert main_texts(rows.limit(0)).count() == 0


def plain_top(rows, queries, k):
    usable = [(i, np.floor(np.array(v, float) * 1024).astype(np.int64)) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for q, x in usable:
        if q in queries:
            best = sorted((-int(x @ y), i) for i, y in usable if i != q)[:k]
            found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    return found


def test_nearest_equals_comparing_all(spark):
    draw = np.random.default_rng(0)
    rows = [(i, draw.normal(size=8).round(2).tolist()) for i in range(600)]
    rows += [(i, rows[3][1]) for i in range(600, 900)]  # a third of all rows are the same vector
    rows += [(900, None), (901, [0.1] * 7 + [None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [50.0] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("distance", F.lit("other"))
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    found = nearest(table, table.where("vec_id % 50 = 0"), 10)
    assert {tuple(r) for r in found.collect()} == plain_top(exact, set(range(0, 950, 50)), 10)


def test_nearest_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(table, table.where("vec_id = 1"), 10).orderBy("rank").collect()] == [
        (1, 1, 2, 1024 * 1024), (1, 2, 3, 0)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
    assert nearest(table, table.limit(0)).count() == 0
