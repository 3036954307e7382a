"""Main text of web pages: trees, their matching, templates of hosts and odd pages."""

from __future__ import annotations

import html
import random
import re

from fleetlens.llm.common import table
from fleetlens.llm.main_text import extract, main_text, page_texts
from fleetlens.llm.page_trees import PageTree, Shape, match_trees

# A made-up page with all that may stand beside an article.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var t="<p>no</p>";</script></head>
<body class="with-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><!-- <p>gone</p> --><div id="wrap-sidebar"><article>
<header><h1>Fish &amp; chips</h1></header><p>First   <b>bold</b>&nbsp;text<br>goes on<p>Second <span class="ad">buy</span>&lt;p&gt;
<form><input value=1><p>Mail</form><ul><li>one<li>two</ul><div class="comments"><p>Nice post</p></div>
<article class="comment">Me too</article></article></div><aside>Other news</aside><footer>&copy; us</footer></body></html>"""


def test_article_without_what_stands_beside_it():
    assert main_text(PAGE) == "Fish & chips\nFirst bold text goes on\nSecond <p>\none\ntwo"


def test_page_without_article_element():
    page = "<div class=menu>Start</div><div><a href=1>A</a> <a href=2>B</a></div><p>Text with <a href=3>link</a>.</p><div>End"
    assert main_text(page) == "Text with link.\nEnd"
    assert [main_text(t) for t in (None, "", "<", "<p", "</p></div>", "plain &amp; simple")] == [
        "", "", "<", "", "", "plain & simple"]
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"


def plain_match(labels, parents):
    """Size of the largest matching by the textbook recursion."""
    children = [[[c for c in range(len(p)) if c and p[c] == n] for n in range(len(p))] for p in parents]

    def size(x, y):
        if labels[0][x] != labels[1][y]:
            return 0
        a, b = children[0][x], children[1][y]
        m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, c in enumerate(a):
            for j, d in enumerate(b):
                m[i + 1][j + 1] = max(m[i][j + 1], m[i + 1][j], m[i][j] + size(c, d))
        return 1 + m[-1][-1]

    return size(0, 0)


def test_matching_is_as_large_as_the_textbook_one():
    rng = random.Random(3)
    for _ in range(400):
        sizes = rng.randint(1, 14), rng.randint(1, 14)
        labels = [["r"] + [rng.choice("ab") for _ in range(n - 1)] for n in sizes]
        parents = [[-1] + [rng.randrange(max(0, i - 4), i) for i in range(1, n)] for n in sizes]
        pairs = match_trees(Shape(labels[0], parents[0]), Shape(labels[1], parents[1]))
        assert len(pairs) == plain_match(labels, parents)
        assert len(dict(pairs)) == len({y for _, y in pairs}) == len(pairs)
        assert all(labels[0][x] == labels[1][y] and (not x or (parents[0][x], parents[1][y]) in pairs) for x, y in pairs)


def test_texts_that_a_host_repeats_are_template(spark):
    # Made-up pages: an unnamed box with one text on all pages of a host, and one host of copies only.
    box = "<div>Read all about us</div>"
    rows = [(i, f"http://A.example.com/{i}", f"{box}<div><p>Story number {i} of many</p><p>More {i % 3}</p></div>") for i in range(12)]
    rows += [(20 + i, f"http://b.example.com/{i}", f"{box}<p>The same story</p>") for i in range(12)]
    rows += [(40, "http://c.example.com/", f"{box}<p>Alone</p>"), (41, None, box), (42, "odd", None), (42, "odd", None)]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, host string, h int")
    got = {r.page_id: r.text for r in extract(pages).collect()}
    assert extract(pages).count() == len(rows) and extract(pages.limit(0)).count() == 0
    assert got[3] == "Story number 3 of many\nMore 0"
    assert got[25] == "Read all about us\nThe same story" and got[40] == "Read all about us\nAlone"
    assert got[41] == "Read all about us" and got[42] == ""


def test_spread_join_gives_the_same(spark, small_dir, monkeypatch):
    want = sorted(tuple(r) for r in page_texts(spark, small_dir).collect())
    monkeypatch.setattr("fleetlens.llm.main_text.BROADCAST_BYTES", -1)
    assert sorted(tuple(r) for r in page_texts(spark, small_dir).collect()) == want


def test_articles_of_the_pages_table(spark, sf_dir):
    for row in table(spark, sf_dir, "pages").join(page_texts(spark, sf_dir).drop("url"), "page_id").collect():
        article = re.search("<article>(.*)</article>", row.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(b for b in blocks if b) and row.n_chars == len(row.text)


def test_tree_keeps_page_order():
    page = PageTree("<ul><li>a<li>b<ul><li>c</ul></ul><p>d")
    assert [t for t in page.texts if t] == ["a", "b", "c", "d"]
    assert page.parents[page.texts.index("a")] != page.parents[page.texts.index("b")]
