"""Main text of pages: layouts made up for the test, broken markup, learned weights."""

import time

import pytest
from pyspark.sql import functions as F

from peloton.llm.main_text import PageModel, extract_text, fit

BLOG = """<html><head><title>Ride</title><style>p{}</style></head><body><div id="header"><a href="/">Home</a> My site</div>
<div class="menu"><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></div>
<div class="content"><h1>Over the  pass</h1><div>We left at dawn &amp; climbed.<br>It was <b>co</b>ld.</div>
<div class="ad-box">Buy tyres now</div><p>See <a href="/map">the map</a></p></div>
<div id="comments"><p>Nice ride, I liked reading about it very much!</p></div><div class="footer">&copy; me</div></body></html>"""
NEWS = """<body><header>Paper <h1>Brand</h1></header><div class="cookieNotice">We use cookies</div><main><article><header><h1>Head</h1>
</header><p>Text one two.<aside>side words</aside><p>More &lt;p&gt; text<form><label>Mail</label><input></form><script>if (a < b) "</p>"</script>
<ul><li>first<li>second</ul><section class="comments"><p>a reader writes</p></section><p>Last.</p></article></main><footer>f</footer>"""


@pytest.mark.parametrize("page,want", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("just words without markup", "just words without markup"),
    (BLOG, "Over the pass\nWe left at dawn & climbed. It was cold.\nSee the map"),
    (NEWS, "Head\nText one two.\nMore <p> text\nfirst\nsecond\nLast."),
    ("<p title='a > b'>Some words to read</p", "Some words to read"),
    ("<article><p>one</p><script>never closed", "one"), ("<p>a<!-- x > y --> b</p><!-- open", "a b"),
])
def test_layouts(page, want):
    assert PageModel().text_of(page) == want


@pytest.mark.parametrize("part", ["<a ", "<a '>'", "<p>x", "<b>x", "<!--", '<a x="', "</div>x<div>", "<script>"])
def test_broken_pages_take_linear_time(part):
    began = time.process_time()
    PageModel().text_of("<i>" + part * 50_000 + ">")
    assert time.process_time() - began < 10


def test_weights_come_from_pages_that_mark_their_article(spark):
    marked = "<p>site words here</p><div>x</div><article><h2>Title</h2><blockquote>quoted words</blockquote></article>"
    pages = spark.createDataFrame([(i, marked) for i in range(40)] + [(99, None), (100, "<p>unmarked</p>")], "page_id long, html string")
    model = fit(pages)
    assert model.words["blockquote"] > 2 > 0 > model.words["p"] and max(model.tags.values()) < 0
    assert fit(pages, sample=0) == PageModel()


def test_tables(spark):
    rows = [(1, "u", NEWS, "own", 5), (1, "u", NEWS, "own", 5), (None, None, None, None, None), (2, "v", "<p>" + "word " * 300_000, "own", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = extract_text(pages)
    assert found.columns == pages.columns
    got = {(r.page_id, r.n_chars, r.size) for r in found.withColumn("size", F.length("text")).collect()}
    assert got == {(1, 5, len(PageModel().text_of(NEWS))), (None, None, 0), (2, 5, 1_499_999)}
    assert extract_text(pages.limit(0)).count() == 0
