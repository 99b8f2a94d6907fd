"""Main texts of pages: layouts never seen in fitting, broken markup, very large pages."""

import random

import numpy as np
import pytest

from sunledger.llm.articles import Blocks, Labeller, extract_articles, main_texts
from sunledger.llm.layouts import Composer

WORDS = "the sun rose over a quiet harbour while boats left for the open sea and gulls followed them far out".split()


def prose(seed, sentences=30):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(2, 40))) for _ in range(sentences)]


@pytest.fixture(scope="module")
def labeller():
    composer = Composer(prose(1), seed=1)
    return Labeller().fit([composer.page() for _ in range(2000)])


def test_held_out_pages(labeller):
    composer = Composer(prose(2), seed=2)
    pages = [composer.page() for _ in range(300)]
    blocks = Blocks()
    for page, _ in pages:
        blocks.read(page)
    labels = np.array([x for _, own in pages for x in own])
    assert ((labeller.odds(blocks) > 0) == labels).mean() > 0.98


def test_slopes_equal_small_differences():
    composer, blocks = Composer(prose(3), seed=3), Blocks()
    pages = [composer.page() for _ in range(4)]
    for page, _ in pages:
        blocks.read(page)
    model = Labeller()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    given = (blocks.inputs(0, len(blocks.texts)), np.array(blocks.starts), np.array([x for _, own in pages for x in own]))

    def loss():
        odds = model.odds(blocks)
        return np.mean(np.logaddexp(0, odds) - given[2] * odds)

    slopes = model._slopes(*given)
    for name, at in (("on", (0, 3, 5)), ("on", (1, 2, 40)), ("in", (0, -1, 20)), ("in", (1, -3, 60)), ("out", (4,))):
        kept = model.weights[name][at]
        model.weights[name][at] = kept + 0.05
        above = loss()
        model.weights[name][at] = kept - 0.05
        below = loss()
        model.weights[name][at] = kept
        assert slopes[name][at] == pytest.approx((above - below) / 0.1, rel=0.05, abs=2e-5)


def test_written_pages(labeller):
    long = " ".join(WORDS * 2)
    page = f"""<!DOCTYPE html><html><head><title>Not this</title><script>var a = "</p>";</script></head><body>
      <header class="site-header"><a href="/">Home</a></header><nav><ul><li><a href=x>News<li><a href=y>Sport</ul></nav>
      <div class="cookie-notice">We use cookies to improve this site</div>
      <article class="post"><h1>Boats &amp;\n\t Gulls</h1><p>{long} 5 &lt; 6&nbsp;<b>bold<br>line<p>{long}
      <!-- <p>hidden</p> --><p>a<i>b</i>c</article>
      <section class="comments"><p>{long}</p></section><aside class="sidebar"><p>{long}</p></aside>
      <footer>&copy; harbour</footer>"""
    assert main_texts([page, "", "no tags"], labeller)[:2] == [f"Boats & Gulls {long} 5 < 6 bold line {long} abc", ""]


def test_blocks_of_broken_and_very_large_pages(labeller):
    blocks = Blocks()
    for page in ["</p></div>a<p", "<div title='x", "<" * 100_000, "<!--" * 50_000, "<a \"" * 50_000, "<div>" * 50_000 + "deep",
                 "x" * 1_000_000, "<p>y" * 50_000, "<script>" * 50_000, "</b " * 50_000]:
        blocks.read(page)
    assert blocks.texts[0] == "a" and "deep" in blocks.texts and blocks.texts.count("y") == 50_000
    assert np.isfinite(labeller.odds(blocks)).all()


def test_rows_of_the_table(spark):
    article = "<nav><a>Menu</a></nav><article><p>One &euro; two</p></article>"
    rows = [(1, "u", article, 0), (1, "u", article, 0), (2, None, None, 0), (3, "v", "", 0), (None, "w", article, 0)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    got = [tuple(r) for r in extract_articles(table, composed=800).collect()]
    full = ("One € two", 9)
    assert sorted(got, key=str) == sorted([(1, "u", *full), (1, "u", *full), (2, None, "", 0), (3, "v", "", 0),
                                           (None, "w", *full)], key=str)
    assert extract_articles(table.limit(0), composed=50).collect() == []
