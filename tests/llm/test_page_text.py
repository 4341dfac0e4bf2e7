"""Article text of pages that the tests write themselves."""

from __future__ import annotations

import random
from itertools import product

import pytest
from helpers import rows_of

from wayfare.llm.page_text import article_text, main_text, minimum_cut, train_weights

PAGES = "page_id long, html string, text string"


@pytest.fixture(scope="module")
def weights(spark):
    return train_weights(spark.createDataFrame([], PAGES))


def test_cut_costs_no_more_than_any_other():
    draw = random.Random(3)
    for _ in range(200):
        n = draw.randint(1, 7)
        excess = [draw.randint(-9, 9) for _ in range(n)]
        links = [(a, b, draw.randint(0, 6)) for a in range(n) for b in range(a) if draw.random() < 0.6]

        def cost(side, excess=excess, links=links):
            wrong = sum(abs(x) for x, kept in zip(excess, side, strict=True) if (x > 0) != kept and x)
            return wrong + sum(c for a, b, c in links if side[a] != side[b])

        assert cost(minimum_cut(excess, links)) == min(map(cost, product([False, True], repeat=n)))


def test_everything_around_an_article_goes(weights):
    html = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body class="cookie-page">
    <header><a href="/">Site</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies, as every other site does, to make this one better for you.</p></div>
    <div class='ad'>Buy this, it is a long sentence that looks like all others in the text of this page.</div>
    <form class="whole"><main><article><header><h1>Fish &amp; chips</h1></header>
    <script>var t = "</p><p>no</p>";</script><p><b>First   line<br>goes <i>on</i>.<p>Be.
    <!-- <p>hidden</p> --><ul><li>a < b<li>x&nbsp;y</ul><aside>Did you know that this box is not a part of the article?</aside>
    <form><label>Name</label><input value="x"><p>Write to us and we will answer you within a day or two.</p></form>
    <table><tr><td>1<td>2</table><section id="comments"><p>I do not agree with a single word of this article, sorry.</p></section>
    </article></main></form><footer><p>&copy; Site, all rights reserved, and so on and so on.</p></footer>"""
    assert article_text(html, weights) == "Fish & chips\nFirst line goes on.\nBe.\na < b\nx y\n1\n2"


def test_page_without_an_article_element_is_read_by_its_text(weights):
    sentence = "This paragraph is long enough to be read as text, since it has many words and ends in a full stop."
    links = "".join(f"<div><a href='/{i}'>Topic {i}</a></div>" for i in range(8))
    html = f"<div>{links}</div><div><h1>A heading</h1><p>{sentence}</p><p>Short one</p><p>{sentence}</p></div><div>{links}</div>"
    # The short paragraph would go by its own words; its neighbours keep it.
    assert article_text(html, weights) == f"A heading\n{sentence}\nShort one\n{sentence}"


def test_broken_and_very_long_pages(weights):
    assert article_text("<article><p>cut &amp of</p><p>in a ta<g", weights) == "cut & of\nin a ta<g"
    assert article_text("<article><p>kept</p><script>never closed <p>gone</p>", weights) == "kept"
    for part in ("<a ", "<!-- ", '<a "', "<!", "<div>", "</div>"):
        assert article_text(f"<article>start</article>{part * 200_000}", weights).startswith("start")
    many = "".join(f"<p>{i}</p>" for i in range(50_000))
    assert article_text(f"<nav>{many}</nav><article>{many}</article>", weights).count("\n") == 49_999


def test_weights_are_learnt_from_marked_pages(spark, weights):
    # Made-up pages whose articles are lists of links.
    html = "<article>" + "<p><a href='x'>one</a></p>" * 50 + "</article><footer>" + "A sentence that is no article. " * 5 + "</footer>"
    learnt = train_weights(spark.createDataFrame([(i, html, "") for i in range(9)] + [(None, html, ""), (50, None, "")], PAGES))
    assert weights["links 2"] < 0 < learnt["links 2"]


def test_null_and_empty_pages_have_no_text(spark, weights):
    rows = [(1, None, "own"), (2, "", "own"), (3, "<nav>a</nav>", "own"), (4, "<main>b</main>", "own"), (4, "<main>b</main>", "own")]
    pages = spark.createDataFrame(rows, PAGES).select("page_id", "text", main_text(weights)("html").alias("article"))
    assert sorted(rows_of(pages)) == [(1, "own", ""), (2, "own", ""), (3, "own", ""), (4, "own", "b"), (4, "own", "b")]
