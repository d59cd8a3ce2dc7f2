"""Main text of hand-written pages and of the stored ones, and the cut against all labellings."""

import itertools
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from revstream.llm import html_text as H

# Made-up pages in three common layouts.
BLOG = """<html><head><title>T</title></head><body class="home with-sidebar"><div id="header"><a href=/>Site name</a></div>
<div id="cookie-notice">We use cookies to improve this site. Please accept them all before you read on.</div>
<ul class="menu"><li><a href=/a>One</a><li><a href=/b>Two</a></ul>
<div class="post-content"><h1>A day &amp; a night</h1><p>The first paragraph of the story is a long one, with <b>bold</b> wor<i>ds</i>.
<p>Yes.<div class="advert">Buy two of these wonderful things today and pay for only one of them!</div>
<p>The last paragraph says good&#8209;bye to all&nbsp;readers of this page.</div>
<div class="comments"><h3>3 comments</h3><p>I think that this is the best story that I have read in a long time.</p></div>
<form><p>Leave a reply to the author of this text here</p><input></form><div id=sidebar>Recent posts of the author</div>
<footer>Copyright 2020</footer></body>"""
MAIN = """<body><header><h2>Shop</h2></header><main><header><h1>News of the day</h1></header><p>Text 1 &lt; 2.</p><!-- <p>not this</p> -->
<script>var a = "</p><p>nor this";</script><ul><li>a first point to make</li><li>a second <a href=x>linked</a> point</li></ul></main>
<aside><p>An aside that is long enough to look like a paragraph of the article itself.</p></aside>"""
PLAIN = "just some text, 1 < 2 &amp; no <b>markup</b>"


def test_layouts():
    assert H.main_text(BLOG) == ("A day & a night The first paragraph of the story is a long one, with bold words. Yes. "
                                 "The last paragraph says good‑bye to all readers of this page.")
    assert H.main_text(MAIN) == "News of the day Text 1 < 2. a first point to make a second linked point"
    assert H.main_text(PLAIN) == "just some text, 1 < 2 & no markup"
    for empty in (None, "", " \n ", "<p></p>", "<script>x", "<!-- x"):
        assert H.main_text(empty) == ""
    assert H.main_text("<div>" * 5000 + "deep text in here" + "<p>more of it" * 5000).count("more of it") == 5000


def test_parts_of_an_article_that_sound_like_others():
    page = """<body><nav><a href=/>Home</a></nav><article><header class="entry-header"><h1>Headline of the day</h1></header>
    <p>The first paragraph of the article says what this is all about.</p><div class="section related-work">Related work is a part of this paper.</div>
    <p class="share-price">The share price rose.</p><div class="related-posts"><a href=/x>Another post of ours</a></div></article></body>"""
    assert H.main_text(page) == ("Headline of the day The first paragraph of the article says what this is all about. "
                                 "Related work is a part of this paper. The share price rose.")


def test_menu_without_names():
    text = "The first paragraph of the text is long enough to be one, and so is the next."
    for menu in ("<p>Home</p><p>About us</p><p>Contact</p><p>Imprint</p>", "<div><p><a href=1>Home</a><p><a href=2>All of our products</a></div>"):
        assert H.main_text(f"<body>{menu}<h1>A headline</h1><p>{text}</p><p>{text}</p></body>") == f"A headline {text} {text}"
        assert H.main_text(f"<body>{menu}<article><p>{text}</p></article></body>") == text


def test_neighbours_decide_about_doubtful_blocks():
    text = "A long paragraph of an article that anyone would take for one, as it has many words."
    page = f"<body><p>{text}</p><p>Photo</p><p>{text}</p><div><div><p>Home</p><p>News</p><p>Sport</p></div></div></body>"
    blocks = H.page_blocks(page)
    costs, paths = H.block_costs(blocks), [block.path for block in blocks]
    assert [cost > 0 for cost in costs] == [True, False, True, False, False, False]
    assert H.label_blocks(costs, paths) == [True, True, True, False, False, False]


@pytest.mark.parametrize("page", ["<a " * 350_000, '<a "' * 250_000, "<p class='" * 100_000, "<!-" * 350_000, "<" * 1_000_000, "<script " * 125_000])
def test_long_broken_markup(page):
    began = time.process_time()
    H.main_text(page)
    assert time.process_time() - began < 1


def test_weights_are_learned_from_named_parts(spark):
    # Made-up pages whose menus end their lines like sentences.
    page = "<nav><p>All news.</p><p>All sport.</p></nav><article><p>This paragraph is long but has no end</p><p>Nor has this one, which is longer</p></article>"
    pages = spark.createDataFrame([(page,)] * 20 + [(None,), ("",)], "html string")
    learned = dict(zip(H.SIGNS, H.learn_weights(pages)))
    start = dict(zip(H.SIGNS, H.START))
    assert learned["sentence"] < start["sentence"] and learned["length"] > start["length"] - 0.5
    for none in (pages.limit(0), pages.where("html = ''")):
        assert H.learn_weights(none) == H.START


def test_stored_pages(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    for row in pages.withColumn("text", H.extract_text("html")).where(F.col("html").isNotNull()).collect():
        article = re.search(r"<article>(.*?)</article>", row.html, re.S)[1]
        want = re.sub(r"<br>|</?(?:p|h1)>", " ", article).replace("<b>", "")
        assert row.text == " ".join(H.html.unescape(want).split()), row.page_id


def test_cut_has_the_least_cost():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(1, 8)
        network, costs, ties = H.Network(n), [rng.uniform(-3, 3) for _ in range(n)], []
        for i, cost in enumerate(costs):
            network.tie(*((network.source, i, cost) if cost > 0 else (i, network.sink, -cost)))
        for _ in range(2 * n):
            a, b, w = rng.randrange(n), rng.randrange(n), rng.uniform(0, 2)
            if a != b:
                network.tie(a, b, w, w)
                ties.append((a, b, w))

        def total(labels):
            return (sum(max(c, 0) if not keep else max(-c, 0) for c, keep in zip(costs, labels))
                    + sum(w for a, b, w in ties if labels[a] != labels[b]))

        best = min(map(total, itertools.product([False, True], repeat=n)))
        assert abs(total(network.source_side()) - best) < 1e-6
