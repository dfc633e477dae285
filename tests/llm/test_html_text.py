"""Main text of pages that mislead by their names or by being alike. All pages are made up for the tests."""

from __future__ import annotations

from riverflow.llm import html_text


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    return {r.page_id: r.text for r in html_text.main_text(pages).collect()}


def test_copies_of_one_article_keep_their_text(spark):
    page = "<nav>Home</nav><h1>Short</h1><p>One line.</p>"
    got = texts(spark, [(i, "http://h.example/", page, "x") for i in range(5)])
    assert got == {i: "Short\nOne line." for i in range(5)}


def test_what_all_pages_share_is_no_article(spark):
    page = "<div>{}</div><h1>Title {}</h1><p>Text {}.</p><p>More.</p><section>All rights reserved by nobody.</section>"
    got = texts(spark, [(i, "http://h.example/", page.format("Long slogan. " * 30, i, i), "x") for i in range(5)])
    assert got == {i: f"Title {i}\nText {i}.\nMore." for i in range(5)}
    inside = "<article><p>Text {}.</p><div>Sign up for our letters!</div></article>"
    assert texts(spark, [(i, None, inside.format(i), "x") for i in range(4)]) == {i: f"Text {i}." for i in range(4)}


def test_names_that_only_sound_like_asides(spark):
    rows = [
        (0, "http://a.example/", '<div class="page with-sidebar"><article><header class="entry-header"><h1>Title</h1></header><p>Text.</p>', ""),
        (1, "http://b.example/", '<div class="social-history"><p>Of bread.</p></div><div class="site-header big">Name</div><p id="comments">Hm', ""),
        (2, "http://c.example/", '<div id="sidebar"><main><div class="header">Title</div><p>Text.</p></main></div><section class="comments">'
                                 "<article>First!</article></section>", ""),
        (3, "http://d.example/", "<p>" + "word " * 100_000, ""),
    ]
    assert texts(spark, rows) == {0: "Title\nText.", 1: "Of bread.", 2: "Title\nText.", 3: ("word " * 100_000).strip()}
