"""Article extraction from small pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from statwerk.llm.html_text import extract_text, main_text

LONG = " ".join(["Long paragraphs make an article, not links."] * 12)
MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<html></html>", ""), ("plain text", "plain text"), ("<p>a<p>b", "a b"),
    ("<b>x</b>y<br>z &amp;lt; &eacute;", "xy z &lt; é"),
    (f"<body>{MENU}<article><h1>Title</h1><p>{LONG}</p><p>Short.</p></article><footer>&copy; us</footer></body>",
     f"Title {LONG} Short."),
    (f"<body><header>Site</header><div><p>{LONG}</p><div class='ad-box ad'>Buy now</div><p>More\n\t text</p>"
     f"<form>Your name<input></form></div><div id=comments><p>{LONG}</p></div></body>", f"{LONG} More text"),
    (f"<main><section><p>{LONG}</p><p>{LONG}</p></section><section><p>{LONG}</p></section></main>",
     f"{LONG} {LONG} {LONG}"),
    (f"<body><script>if (a < b) {{ '</p>' }}</script><div><p><b>{LONG}<br><p>Next</div>{MENU}", f"{LONG} Next"),
    ("<div>text<!-- open comment > never closed", "text"),
])
def test_article_text(page, text):
    assert extract_text(page) == text


@pytest.mark.parametrize("start", [
    "<div class='content with-sidebar'>", "<div class='no-sidebar'>", "<div id=has-comments>", "<div aria-hidden='false'>",
    "<div data-hidden='no' data-class='ad'>", "<form action='/page'>", "<div class='widget'>", "<aside>",
    "<div aria-hidden='true'>", "<form><div class='related content'>"])
def test_an_element_around_the_article_keeps_it(start):
    end = "".join(f"</{tag[1:].split()[0].rstrip('>')}>" for tag in reversed(start.replace("><", ">\n<").split("\n")))
    page = f"<body>{MENU}{start}<p>{LONG}</p><p>{LONG}</p>{end}<footer>&copy; us</footer></body>"
    assert extract_text(page) == f"{LONG} {LONG}"


BLOCK = f"<p>{LONG}</p><p>{LONG}</p>"
LINKS = "<ul><li><a href='/1'>One more story</a></li><li><a href='/2'>Another story</a></li></ul>"


@pytest.mark.parametrize(("page", "text"), [
    (f"<main><h1>Title</h1><p class='lead'>A lead.</p><div class='body'>{BLOCK}</div></main>", f"Title A lead. {LONG} {LONG}"),
    (f"<article><header><h1>Title</h1></header><div>{BLOCK}</div><p>The end.</p></article>", f"Title {LONG} {LONG} The end."),
    (f"<div><section>{BLOCK}</section><section><p>Short.</p></section><section>{BLOCK}</section></div>",
     f"{LONG} {LONG} Short. {LONG} {LONG}"),
    (f"<main><article><h1>Title</h1><div>{BLOCK}</div><div class='comment-list'><p>{LONG}</p></div>"
     f"<div class='related-articles'>{LINKS}</div><div class='ad-container'><p>Buy now</p></div></article></main>",
     f"Title {LONG} {LONG}"),
    (f"<main><h1>Title</h1><article>{BLOCK}</article></main>", f"Title {LONG} {LONG}"),
    (f"<div class='post'><div class='post-header'><h1>Title</h1></div><div class='post-body'>{BLOCK}</div>"
     f"<p>The end.</p></div><div>&copy; us</div>", f"Title {LONG} {LONG} The end."),
    (f"<div id='page'><div id='head'>Site</div><div><h1>Title</h1><p>A lead.</p><div>{BLOCK}</div></div>"
     f"<div id='foot'>&copy; us</div></div>", f"Title A lead. {LONG} {LONG}"),
    (f"<article><div>{BLOCK}</div><h3>More</h3>{LINKS}</article>", f"{LONG} {LONG}"),
    (f"<article><div>{BLOCK}</div><figure><img src=x><figcaption>A view.</figcaption></figure><div>{BLOCK}</div></article>",
     f"{LONG} {LONG} A view. {LONG} {LONG}"),
    (f"<article><h1>Title</h1><div><p>{LONG}</p><div class='relatedPosts'><p>Read on</p></div><p>Last.</p></div></article>",
     f"Title {LONG} Last."),
    (f"<main><article>{BLOCK}</article><article class='comment'><p>{LONG}</p></article></main>", f"{LONG} {LONG}"),
    (f"<article><p>{LONG}</p><div class='newsletter-box'>{BLOCK}{BLOCK}</div></article>", LONG),
    (f"<div id=content>Opening words.<div>{BLOCK}</div><blockquote>Said so.</blockquote></div>",
     f"Opening words. {LONG} {LONG} Said so."),
    (f"<article><h2>One</h2><div>{BLOCK}</div><h2>Two</h2><div>Brief.</div></article>", f"One {LONG} {LONG} Two Brief."),
    (f"{LINKS}{BLOCK}<p>Last.</p>", f"{LONG} {LONG} Last."),
    (f"<article><div>{BLOCK}</div><p>See <a href='/x'>the long report of the office</a></p></article>",
     f"{LONG} {LONG} See the long report of the office"),
])
def test_short_parts_of_the_article_stay_and_parts_around_it_go(page, text):
    assert extract_text(f"<html><body>{MENU}{page}<footer>&copy; us</footer></body></html>") == text


def test_long_parts_around_a_short_article_are_left_out():
    for part in ("<div id='comments'>", "<div class='cookie-notice'>", "<div class=sidebar>"):
        page = f"<form>{MENU}<div><p>{LONG}</p></div>{part}{f'<p>{LONG}</p>' * 9}</div></form>"
        assert extract_text(page) == LONG
    assert extract_text(f"<div class=widget><p>{LONG}</p></div><div class=widget><p>{LONG}</p></div>") == f"{LONG} {LONG}"
    assert extract_text("<article><p>A short note.</p></article><footer>&copy; the owners of this site</footer>") == "A short note."
    assert extract_text(f"<p>{LONG}</p><div hidden><p>{LONG}</p><p>{LONG}</p></div>") == LONG


@pytest.mark.parametrize("piece", ["<div>", "<", "<a ", "<p><b>", "</p>", '<a ">" ', "<!--", "<li>", "<script>", "<a 'x"])
def test_broken_markup_takes_linear_time(piece):
    began = time.process_time()
    extract_text(piece * 20_000)
    assert time.process_time() - began < 10


def test_columns(spark):
    pages = spark.createDataFrame([(1, "<p>one</p>"), (2, None)], "id int, html string")
    assert [r.t for r in pages.select("id", main_text("html").alias("t")).orderBy("id").collect()] == ["one", ""]
