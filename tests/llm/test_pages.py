"""Page text and URL verdicts on small made-up pages."""

from __future__ import annotations

from vireo.llm.html_text import extract_text, main_text
from vireo.llm.urls import judge_urls

LONG = "This made up paragraph has more than enough words to be taken for the text of an article, or so one hopes."


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body><header><a href=/>Home</a></header>
    <nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav><div class="cookie-notice">{LONG}</div>
    <article><h1>A  title</h1><p>{LONG}<p>Short &amp; sweet:&nbsp;&eacute;t<b>&eacute;</b>.</p><script>var x = "<p>no</p>";</script>
    <div class="ad">{LONG}</div><p>End.</article><aside>{LONG}</aside><section id="comments"><p>{LONG}</p></section>
    <form><p>{LONG}</p></form><footer>{LONG}</footer></body></html>"""
    assert main_text(page) == f"A title {LONG} Short & sweet: été. End."


def test_names_do_not_hide_articles():
    assert main_text(f"<div class='layout with-sidebar'><article><p>{LONG}</p></article></div>") == LONG
    assert main_text(f"<div class='sidebar'><main><p>{LONG}</p></main></div>") == LONG
    assert main_text(f"<article><h2 id='related-work'>Related work</h2><p>{LONG}</p><h2 id='search'>Search</h2><p>{LONG}</p></article>") == f"Related work {LONG} Search {LONG}"
    text = " ".join([LONG] * 4)
    assert main_text(f"<div class='widget'><p>{text}</p><p>Short one.</p><p><a>{text}</a></p></div>") == text


def test_long_parts_beside_the_article_go():
    # Made-up comments, adverts and notices, all longer than the article.
    text = " ".join([LONG] * 6)
    for name in ("comments", "comment-list", "comment-body", "site-footer", "cookie-notice", "advert", "ad", "sidebar", "post_comments", "newsletter", "related-posts"):
        for attr in ("class", "id"):
            part = f"<div {attr}='{name}'><p>{text}</p></div>"
            assert main_text(f"<body>{part}<article><p>{LONG}</p>{part}<p>End.</p></article>{part}</body>") == f"{LONG} End."
            assert main_text(f"<body><div><p>{LONG}</p><p>{LONG}</p></div>{part}</body>") == f"{LONG} {LONG}"
    replies = f"<section id='comments'><article class='comment'><p>{text}</p></article></section>"
    assert main_text(f"<article><p>{LONG}</p></article>{replies}") == LONG
    assert main_text(f"<nav><a href=/>Home</a><article><p>{LONG}</p></article>") == LONG
    assert main_text(f"<article><p>{LONG} <button>Buy now</button><span class='share'>Share this</span> Yes.</p></article>") == f"{LONG} Yes."


def test_page_without_article_element():
    page = f"<body><ul><li><a>One</a><li><a>Two</a></ul><div><h2>My title</h2><p>{LONG}</p><p>So.</p><p>{LONG}</p></div><div><a>Next page</a></div>"
    assert main_text(page) == f"My title {LONG} So. {LONG}"


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<nav>"), (4, "<article>cut <b"), (5, f"<p>{LONG} " * 3000)], "page_id long, html string")
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert texts[1] == texts[2] == texts[3] == "" and texts[4].startswith("cut") and len(texts[5]) == 3000 * len(LONG) + 2999
    assert extract_text(pages.limit(0)).count() == 0


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}


def test_rules_and_trust(spark):
    link = '<a class="x" href="{}">x</a>'
    pages = [
        (1, "http://A.Example.ORG/en/12?q#f", None), (2, "https://example.org/en/2", link.format("https://friend.net/x")), (3, "http://example.org", ""),
        (4, "x://b.com/de/1", ""), (5, "http://friend.net/", link.format("//far.net/")), (6, "http://far.net/p", ""),
        (7, "http://bad.net/", link.format("http://b.com/") * 3), (8, "http://alone.net/", ""), (9, None, "x"), (10, "no scheme/org/", "x"), (10, "http://notorg/x", None),
    ]
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect())
    assert got == [
        (1, "a.example.org", "/en/12", "example.org/en/1", "block"), (2, "example.org", "/en/2", "org/", "allow"), (3, "example.org", "", None, "allow"),
        (4, "b.com", "/de/1", "com/de/", "block"), (5, "friend.net", "/", None, "allow"), (6, "far.net", "/p", None, "allow"),
        (7, "bad.net", "/", None, "block"), (8, "alone.net", "/", None, "allow"), (9, "", "", None, "allow"), (10, "", "", None, "allow"), (10, "notorg", "/x", None, "allow"),
    ]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0


def test_distrust_reaches_every_host_beside_a_hot_one(spark):
    link = '<a href="http://{}/">x</a>'
    chain = [(i, f"http://a{i}.net/", link.format(f"a{i - 1}.net" if i else "b.com")) for i in range(4)] + [(100, "http://b.com/de/1", "")]
    schema = "page_id long, url string, html string"
    pages = spark.createDataFrame(chain, schema)
    hot = spark.range(1000, 101_000).selectExpr("id AS page_id", "'http://hot.com/de/1' AS url", "'' AS html")
    for table in (pages, pages.union(hot)):
        assert {(r.verdict, r.trust) for r in judge_urls(table, RULES).where("page_id <= 100").collect()} == {("block", 0.0)}
