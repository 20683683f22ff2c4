"""Article text from pages whose article is known."""

import time

import pytest

from cleanload.llm import pages as P

SHORT, LONG = "Yes.", "A long paragraph with enough words to stand out. " * 6
PAGES = {  # pages made up for the test
    None: "",
    "": "",
    "plain  text\nonly": "plain text only",
    f"<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>Head</h1><p>{SHORT}<p>{LONG}"
    "<div class='comments'><p>First!</p></div></article><footer>&copy; me</footer>": f"Head {SHORT} {LONG.strip()}",
    "<main><p>a&nbsp;&lt;b&gt; &amp;amp; c<b>d</b>e<br>f</p><script>var t='</p>';</script><!-- <p>no</p> --></main>":
        "a <b> &amp; cde f",
    f"<div id=menu><a href=1>One</a><a href=2>Two</a></div><div>{LONG}</div><div>{SHORT}</div><div>{LONG}</div>"
    "<div class='cookie-notice'>We use cookies</div><form><p>Name</p></form>": f"{LONG}{SHORT} {LONG}".strip(),
    f"<p>{LONG}<p>Short.<p>Words.<p>Here.<p>{LONG * 40}<p>{LONG}<p>{SHORT}":
        f"{LONG}Short. Words. Here. {LONG * 41}{SHORT}",
    f"<p>{LONG}<p>A normal paragraph of a few words, as most are.<p>It has a second sentence in a line.<p>And a third."
    f"<p>{LONG * 40}": f"{LONG}A normal paragraph of a few words, as most are. It has a second sentence in a line. And a third. "
                       f"{LONG * 40}".strip(),
    "<aside>side<article>x</article></aside><article><aside>no</aside>yes<footer>by</footer></article>": "yes",
    "<article>open <p class=ad>buy<p>text": "open text",
    "<div class=ad>never closed <article>kept</article>": "kept",
    "<article><p title='a > b'>ok</p><p title='broken>fine</p></article>": "ok fine",
    "<article>1 < 2 and 3 > 2 <3</article>": "1 < 2 and 3 > 2 <3",
    "<ARTICLE><P>Caf&eacute; &#x4e2d;&#20013;</P></ARTICLE>": "Café 中中",
    "<article></article><p>": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert P.main_text(html) == PAGES[html]


def test_very_long_page():
    html = "<article>" + "<p>word</p>" * 50_000 + "</article>"
    assert P.main_text(html) == " ".join(["word"] * 50_000)


@pytest.mark.parametrize("html", [
    "<a " * 350_000, "<a ' >" * 200_000, '<a "x=' * 170_000 + ">", "<!--" * 250_000,
    "".join(f"<x{i} class=ad>" for i in range(60_000)), "".join(f"<x{i} class=ad><x{i}></x{i}>" for i in range(40_000))])
def test_a_megabyte_of_broken_markup_takes_seconds(html):
    start = time.perf_counter()
    P.main_text(html)
    assert time.perf_counter() - start < 20


def test_names_hide_only_what_they_name():
    kept = ["notice-period", "share-price", "related-work", "search-results", "article-body", "lead"]
    gone = ["cookie-notice", "related-posts", "reader-comments", "ad-slot", "sidebar", "x sharing", "siteFooter"]
    html = "".join(f"<div class='{name}'>{name.upper()}</div>" for name in kept + gone)
    assert P.main_text(f"<article>{html}</article>") == " ".join(kept).upper()


def test_empty_table(spark):
    assert P.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_every_page_has_a_row(spark):
    rows = [(i, h, "own") for i, h in enumerate(PAGES)] * 2
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = P.extract_text(pages).select("row.page_id", "text", "row.text").collect()
    assert sorted(tuple(r) for r in got) == sorted((i, PAGES[h], "own") for i, h, _ in rows)
