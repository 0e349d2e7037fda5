"""Parts of an article that look like something else by their names. The pages are made up for the tests."""

from __future__ import annotations

import pytest

from skytally.llm import html_extract

STORY = "<p>A first paragraph, long enough to count, with commas and stops. It goes on, too.</p>" * 3
PAGE = "<html><body><nav><a>Home</a> <a>News</a></nav><article><h1>Title</h1>{}{}</article><footer>Imprint</footer></body></html>"


@pytest.mark.parametrize(
    "part,text",
    [
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<section id="related-work"><h2>Others</h2><p>They did it, too.</p></section>', "Others\n\nThey did it, too."),
        ('<p class="alert">Mind the step.</p>', "Mind the step."),
        ('<p id="share">We share it all.</p>', "We share it all."),
        ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> hold.</p>", "Let x=2 hold."),
        ("<p>super<wbr>cali and wo<img src='a.png'>rd</p>", "supercali and word"),
        ("<p>one<br>two</p>", "one two"),
        ("<div>one<hr>two</div>", "one\n\ntwo"),
    ],
)
def test_parts_of_the_article_stay(part, text):
    assert html_extract.main_text(PAGE.format(STORY, part)).endswith("on, too.\n\n" + text)


@pytest.mark.parametrize(
    "part",
    ['<div id="comments"><p>Great read, thanks!</p></div>', '<div id="share-buttons">Share this</div>', '<div class="related-posts"><p>Read this, too.</p></div>', "<aside>By the way.</aside>"],
)
def test_other_parts_go(part):
    assert html_extract.main_text(PAGE.format(STORY, part)).endswith("on, too.")


def test_empty_and_very_long_pages(spark):
    long = PAGE.format(STORY * 20_000, "")
    pages = spark.createDataFrame([(1, "u", None), (2, "u", ""), (3, "u", long)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"].count("first paragraph") for r in html_extract.extract(pages).collect()} == {1: 0, 2: 0, 3: 60_000}
    assert html_extract.extract(pages.limit(0)).count() == 0


_LINKS = '<a href="/a">Home</a> {0} <a href="/b">About us</a> {0} <a href="/c">Contact</a>'
_ITEMS = '<ul><li><a href="/a">Oslo</a></li><li><a href="/b">Bergen</a></li><li><a href="/c">Narvik</a></li></ul>'


@pytest.mark.parametrize("menu", [f'<div class="links">{_LINKS.format("|")}</div>', f"<div>{_LINKS.format('')}</div>", f"<div>{_ITEMS}</div>"])
def test_menus_without_a_telling_name_go(menu):
    """The page is made up."""
    page = f"<body><article><h1>Trains</h1>{menu}<p>They run north, and back.</p>{menu}</article></body>"
    assert html_extract.main_text(page) == "Trains\n\nThey run north, and back."


def test_links_of_the_article_stay():
    """The pages are made up: an announced list, a table, two links, links among words, and a page of nothing but links."""
    table = "<table><tr>" + "".join(f'<td><a href="/{x}">{x}</a></td>' for x in ("Moss", "Hamar", "Bodo")) + "</tr></table>"
    rest = '<ul><li><a href="/x">Map</a></li><li><a href="/y">Fares</a></li></ul><div><a>Ask</a> or <a>write</a> or <a>call</a></div>'
    found = html_extract.main_text(f"<article><p>Trains stop at these towns, from south to north:</p>{_ITEMS}{table}{rest}<p>All others are for buses.</p></article>")
    for word in ("Oslo", "Bergen", "Narvik", "Moss", "Hamar", "Bodo", "Map", "Fares", "Ask or write or call"):
        assert word in found
    assert html_extract.main_text(f"<body>{_ITEMS}</body>") == "Oslo\n\nBergen\n\nNarvik"
