"""Articles that are easily taken for page furniture, and pages with odd markup.

All pages are made up for the tests.
"""

from __future__ import annotations

import time

import pytest

from quartet.llm.html_text import extract_main_text, main_text

START = "<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>First, long, with commas, and words.</p>"
TEXT = "Title\n\nFirst, long, with commas, and words."


@pytest.mark.parametrize("part, text", [
    ("<h2>Further reading</h2><ul><li><a href=x>One book</a><li><a href=y>Another</a></ul>",
     "Further reading\n\nOne book\n\nAnother"),
    ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p>",
     "So x=2 holds."),
    ("<p>Before <script>var a = 1;</script>and <noscript><p>no</p></noscript>after.</p>",
     "Before and after."),
    ("<div class=share><p>Each takes a share of the cost.</p></div>",
     "Each takes a share of the cost."),
    ("<section class='notice-of-results related'><p>The results are in.</p></section>",
     "The results are in."),
    ("<p><a href=x>A paragraph that is one link.</a></p>", "A paragraph that is one link."),
])
def test_parts_of_an_article_stay(part, text):
    assert main_text(f"{START}{part}</article><footer>end</footer>") == f"{TEXT}\n\n{text}"


@pytest.mark.parametrize("part", [
    "<div class=share><a href=x>Post</a> <a href=y>Mail</a></div>", "<div class=ad>Buy this now.</div>",
    "<div class='comments-area'><p>Nice, I agree.</p></div>", "<aside>Read this, too.</aside>",
    "<div class='related'><ul><li><a href=x>Other news.</a></ul></div>",
    "<div class=sidebar><p>Weather is fine.</p></div>", "<form><p>Your name.</p><input></form>"])
def test_furniture_inside_an_article_goes(part):
    assert main_text(f"{START}{part}</article>") == TEXT


def test_article_that_is_one_link():
    assert main_text("<article><p><a href=x>All of it is a link.</a></p></article>") == (
        "All of it is a link.")
    assert main_text("<div><a href=x>Home page</a> <a href=y>Latest news</a></div>") == ""


def test_text_beside_the_best_element():
    assert main_text("<body>Loose, but long, with commas, too.<div><p>First, long, with commas, and "
                     "words.</p><p>Second, as long, with more, words.</p></div>").startswith("Loose")


@pytest.mark.parametrize("tag", ["div", "b", "span", "article", "h2", "math"])
def test_many_unclosed_elements(tag):
    started = time.monotonic()
    text = main_text(f"<{tag}>word, " * 100_000)
    assert text.count("word,") == 100_000
    assert time.monotonic() - started < 30


def test_tables_of_pages(spark):
    schema = "page_id long, url string, html string, text string"
    page = f"{START}</article>"
    rows = [(1, "a", page, "clash"), (1, "a", page, "clash"), (2, None, None, None), (None, "b", "", "")]
    pages = spark.createDataFrame(rows, schema)
    found = [tuple(row) for row in extract_main_text(pages).collect()]
    assert found == [(1, "a", TEXT, len(TEXT))] * 2 + [(2, None, "", 0), (None, "b", "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
