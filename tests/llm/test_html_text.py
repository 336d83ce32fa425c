"""Main text of pages made up for the tests."""

import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regflow.llm import html_text

LABELLED = ("<html><head><title>T</title></head><body><nav><ul><li><a href='/a'>Home</a></li><li><a>News</a></li></ul></nav>"
            "<div>Top</div><article><h1>Head</h1><p>One two three four.</p></article><footer>End</footer></body></html>")
WEIGHTS = html_text.learn([LABELLED] * 5)


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain words", "plain words"), ("<p>a &amp; b&nbsp;&lt;c&gt;", "a & b <c>"),
    (LABELLED, "Head One two three four."),
    ("<article><p>One<b>two</b> three<p>four<br>five</article>", "Onetwo three four five"),
    ("<article><p>Short.</p><aside>" + "side words " * 50 + "</aside><p>Last.</p></article>", "Short. Last."),
    ("<article><ul><li>x<li>y</ul><table><tr><td>1<td>2</table></article>", "x y 1 2"),
    ("<body><header>Site</header><main><p>Body text.</p><form>Name <input></form></main><p>After all this</p>", "Body text."),
    ("<article><p>Text</p><section id='comments'><p>Reader says</p></section></article>", "Text"),
    ("<article><div class='cookie-notice'>We use</div><script>var a='</p>'</script>Kept<!-- gone --></article>", "Kept"),
    ("<article><p><b>Hello</b> <i>world</i>\n<a>again</a><i>!</i></p></article>", "Hello world again!"),
    ("<article title='a > b'>x</article>", "x"), ("<article>unclosed <b>text", "unclosed text"),
])
def test_main_text(page, text):
    assert html_text.main_text(page, WEIGHTS) == text


@pytest.mark.parametrize(("page", "text"), [
    ("<div class='site no-sidebar'><article><p>One two</p></article></div>", "One two"),
    ("<div class='has-header'><p>One two</p></div>", "One two"),
    ("<form><div>Top</div><article><p>One two</p></article></form>", "One two"),
    ("<form action='/'><input><p>One two three</p></form>", "One two three"),
    ("<div class='sidebar'><main><p>One two</p></main></div>", "One two"),
    ("<div class='banner'><article><p>One two three</p></article></div><article>Teaser</article>", "One two three"),
    ("<article>One<section id='social-impact'>two</section><div class='related-work'>three</div></article>", "One two three"),
    ("<article>One<div class='related'><p>Earlier work has shown this</p></div></article>", "One Earlier work has shown this"),
    ("<article>One<div class='related'><a>Another page</a> <a>More</a></div></article>", "One"),
    ("<article>One two</article><div id='comments'><article>Reader</article></div>", "One two"),
    ("<p>One two three</p><div id='comments'><article>Reader</article></div>", "One two three"),
])
def test_furniture_names_never_hide_the_article(page, text):
    assert html_text.main_text(page, WEIGHTS) == text


def test_a_page_without_marked_article():
    menu = "<div>" + "".join(f"<li><a href='/{i}'>Item</a></li>" for i in range(30)) + "</div>"
    body = "<p>A first paragraph with quite a few words in it.</p><p>Then a second one that goes on for longer.</p>"
    found = html_text.main_text(f"<body>{menu}{body}{menu}</body>", WEIGHTS)
    assert found == "A first paragraph with quite a few words in it. Then a second one that goes on for longer."


@pytest.mark.parametrize("piece", ["<span>x ", "<form><article>x ", "<p><div><li>", "</b>", "<p><b>", "<div class='sidebar'>x ", "<li><p>"])
def test_unclosed_tags_take_linear_time(piece):
    def seconds(times):
        start = time.process_time()
        html_text.main_text(piece * times, WEIGHTS)
        return time.process_time() - start

    seconds(1000)
    # Ten times the tags would take a hundred times as long if each looked at all open ones.
    assert seconds(50_000) < 40 * max(seconds(5_000), 0.01)


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_run_has_the_largest_sum(values):
    start, stop = html_text.best_run(np.array(values, dtype=float))
    assert sum(values[start:stop]) == max(sum(values[a:b]) for a in range(len(values) + 1) for b in range(a, len(values) + 1))


def test_whole_table(spark):
    pages = spark.createDataFrame([(1, LABELLED), (2, None), (None, LABELLED), (3, "<p>" + "w " * 300_000)], "page_id long, html string")
    weights = html_text.fit(pages, "page_id", "html")
    found = pages.select("page_id", html_text.extract_text(weights, F.col("html")).alias("t")).collect()
    assert {r.page_id: len(r.t) for r in found} == {1: 24, 2: 0, None: 24, 3: 599_999}
    assert html_text.fit(pages.where("false"), "page_id", "html").tag == {}
