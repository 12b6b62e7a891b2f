"""Tests for main text extraction from synthetic HTML pages."""

import html
import re

import pytest

from tests.building import make_dataframe
from tests.comparing import assert_same_rows
from tests.llm.texts import random_text
from tunetally.llm import queries
from tunetally.llm.corpus import Corpus
from tunetally.llm.html_extraction import extract_text
from tunetally.llm.html_tree import Page

PAGES_SCHEMA = (
    "page_id BIGINT, url STRING, html STRING, host STRING, template STRING, text STRING"
)
MARKUP = {
    "<p>a  <b>b</b>c\n d<p>&lt;e&gt;&nbsp;&#233; &amp;amp;": "a bc d\n<e> é &amp;",
    "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c --><p>1 < 2": "1 < 2",
    "<p title='a>b'>kept<img alt=\">\"><br>next</div></p><p>cut <a href=": "kept\nnext\ncut",
    "<header>s</header><article><header><h1>T</h1></header>x<footer>f</footer></article>y": "T\nx",
    "<main><p>a<div class='top ad'>b</div><form><p>c</form><aside>d</aside><p hidden>e</main>": "a",
    "<article>a</article><section id='comments'><article>reader</article></section>": "a",
    "<form><div class='has-sidebar shadow'><article>a</article></div></form>": "a",
    "<ul><li><a>Home</a> | <a>News</a><li>see <a>this</a></ul><table><td>1<td>2": "see this\n1\n2",
    "<div class='content-sidebar'><article><h1>T</h1></article><div id=sidebar>s": "T",
    "<nav>only furniture</nav>": "",
}


@pytest.mark.parametrize("markup", MARKUP)
def test_extracts_main_text_from_markup(markup):
    assert Page(markup).main_text() == MARKUP[markup]


def test_parses_deeply_nested_and_unclosed_markup_in_linear_time():
    assert Page("<div><b>" * 30_000 + "deep" + "</i>" * 30_000).main_text() == "deep"
    assert Page("x" + "<a b=' " * 30_000).main_text() == "x"


@pytest.mark.parametrize("many_hosts", [False, True])
def test_removes_per_host_boilerplate_and_preserves_articles(
    spark, request, many_hosts
):
    if many_hosts:
        request.getfixturevalue("no_broadcasts")
    tagline = "All the news we could make up"
    quote = "A line that every author quotes"

    def make_page(*paragraphs: str, tag: str = "div") -> str:
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        return f"<div class=a1>{tagline}</div><{tag}>{body}<div>Tell a friend</div></{tag}><p>Imprint"

    cases = []
    for n in range(4):
        cases += [
            (
                "http://plain.test/",
                make_page(random_text(30, n), quote),
                f"{random_text(30, n)}\n{quote}",
            )
        ]
        cases += [
            (
                "http://tagged.test",
                make_page(quote, str(n), tag="article"),
                f"{quote}\n{n}",
            )
        ]
    full_text = f"{tagline}\nOne story\nTell a friend\nImprint"
    cases += [
        (url, make_page("One story"), full_text)
        for url in [*["http://copies.test/"] * 5, None]
    ]
    cases += [("http://plain.test/", None, ""), ("http://PLAIN.test/", "", "")]
    cases += [
        (
            "http://plain.test/long",
            make_page(*["word"] * 20_000),
            "\n".join(["word"] * 20_000),
        )
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, markup) for page_id, (url, markup, _) in rows],
    )
    assert_same_rows(
        extract_text(pages_df),
        [(page_id, url, text) for page_id, (url, _, text) in rows],
    )


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, markup in Corpus(spark, medium_dir).pages().collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir), expected)
