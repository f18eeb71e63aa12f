"""Main-text extraction recovers the full article from synthetic pages with varied layouts."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentmill.llm.html_text import extract_main_text, gaussian_kernel, extract_page_text
from rentmill.llm.queries import page_main_texts
from rentmill.operators.bounded import create_small_dataframe
from tests.llm.corpus import query_corpus, generate_words

KERNEL = gaussian_kernel(1.0)
ONE, TWO, THREE, OTHER = (
    " ".join(generate_words(random.Random(n), n)) for n in (90, 60, 75, 120)
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><h2>Part</h2><p>{TWO}</p><p>End.</p>"
EXPECTED_TEXT = f"Title {ONE} Short. Part {TWO} End."
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
FOOTER = '<div><span>© Nobody</span> <a href="/terms">Terms</a></div>'
LEAD_SECTION = f"<div class='lead'><p>{ONE}</p><p>Short.</p></div>"
BODY_SECTION = f"<div class='body'><h2>Part</h2><p>{TWO}</p><p>End.</p></div>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article>"
    f"<aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
    "no labels": f"<div>{MENU}</div><div>Welcome back</div><div>{BODY}</div>{FOOTER}",
    "flat": f"{MENU}{BODY}{FOOTER}",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>Buy now</table>",
    "long comments": f"<div class='post has-comments'>{BODY}</div>"
    f"<div id='readerComments'><article><p>{OTHER}</p><p>{OTHER}</p></article></div>",
    "wrapped in a form": f"<form><div>{MENU}</div><main>{BODY}</main><button>Go</button></form>",
    "clutter inside": "<article>"
    + BODY.replace(
        "<h2>", f"<div class='ad-slot'>{THREE}</div>{MENU}<p hidden>x</p><h2>"
    )
    + f"<form><label>{THREE}</label></form></article>",
    "unlabelled notice": f"<div>{THREE}</div>{MENU}<div class='c7'>{BODY}</div>",
    "headline in a header": "<article><header><h1>Title</h1>By someone</header>"
    + BODY.removeprefix("<h1>Title</h1>"),
    "a wrapper named like a sidebar": f"<div class='layout-sidebar'><div>{BODY}</div>"
    f"<div class='sidebar'>{THREE}</div></div>",
    "longer unlabelled comments": f"<div class='c1'>{BODY}</div>"
    f"<div class='c2'><p>{OTHER}</p><p>{OTHER}</p></div>",
    "divisions as paragraphs": f"{MENU}<div>{re.sub('(p|h2)>', 'div>', BODY)}</div>{FOOTER}",
    "most text in a nested box": f"{MENU}<div>"
    + BODY.replace("</h1>", "</h1><div>").replace("<h2>", "</div><h2>"),
    "an article named like clutter": f"{MENU}<div class='post comments-open'>{BODY}"
    f"<div class='share'>Share this</div></div><div class='comments'><p>{OTHER} {OTHER}</p></div>",
    "a long notice with a headline": f"<div class='consent'><h1>Cookies</h1><p>{OTHER} {OTHER}</p>"
    f"</div><div>{BODY}</div>",
    "comments as inner articles": f"<article>{BODY}<article><p>{OTHER}</p></article></article>",
    "comments in microdata": f"<article>{BODY}<div itemprop='comment'>{OTHER}</div></article>",
    "an article wrapped in another": f"{MENU}<article><article>{BODY}</article></article>",
    "hidden by style": f"<article>{BODY}<p style='Visibility: hidden'>{THREE}</p></article>",
    "sections": f"<div>{MENU}</div><div><h1>Title</h1><section><p>{ONE}</p><p>Short.</p></section>"
    f"<section><h2>Part</h2><p>{TWO}</p><p>End.</p></section></div>{FOOTER}",
    "lead and body around an advert": f"<main><h1>Title</h1>{LEAD_SECTION}<div class='ad'>{THREE}</div>"
    f"<div>{BODY_SECTION}</div></main><div><p>{OTHER}</p></div>",
    "lead and body before a menu": f"<div><h1>Title</h1>{LEAD_SECTION}{BODY_SECTION}{MENU}<div>{THREE}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = f"<head><title>Site</title><style>p {{}}</style><script>var p = '</p>{OTHER}'</script>"
    assert (
        extract_page_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}", KERNEL)
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("parent", ["main", "div", "body"])
@pytest.mark.parametrize("paragraphs", [2, 12])
def test_keeps_lead_and_body_with_different_css_classes(parent, paragraphs):
    body = f"<div class='body'>{f'<p>{OTHER}</p>' * paragraphs}</div>"
    page = f"{MENU}<{parent}><h1>Title</h1>{LEAD_SECTION}{body}</{parent}>{FOOTER}"
    assert extract_page_text(page, KERNEL) == " ".join(
        ["Title", ONE, "Short.", *[OTHER] * paragraphs]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t b&amp;c &lt;d&gt; &#233;&nbsp;</p><p>e</p>", "a b&c <d> é e"),
        ("<article><p><b>un<i>bro</i>ken<br>line<p>next", "unbroken line next"),
        ("<p>See <a href='/x'>this</a>.<!-- not this --><![odd]></p>", "See this."),
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        (f"<nav>{MENU}</nav><footer>Only boilerplate</footer>", ""),
    ],
)
def test_strips_markup_and_normalizes_text(page, text):
    assert extract_page_text(page, KERNEL) == text


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <article> <li> <br/> <svg> <h1> <td>".split()
        )
        | st.sampled_from(
            ["<body>", "</body>", "<a href=x>", "<nav>", "<![", "<!--", "<", "&#"]
        )
        | st.sampled_from(["word", " "])
    )
)
def test_malformed_html_yields_normalized_whitespace(fragments):
    text = extract_page_text("".join(fragments), KERNEL)
    assert text == " ".join(text.split())


def test_extract_main_text_handles_edge_case_rows(spark):
    nested_html = "<div>" * 5000 + f"<p>{ONE}</p>" * 3000
    rows = [(None, 1), ("", 1), ("<p>😀</p>", 1), ("<p>😀</p>", 1), (nested_html, 1)]
    pages_df = create_small_dataframe(spark, rows, "html string, text int")
    long_text = " ".join([ONE] * 3000)
    actual = extract_main_text(pages_df).drop("html").collect()
    assert actual == [
        ("", 0),
        ("", 0),
        ("😀", 1),
        ("😀", 1),
        (long_text, len(long_text)),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracted_text_matches_article_element_on_sample_corpus(spark, medium_dir):
    html_by_id = dict(query_corpus(medium_dir, "SELECT page_id, html FROM pages"))
    rows = page_main_texts(spark, medium_dir).collect()
    assert len(rows) == len(html_by_id)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", html_by_id[row.page_id], re.DOTALL
        )[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
