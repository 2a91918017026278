"""Tests for main text extraction on synthetic HTML pages with a range of layouts."""

import time

import pytest

from cuadra.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import generate_text
from tests.support import to_multiset, create_df

PARAGRAPHS = [generate_text(1, 40), "Short.", generate_text(2, 25), "End."]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = "\n".join(["Title", *PARAGRAPHS])
MENU = "<ul>" + "<li><a href='/'>Section of the site</a>" * 8 + "</ul>"
UNRELATED_TEXT = generate_text(3, 15)
COMMENTS = f"<p>{generate_text(4, 150)}</p>" * 3

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1></header>{BODY}
        <footer>{UNRELATED_TEXT}</footer></article><section id=comments><article>{COMMENTS}</article></section></main>
        <aside>{UNRELATED_TEXT}</aside><form><label>{UNRELATED_TEXT}</label><select><option>x</select></form>""",
    "named": f"""<body class="has-sidebar menu-open"><div class="cookieNotice">{UNRELATED_TEXT}</div><div id="content">
        <h1>Title</h1>{BODY}<div class="comment-list">{COMMENTS}</div></div><div id=sidebar>{COMMENTS}</div>""",
    "unnamed": f"""<div class=x1>{MENU}</div><div class=x2>{UNRELATED_TEXT}</div><div class=x3><h1>Title</h1>{BODY}</div>
        <div class=x4><p>{UNRELATED_TEXT}</p></div><div class=x5><div>{COMMENTS}</div></div><div class=x6>{UNRELATED_TEXT}</div>""",
    "bare divisions": f"<div>{MENU}</div><div><h1>Title</h1>{BODY}</div><div><p>{UNRELATED_TEXT}</p></div><div>{UNRELATED_TEXT}</div>",
    "table": f"""<table><tr><td>{MENU}<td><b>Title</b><br>{"<br><br>".join(PARAGRAPHS)}<td>{UNRELATED_TEXT}</table>""",
    "interrupted": f"""<div class=story><h1>Title</h1><p>{PARAGRAPHS[0]}<p>Short.<div class=ad>{UNRELATED_TEXT}</div>{MENU}
        <p>{PARAGRAPHS[2]}<span hidden>{UNRELATED_TEXT}</span><script>document.write("<p>x</p>")</script><p>End.</div>""",
    "division per paragraph": "<div><h1>Title</h1>"
    + BODY.replace("p>", "div>")
    + "</div>",
    "wrapped in a form": f"<form><div class=sidebar-layout><h1>Title</h1>{BODY}<aside>{UNRELATED_TEXT}</aside></div></form>",
    "flat": f"<div>{UNRELATED_TEXT}</div><p>{'<a href=/>Section</a> | ' * 4}<a>End</a><h1>Title</h1>{BODY}<div>{UNRELATED_TEXT}</div>",
    "split by a box": f"<div><h1>Title</h1>{BODY}</div>".replace(
        "<p>End.", f"<div><div>{UNRELATED_TEXT}</div></div><p>End."
    ),
    "teasers": f"<article><h1>Title</h1>{BODY}</article>"
    + f"<article><h2>More</h2><p>{UNRELATED_TEXT}</p></article>" * 3,
    "title above the body": f"""<div class=post><div class=post-header><h1>Title</h1></div><div class=post-body>{BODY}
        </div></div><div class=bottom><p>{UNRELATED_TEXT}</p></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head>{LAYOUTS[layout]}"
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a \n\t<b>b</b>c &lt;i&gt; &amp;amp; &#233;&#x1F600;&nbsp;d </p>",
            "a bc <i> &amp; é😀 d",
        ),
        (
            '<P TITLE="1 > 0">1 < 2<!-- <p>no</p> --> and <a href=x>a link</a> too',
            "1 < 2 and a link too",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table></div></b><p>f",
            "a\nb\nc\nd\ne\nf",
        ),
        ("plain text", "plain text"),
        ("<p>kept<script>never closed <p>lost", "kept"),
        (f"<nav>{MENU}</nav><footer>{UNRELATED_TEXT}</footer>", ""),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(7),
)
def test_handles_tags_entities_and_whitespace(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>x", "<a href='", "<", "<!--", "</i>", "<svg ", "<p a=b "]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 20_000)
    assert time.process_time() - start_time < 20


def test_extracts_untruncated_text_for_every_row(spark):
    long_text = "\n".join([generate_text(1, 50)] * 3000)
    long_page = long_text.replace("\n", "<p>")
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>😀é"),
        (2, "u", "<p>😀é"),
        (3, "u", long_page),
    ]
    pages_df = create_df(
        spark, "page_id long, url string, html string", rows
    ).selectExpr("*", "1 AS text", "2 AS n_chars")
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        *[(2, "u", "😀é", 2)] * 2,
        (3, "u", long_text, len(long_text)),
    ]
    assert to_multiset(extract_main_text(pages_df)) == to_multiset(expected)
