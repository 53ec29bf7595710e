"""Tests for HTML-to-text rendering on synthetic well-formed and malformed pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rinkhouse.llm import queries
from rinkhouse.llm.html_text import extract_text, render
from rinkhouse.sources.tables import create_local_df
from tests.llm.support import table_rows, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

HTML_TO_TEXT_CASES = {
    "<h1>Title</h1><p>One  \n two<p>Three<div>a</div><div>b</div>": (
        "Title\n\nOne two\n\nThree\n\na\nb"
    ),
    "in<b>li</b>ne <i> and </i> a<br>b<br><br>c</br>d": "inline and a\nb\n\nc\nd",
    "&lt;b&gt; &amp;amp; &copy 1 < 2 &#233;&#x1F3D2; a&nbsp;&nbsp;b": (
        "<b> &amp; © 1 < 2 é\U0001f3d2 a  b"
    ),
    "<!DOCTYPE html><head><title>t</title><style>p{}</style><meta x><p>shown": "shown",
    '<script>if (a<b) x="</p>"</SCRIPT >a<!-- <p>x --><template><p>x</template>b': "ab",
    "<a title='1 > 0' href=/x?a=b>link</a><noscript><p>x</noscript>": "link",
    "<p hidden>x<p>a<span style='color:red; DISPLAY : none !important'>x</span>": "a",
    "<ul><li hidden>x<li>a</ul><p aria-hidden=true>b": "* a\n\nb",
    "<div style=visibility:hidden>x<b style=visibility:visible>a</b></div>": "a",
    "<details><summary>a</summary>x</details><details open>b</details><dialog>x": "a\nb",
    "<ul><li>a<ol start=9><li>b<br>c<li>d<li value=1>e</ol><li>f</ul>g": (
        "* a\n  9. b\n     c\n  10. d\n  1. e\n* f\n\ng"
    ),
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": (
        "term\n  meaning\nnext\n\n  said"
    ),
    "<pre>\nif a:\r\n    <b>b</b>\n\nc</pre>d": "if a:\n    b\n\nc\n\nd",
    "<table><caption>Cup<tr><th>Team<th>Goals<tr><td>Owls of Oz<td align=right>7</table>": (
        "Cup\nTeam        Goals\nOwls of Oz      7"
    ),
    "<table><td rowspan=2>a<td>b<br>c<td>d<tr><td colspan=2>wide cell<tr><td>日本<td><td>e": (
        "a     b  d\n      c\n      wide cell\n日本     e"
    ),
    "<table>stray<tr><td><table><tr><td>a<td>b</table><td>c</div></table>": "stray\na  b  c",
    "<b><p>bold</b> on</p>after</p>end": "bold on\n\nafter\n\nend",
    "<svg><title/><path d='M0'/><desc>x</desc></svg>a<div class='cut": "a",
    "</html>text<!-- never closed": "text",
    "<span><div>o</span>ne</div><label><p hidden>x</label>x</p>two": "one\ntwo",
    "<button><div hidden>x</button>a<object><p hidden>x</object>b": "ab",
    "<ul><li>a<ol></li><li>b<li>c</ol><li>d</ul>": "* a\n  1. b\n  2. c\n* d",
    "<a style=display:block>Home</a><span style='display: FLEX'>News</span>end": "Home\nNews\nend",
    "<h2 style=display:inline>Owls</h2> <div style=display:inline>win</div>": "Owls win",
    "<table style=display:inline><td>a<td>b</table><ol style=display:inline><li>c": (
        "a  b\n\n1. c"
    ),
}
TAGS = """p div b span li ul ol table tr td caption pre br h1 dd a select option form button
    blockquote""".split()


@pytest.mark.parametrize(("page", "text"), HTML_TO_TEXT_CASES.items())
def test_layout(page, text):
    assert render(page) == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")])
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    page = "".join(f"{tag} w{index} " for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<b>", "<div>", "<ul>", "<ul><li>", "<table><td>", "<p><b>"]
)
def test_deep_nesting_preserves_all_text(opening):
    assert render(f"{opening}x " * 2_000).count("x") == 2_000


def test_hidden_elements_stay_hidden_at_any_depth():
    page = "<b>" * 500 + "<div hidden><p><i>x</i></p></div><table><td>a<td>b</table>"
    assert render(page) == "a  b"


def test_wide_table_falls_back_to_tab_separated_cells():
    assert render(f"<table><td>{'a' * 300}<td colspan=999999999>b") == "a" * 300 + "\tb"


def test_wide_table_preserves_rows_spans_and_empty_cells():
    page = f"<table><td rowspan=2>{'a' * 300}<td><td>b<tr><td>c<td>d<br>e<tr><td colspan=2>f<td>g"
    assert render(page).split("\n") == [
        "a" * 300 + "\t\tb",
        "\tc\td",
        "\t\te",
        "f\t\tg",
    ]


def test_table_with_many_columns_renders_one_line_per_row():
    rows = [[f"{row}{n}" for n in range(300)] for row in "ab"]
    page = "<table>" + "".join("<tr><td>" + "<td>".join(row) for row in rows)
    assert [line.split("\t") for line in render(page).split("\n")] == rows


def test_out_of_range_character_reference_is_replaced():
    assert render(f"&#{'9' * 5_000};") == "\ufffd"


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>" + "long " * 200_000),
        (None, "<p>a"),
        (None, "<p>a"),
    ]
    pages_df = create_local_df(spark, rows, {"page_id": "bigint", "html": "string"})
    texts_df = extract_text(with_conflicting_columns(pages_df, "text"))
    expected = [
        (1, ""),
        (2, ""),
        (3, " ".join(["long"] * 200_000)),
        (None, "a"),
        (None, "a"),
    ]
    assert collect_sorted_rows(texts_df, "page_id", "text") == expected
    assert "Exchange" not in get_physical_plan(texts_df)
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_exactly_the_visible_words(spark, league):
    texts_by_id = dict(
        collect_sorted_rows(queries.page_texts(spark, league), "page_id", "text")
    )
    for page in table_rows(league, "pages"):
        body = page["html"].partition("<body>")[2].replace("<li>", " * ")
        visible_text = html.unescape(re.sub("<[^>]*>", " ", body))
        assert texts_by_id[page["page_id"]].split() == visible_text.split()
