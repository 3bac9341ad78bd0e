from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from longshot.llm.html_text import extract_text, render_page
from longshot.runtime import create_local_df
from tests.comparing import collect_sorted_rows

LAYOUTS = {
    "blocks": (
        "<h1>Title</h1><div>a<div>b</div>c</div><p>one\n  two<p>three",
        "Title\n\na\nb\nc\n\none two\n\nthree",
    ),
    "inline": (
        "in<b>li</b>ne <i> and </i> spaced<br>next<br><br>after",
        "inline and spaced\nnext\n\nafter",
    ),
    "references": (
        "1 &lt; 2 < 3 &amp;amp; &copy &#x1F600;&nbsp;",
        "1 < 2 < 3 &amp; © 😀 ",
    ),
    "raw text": (
        '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no -->yes<a title=">">!</a>',
        "yes!",
    ),
    "hidden": (
        "a<p hidden>no<p>b<span style='DISPLAY: none'>no</span><template><p>no</template>",
        "a\n\nb",
    ),
    "invisible": (
        "<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b></div>",
        "yes",
    ),
    "folded": (
        "<details><summary>a</summary>no</details><details open>b</details><dialog>no</dialog>",
        "a\nb",
    ),
    "carried formatting": ("<p>a<b hidden>no<p>no</b>b", "a\n\nb"),
    "misnested": ("<b hidden>no<div>no</b>a</div>b", "a\nb"),
    "preformatted": ("a<pre>\n  x  y\n\n z\n</pre>b", "a\n\n  x  y\n\n z\n\nb"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>f",
        "- a\n  9. b\n     c\n  10. d\n- e\n\nf",
    ),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tr><td>日本<td>12<tr><td><td>3</table>",
        "T\nname  n\n日本  12\n      3",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<br>bbb<td>c<tr><td>d<td>e<tr><td colspan=2>wide<td>f</table>",
        "a  b    c\n   bbb\n   d    e\nwide    f",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>",
        "a  b   c\n   dd  e",
    ),
    "stray table text": (
        "<table>before<tr hidden><td>no<tr><td>cell</table></td>after",
        "before\n\ncell\n\nafter",
    ),
    "unfinished": (
        "<head><title>t</title><body>text<a href='never closed>lost",
        "text",
    ),
}
TAGS = "p div b a span ul ol li dd h1 pre br table tbody tr td caption col colgroup button svg".split()


@pytest.mark.parametrize(("page", "text"), LAYOUTS.values(), ids=LAYOUTS)
def test_renders_expected_layout(page, text):
    assert render_page(page)["text"] == text


@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")),
                *[""] * 15,
            ]
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_malformed_html_renders_each_word_once(fragments):
    page = "".join(fragment or f" w{i} " for i, fragment in enumerate(fragments * 8))
    assert sorted(re.findall(r"w\d+", render_page(page)["text"])) == sorted(
        re.findall(r"w\d+", page)
    )


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<div><table><td>", "<", "&#1"],
)
def test_deep_nesting_preserves_text(opening):
    assert render_page(opening * 20_000 + " deep")["text"].endswith("deep")


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(None, "<title>A &amp;\n B</title>x")] * 2,
        (3, "<p>word" * 50_000),
    ]
    pages = create_local_df(spark, rows, "page_id bigint, html string").withColumns(
        {"text": F.lit(0), "given": F.lit(1)}
    )
    assert collect_sorted_rows(
        extract_text(pages), "page_id", "title", "text", "given"
    ) == [
        *[(None, "A & B", "x", 1)] * 2,
        (1, None, "", 1),
        (2, None, "", 1),
        (3, None, "\n\n".join(["word"] * 50_000), 1),
    ]
    assert extract_text(pages.limit(0)).collect() == []
