"""Test HTML-to-text rendering against hand-written expected layouts."""

from __future__ import annotations

import random
import re
from itertools import count, zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakelevel.llm import queries
from lakelevel.llm.html_text import extract_text, render
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import to_multiset, collect_rows

LAYOUTS = {
    "inline": (
        "a <b> b</b><i>c </i>\n d&nbsp;&nbsp;&lt;e&gt; 1 < 2 &amp",
        "a bc d  <e> 1 < 2 &",
    ),
    "blocks": (
        "<h1>T</h1><div>a<div>b</div></div><div></div>c<p>d<p>e</p>f",
        "T\n\na\nb\nc\n\nd\n\ne\n\nf",
    ),
    "breaks": ("a<br>b<br><br>c<br><p>d", "a\nb\n\nc\n\nd"),
    "preformatted": ("<pre>\n a  b\n\n  <b>c</b></pre>d", " a  b\n\n  c\n\nd"),
    "lists": (
        "<ul><li>a<br>b<li>c<ol start=9><li>d<li>e</ol><li>f</ul>g",
        "* a\n  b\n* c\n  9. d\n  10. e\n* f\n\ng",
    ),
    "numbers": (
        "<ol reversed><li>a<li hidden>x<li>b<li value=7>c</ol>",
        "3. a\n2. b\n7. c",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e<p>f</blockquote>",
        "a\n  b\nc\n  d\n\n  e\n\n  f",
    ),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tr><td>中文字<td>10<tr><td><td>a<br>b</table>",
        "T\nname    n\n中文字  10\n        a\n        b",
    ),
    "spans": (
        "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell<tr><td>d<td>e<td>f</table>",
        "a  b  c\n   wide cell\nd  e  f",
    ),
    "nested tables": (
        "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "never shown": (
        '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>c --><template><p>t</template>a',
        "a",
    ),
    "hidden": (
        '<p hidden>x<p>a<span style="color:red; DISPLAY: none">x<b>x</b></span><dialog>x</dialog>',
        "a",
    ),
    "visibility": (
        "<div style='visibility:hidden'>x<b style=visibility:visible>a</b></div>",
        "a",
    ),
    "details": (
        "<details>x<summary>a</summary><p>x</details><details open><summary>b</summary>c</details>",
        "a\nb\nc",
    ),
    "hidden body": ("<body hidden>x<p>x", ""),
    "invisible body": (
        "<html style='visibility:hidden'>x<b style='visibility:visible'>a</b>",
        "a",
    ),
    "broken": ('<a title="x>y">a</a></div></span><b>b<p>c</b>d<i href="', "ab\n\ncd"),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_layout(name):
    html, expected = LAYOUTS[name]
    assert render(html)[0] == expected


TAGS = [
    f"<{end}{tag}>"
    for end in ("", "/")
    for tag in "p b li ul ol table tr td pre h1 dd br tbody caption".split()
]


def generate_html_block(rng, word_ids, depth):
    """Recursively generate HTML and its expected text lines, randomly omitting optional end tags."""

    def generate_child(tag):
        html, lines = generate_html_block(rng, word_ids, depth - 1)
        return f"<{tag}>{html}" + rng.choice(["", f"</{tag}>"]), lines

    kind = rng.choice(["text", "div", "ul", "ol", "table"]) if depth else "text"
    if kind == "text":
        first = f"w{next(word_ids)}"
        second = "x" * rng.choice([1, 5, 70])
        return f" {first}<i hidden>no<b>no</b></i>\n<b>{second}</b> ", [
            f"{first} {second}"
        ]
    if kind == "table":
        n_columns = rng.randint(1, 3)
        rows = [
            [generate_child("td") for _ in range(n_columns)]
            for _ in range(rng.randint(1, 3))
        ]
        widths = [
            max(len(line) for _, lines in cells for line in lines)
            for cells in zip(*rows)
        ]
        html = "".join(
            "<tr>" + "".join(markup for markup, _ in cells) for cells in rows
        )
        line_parts = (
            parts
            for cells in rows
            for parts in zip_longest(*(lines for _, lines in cells), fillvalue="")
        )
        return f"<table>{html}</table>", [
            "  ".join(map(str.ljust, parts, widths)).rstrip() for parts in line_parts
        ]
    if kind == "div":
        html, lines = generate_html_block(rng, word_ids, depth - 1)
        return f"<div><div style='display:none'><p>no</div>{html}</div>", lines
    items, lines = [generate_child("li") for _ in range(rng.randint(1, 3))], []
    for number, (_, (first, *rest)) in enumerate(items, start=9):
        marker = f"{number}. " if kind == "ol" else "* "
        lines += [marker + first, *(" " * len(marker) + line for line in rest)]
    return f"<{kind} start=9>{''.join(markup for markup, _ in items)}</{kind}>", lines


def test_random_nested_html_matches_reference_layout():
    rng = random.Random(0)
    for _ in range(300):
        html, expected_lines = generate_html_block(rng, count(), depth=4)
        assert render(html)[0].split("\n") == expected_lines


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TAGS + [None] * 9)))
def test_arbitrary_tag_sequences_preserve_visible_words(parts):
    html = "".join(part or f" w{i} " for i, part in enumerate(parts))
    assert sorted(re.findall(r"w\d+", render(html)[0])) == sorted(
        re.findall(r"w\d+", html)
    )


@pytest.mark.parametrize("opening", ["<div>", "<ul><li>", "<table><tr><td>", "<b>"])
def test_deep_nesting_preserves_text(opening):
    text = render(f"{opening}w " * 3000 + "<p hidden><b>x</b></p>")[0]
    assert text.count("w") == 3000 and "x" not in text


@pytest.mark.parametrize(
    "name", [name for name in LAYOUTS if "body" not in name and name != "broken"]
)
@pytest.mark.parametrize("opening", ["<div>", "<font>"])
def test_layout_and_visibility_are_independent_of_nesting_depth(opening, name):
    html, expected = LAYOUTS[name]
    assert (
        render(opening * 3000 + "<div hidden><div>x</div>x</div>" + html)[0] == expected
    )


def test_wide_tables_are_aligned_unless_padding_is_capped():
    wide_html = f"<table><tr><td>{'x' * 70}<td>a<tr><td>y<td>b</table>"
    assert (
        render(wide_html)[0] == f"{'x' * 70}  a\n{'y':72}b"
        and render(wide_html, 5)[0] == f"{'x' * 70}  a\n{'y':7}b"
    )
    many_columns_text = render("<table>" + "<td>abc" * 200 + "<tr>" + "<td>d" * 200)[0]
    assert many_columns_text.split("\n") == [
        "  ".join(["abc"] * 200),
        "    ".join("d" * 200),
    ]


def test_svg_title_is_not_used_as_page_title():
    assert render(
        "<svg><title>icon</title><path/></svg><title> The\npage </title>a"
    ) == ("a", "The page")


def test_oversized_cell_does_not_pad_every_row():
    text = render(
        f"<table><tr><td colspan=999999999>{'x' * 50_000}" + "<tr><td>a<td>b" * 2000
    )[0]
    assert len(text) < 200_000 and text.count("b") == 2000


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result_df = extract_text(odd_docs, "text").select("doc_id", "text", "title")
    normalised = (
        re.sub("[ \t\n\f\r]+", " ", (text or "").replace("\0", "")).strip(" ")
        for _, text in EDGE_CASE_ROWS
    )
    assert to_multiset(result_df) == to_multiset(
        (row[0], text.replace("\xa0", " "), None)
        for row, text in zip(EDGE_CASE_ROWS, normalised)
    )
    assert extract_text(no_docs, "text").count() == 0


def test_page_texts_query_preserves_visible_words(spark, corpus_dir):
    pages = {
        page_id: html
        for page_id, _, html in collect_rows(
            queries.read_table(spark, corpus_dir, "pages")
        )
    }
    for row in queries.page_texts(spark, corpus_dir).collect():
        body = re.sub(
            r"<!--.*?-->|<[^>]*>|&\w+;",
            " ",
            pages.pop(row.page_id).partition("<body>")[2],
        )
        assert row.title and re.findall(r"\w+", row.text) == re.findall(r"\w+", body)
    assert not pages
