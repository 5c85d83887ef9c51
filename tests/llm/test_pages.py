"""Tests for rendering web pages as text. Malformed markup in these tests is intentional."""

import html
import random
import re

import pytest

from quillprint.llm import queries
from quillprint.llm.html_layout import Layout, render
from quillprint.llm.html_tree import parse
from quillprint.llm.pages import render_pages
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import sample, with_conflicting_columns

LAYOUT_CASES = {
    "<h1>Top</h1><p>one\n  <b>t</b>wo<p>three<div>x</div><div>y": "Top\n\none two\n\nthree\n\nx\ny",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<pre>\n a\n\n  b</pre>c": " a\n\n  b\n\nc",
    "<i style='white-space: pre'>a  b</i> <div style='display:inline'>c</div>": "a  b c",
    "&lt;a&gt;&nbsp;&#x1F600;&copy 1 < 2": "<a> 😀© 1 < 2",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>": "* a\n  9. b\n  10. c\n      d\n* e",
    "<ol><li value=5>a<li><li>b</ol>": "5. a\n7. b",
    "<dl><dt>term<dd>sense<dt>next</dl><blockquote>q": "term\n  sense\nnext\n\n  q",
    "<table><caption>Stock<tr><th>Fruit<th>Count<tr><td>Fig<td align=right>7</table>": (
        "Stock\nFruit  Count\nFig        7"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one<tr><td>d<td>e<td>f": (
        "a  b  c\n   wide one\nd  e  f"
    ),
    "<table><thead><td>日本<td>x<tbody><td>a<br>b<td><table><td>1<td>2</table></table>": (
        "日本  x\na     1  2\nb"
    ),
    "<table>stray<tr><td>cell</td><b>more</b></table>": "straymore\n\ncell",
    "<script>if (a<b) x='</p>'</script><style>p{}</style><!-- <p>no -->yes<template><p>no": "yes",
    "<p hidden>no<p style='color:red; DISPLAY: none'>no<p aria-hidden=true>yes": "yes",
    "<div style=visibility:hidden>no<b style='visibility:visible'>yes</b>no</div>": "yes",
    "<details><summary>yes</summary>no</details><details open>too</details><dialog>no": "yes\ntoo",
    "<input value=Go><input type=hidden value=no><select><option>a<option>b": "Go a b",
    "<a title='a > b' href=x>link</a><svg><title/></svg> cut <a href='": "link cut",
    "<b>one<p>two</b>three</p></body></html>four": "one\n\ntwothree\n\nfour",
    '<a style="display:none"><div>x</a></div><p>rest of page</p>': "rest of page",
    '<b style="display:none"><p>x</b>shown</p><p>rest of page</p>': "shown\n\nrest of page",
    "<a hidden href=1>x<a href=2>link</a><p>rest of page</p>": "link\n\nrest of page",
    "<button hidden>a<button>b</button><p>rest</p>": "b\n\nrest",
    "<i style=visibility:hidden><ul><li>no</i>yes<li>too": "* yes\n* too",
    "<b hidden><table><td>no</b>no</table>no</b>yes": "yes",
    "<ul><li>" * 40 + "deep": "* " * 40 + "deep",
}
# STYLESHEET_CASES maps each stylesheet to the text of STYLED_HTML that remains visible.
STYLED_HTML = "<body><b class='x y'>1</b> <b class='x md:z' id=k>2</b> <i style='display:inline'>3</i>"
STYLESHEET_CASES = {
    ".x {display: none}": "3",
    ".x.y, #K, .X {DISPLAY: NONE}": "2 3",
    "B {visibility: hidden} .y {visibility: visible}": "1 3",
    "#k {display: inline} b.x {display: none}": "2 3",
    ".y {display: none} .x {display: inline}": "1 2 3",
    "i, .y {display: none}": "2 3",
    "i, .x {display: none !important} #k {display: inline}": "",
    ".y {display: block}": "1\n2 3",
    "@import 'a'; /* #k {display: none} */ a {content: '{'} .y {color: red; display: none": "2 3",
    "body, nav b, b:hover, b::after, i:not(.a, .x, .b), b[lang] {display: none}": "1 2 3",
    "@media (max-width: 9em) {.y {display: none}} #k {display: none}": "1 3",
    ".x {display: none} @media (min-width: 9em) {.md\\:z {display: inline}}": "2 3",
    ".x {display: none} @media print {.x {display: inline}} .open > .y {display: inline}": "1 3",
}


def extract_text(markup):
    return render(parse(markup)[1])


@pytest.mark.parametrize("markup", LAYOUT_CASES)
def test_layout(markup):
    assert extract_text(markup) == LAYOUT_CASES[markup]


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_stylesheet_applies_regardless_of_position(sheet):
    style = f"<STYLE>{sheet}</style>"
    assert (
        extract_text(style + STYLED_HTML)
        == extract_text(STYLED_HTML + style)
        == STYLESHEET_CASES[sheet]
    )


@pytest.mark.parametrize(
    "around",
    [
        "<!-- <style>{}</style> -->",
        "<script>'<style>{}</style>'</script>",
        "<noscript><style>{}</style></noscript>",
        "<template><style>{}</style></template>",
        "<img alt='<style>{}</style>'>",
        "<style media=print>{}</style>",
    ],
)
def test_ignores_inactive_stylesheets(around):
    assert extract_text(around.format("b {display: none}") + STYLED_HTML) == "1 2 3"


def test_large_stylesheet():
    sheet = "".join(
        f".c{n}, .d{n} b {{display:none}} b {{display:inline}}" for n in range(20_000)
    )
    body = "".join(f"<b class=c{n}>x</b>" for n in range(30_000))
    assert extract_text(f"<style>{sheet}{'({' * 30_000}</style>{body}") == "x" * 10_000


def test_tag_soup_keeps_every_visible_word():
    tags = "b br button caption dd div dl h1 h2 li ol option p pre table tbody td th tr ul".split()
    rng = random.Random(0)
    for _ in range(2000):
        soup = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>w{n} " for n in range(30)
        )
        assert sorted(map(int, re.findall(r"w(\d+)", extract_text(soup)))) == list(
            range(30)
        ), soup


def reference_visible_tag_indices(tags):
    """Return the indices of the tags after which no open element is hidden."""
    stack, visible_indices = [], []

    def find_open_element(name, scope_boundaries=()):
        for depth in reversed(range(len(stack))):
            if stack[depth][0] in (name, *scope_boundaries):
                return depth if stack[depth][0] == name else len(stack)
        return len(stack)

    def close_element(name):
        if name in ("a", "b", "i"):
            stack[find_open_element(name) :] = [
                item
                for item in stack[find_open_element(name) + 1 :]
                if item[0] != "span"
            ]
        else:
            scope_boundaries = {"p": ["button"], "span": ["button", "div", "p"]}.get(
                name, []
            )
            del stack[find_open_element(name, scope_boundaries) :]

    for index, (slash, name, attribute) in enumerate(tags):
        implied_end_tag = {"a": "a", "button": "button", "div": "p", "p": "p"}.get(name)
        close_element(name if slash else implied_end_tag)
        stack += [] if slash else [(name, attribute)]
        visible_indices += [] if any(hidden for _, hidden in stack) else [index]
    return visible_indices


def test_tag_soup_with_hidden_elements_matches_reference():
    rng = random.Random(1)
    names = "a b i span button div p".split()
    for _ in range(4000):
        tags = [
            (rng.choice(["", "/"]), rng.choice(names), rng.choice(["", "", " hidden"]))
            for _ in range(25)
        ]
        soup = "".join(f"<{''.join(tag)}>w{index} " for index, tag in enumerate(tags))
        actual = list(map(int, re.findall(r"w(\d+)", extract_text(soup))))
        assert actual == reference_visible_tag_indices(tags), soup


def test_columns_stay_aligned_with_long_cells_and_wide_tables():
    lines = extract_text(f"<table><tr><td>{'x' * 130}<td>one<tr><td>y<td>two").split(
        "\n"
    )
    assert lines == ["x" * 130, "one".rjust(125), "y" + "two".rjust(124)]
    _, wide_table = parse("<table><tr><td>aaa<td>b<td>c<td>d<tr><td>e<td>f<td>ggg<td>h")
    assert render(wide_table, Layout(table_width=8)) == "aaa  b\nc    d\ne    f\nggg  h"


@pytest.mark.parametrize(
    "piece",
    [
        "<b>x ",
        "<div>x",
        "<ul><li>x",
        "<td>x",
        "<table><td>éx<br>",
        "</i>x<p>",
        "x<!>&#9",
    ],
)
def test_long_and_deeply_nested_pages(piece):
    assert extract_text(piece * 30_000).count("x") == 30_000


def test_many_misnested_formatting_elements():
    assert (
        extract_text("<b>" * 30_000 + "<div>" * 30_000 + "</b>x" * 30_000)
        == "x" * 30_000
    )


def test_replaces_out_of_range_character_reference():
    assert extract_text(f"&#{'9' * 10_000};") == "\ufffd"


def test_report_contains_all_body_text(spark, corpus):
    rendered = {
        row[0]: row[2:]
        for row in collect_sorted_rows(queries.page_texts(spark, corpus))
    }
    assert len(rendered) == len(sample(corpus, "pages"))
    for page in sample(corpus, "pages"):
        title, text = rendered[page["page_id"]]
        head, _, body = page["html"].partition("<body>")
        expected_text = html.unescape(
            re.sub(r"<[^>]*>?", " ", body.replace("<li>", " * "))
        )
        assert text.split() == expected_text.split()
        assert (
            title.split()
            == html.unescape(re.search("(?s)<title>(.*)</title>", head)[1]).split()
        )


def test_replaces_invalid_utf8_bytes(spark):
    assert collect_sorted_rows(
        render_pages(table([(b"<p>a\xffb",)], "html binary")), "text"
    ) == [("a\ufffdb",)]


def test_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "<title> a\nb </title>c"), (3, "x"), (3, "x")]
    pages_df = with_conflicting_columns(table(rows, "page_id bigint, html string"))
    assert collect_sorted_rows(
        render_pages(pages_df), "page_id", "title", "text", "document"
    ) == [
        (None, "a b", "c", "own document"),
        (1, None, "", "own document"),
        (2, None, "", "own document"),
        (3, None, "x", "own document"),
        (3, None, "x", "own document"),
    ]
    assert render_pages(pages_df.limit(0)).isEmpty()
