"""Tests for main text extraction. All HTML pages defined here are synthetic."""

import html
import re
from dataclasses import replace
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from doseledger.llm.main_text import extract_main_text, fit_block_classifier
from doseledger.llm.min_cut import min_cut_source_side
from doseledger.llm.page_layouts import compose_page, generate_pages
from doseledger.llm.queries import page_texts
from tests.llm.corpus import read_sample_rows
from tests.llm.site_pages import BODIES, PAGE_TEMPLATES, build_site_page

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower meadows lay under a foot of brown water."
SECOND_PARAGRAPH = "Farmers had moved their animals in good time, so that nothing was lost but a few bales of hay."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
BOILERPLATE_TEXT = "This long sentence reads like any other piece of prose, but it is no part of the story at all."
NAV_LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"

PAGES = [
    f"<header><h1>Site</h1>{BOILERPLATE_TEXT}</header><nav>{NAV_LINKS}</nav><article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_TEXT}</footer>",
    f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}<form>{BOILERPLATE_TEXT}<input></form></article>",
    f"<main><article>{ARTICLE_HTML}</article><section id=userComments><article><p>{BOILERPLATE_TEXT}</article></section></main>",
    f"<body class=sidebar><div class='post has-sidebar'>{ARTICLE_HTML}</div><div>{BOILERPLATE_TEXT}</div><aside>{BOILERPLATE_TEXT}</aside>",
    f"<div>{NAV_LINKS}</div><div>{ARTICLE_HTML}</div><div><div>© 2020 Some Site</div><div>We use cookies.</div></div>",
    f"<table><tr><td>{NAV_LINKS}<td>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}<tr><td><a href=/x>Contact</a></table>",
    f"<title>{BOILERPLATE_TEXT}</title><script>'</p>{BOILERPLATE_TEXT}'</script><!-- {BOILERPLATE_TEXT} -->{ARTICLE_HTML}<p hidden>{BOILERPLATE_TEXT}<style>p{{}}</style>",
    f"<form><nav>{NAV_LINKS}</nav><article>{ARTICLE_HTML}{NAV_LINKS}<p style='display: none'>{BOILERPLATE_TEXT}</p></article></form>",
    f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article><div class=sidebar>{BOILERPLATE_TEXT}</div></div>",
    f"<div class='site right-sidebar'>{NAV_LINKS}<div class=entry-content>{ARTICLE_HTML}</div><aside>{BOILERPLATE_TEXT}</aside></div>",
    f"<form>{NAV_LINKS}<div id=content>{ARTICLE_HTML}</div><div id=footer>{BOILERPLATE_TEXT}</div></form>",
    f"<div class=menu>{NAV_LINKS}<article>{ARTICLE_HTML}</article><div id=comments><article>{BOILERPLATE_TEXT}</article></div>",
    f"<article>{ARTICLE_HTML}</article><div class=sidebar><article><p>{BOILERPLATE_TEXT}</article></div>",
    f"<article class='post comments-open'>{ARTICLE_HTML}</article><div id=comments>{BOILERPLATE_TEXT}</div>",
    f"<main>{ARTICLE_HTML}</main><div><article><h3><a href=/x>Another story</a></h3></article></div>",
    f"<div role=dialog><p>{BOILERPLATE_TEXT}</div><main>{ARTICLE_HTML}<div id=disqus_thread><p>{BOILERPLATE_TEXT}</div></main>",
    f"<div>{ARTICLE_HTML}</div><div><h3>2 Comments</h3><div><p>{BOILERPLATE_TEXT}</div><div><p>{BOILERPLATE_TEXT}</div></div>",
    f"<main>{ARTICLE_HTML}</main><article><h3><a href=/x>Another story</a></h3><p>{BOILERPLATE_TEXT}</p></article>",
    f"<main>{ARTICLE_HTML}</main><div><article><h2>Another story</h2><p>{BOILERPLATE_TEXT}</p></article></div>",
    f"<div class=entry-content>{ARTICLE_HTML}</div><section class=discussion><article><p>{BOILERPLATE_TEXT}</article></section>",
    f"<article><p>{FIRST_PARAGRAPH}</p><section id=related-work><p>{SECOND_PARAGRAPH}</p></section></article>",
    f"<article><section id=social-impact><p>{FIRST_PARAGRAPH}</p></section><p>{SECOND_PARAGRAPH}</p></article>",
    f"<div class='page social-layout'><nav>{NAV_LINKS}</nav><article>{ARTICLE_HTML}</article></div>",
    f"<article>{ARTICLE_HTML}<div><a href=/a>Print</a> | <a href=/b>Send by mail</a> | <a href=/c>Save</a></div></article>",
    f"<article>{ARTICLE_HTML}<p><a href=/a>Print</a> <a href=/b>Send by mail</a> <a href=/c>Save</a></p></article>",
    f"<article>{ARTICLE_HTML}<p>© 2021 The Valley Post. All rights reserved.</p></article>",
    f"<article>{ARTICLE_HTML}<div id=kommentare><p>{BOILERPLATE_TEXT}</p></div></article>",
    f"<article>{ARTICLE_HTML}<div id=kommentare><h3>Kommentare</h3><div><b>Uli</b><p>{BOILERPLATE_TEXT}</p></div></div></article>",
    f"<article>{ARTICLE_HTML}<section><article><footer>Sam</footer><p>{BOILERPLATE_TEXT}</article></section></article>",
    f"<div id=primary><article>{ARTICLE_HTML}</article></div><div class=widget-area><h3>About</h3><p>{BOILERPLATE_TEXT}</div>",
    f"<div class=post>{ARTICLE_HTML}</div><ol class=commentlist><li><p>{BOILERPLATE_TEXT * 9}<li><p>{BOILERPLATE_TEXT * 7}</ol>",
]

# Maps markup inserted between the two article paragraphs to the lines it should add to the output.
INSERTS = {
    "<ul><li>The <span class=share-price>price of 12</span> fell.</ul>": "The price of 12 fell.",
    f"<section id=related-work><h2>Related work</h2><p>{BOILERPLATE_TEXT}</section>": f"Related work\n{BOILERPLATE_TEXT}",
    "<h2>Comments</h2>": "Comments",
    "<p>All rights reserved.</p>": "All rights reserved.",
    "<table><tr><th>Year<th>Level<tr><td>Last<td>4.2 m</table>": "Year\nLevel\nLast\n4.2 m",
    "<blockquote><p>Never seen the like.</p></blockquote>": "Never seen the like.",
}


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_block_classifier(generate_pages(spark))


@pytest.fixture(scope="module")
def main_text(fitted):
    return fitted.main_text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=16
    ),
)
def test_min_cut_finds_lowest_cost_labelling(terminal_weights, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminal_weights, labels)
            if label != (weight > 0)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(min_cut_source_side(terminal_weights, edges)) == min(
        product([False, True], repeat=7), key=compute_cost
    )


@pytest.mark.parametrize("page", PAGES, ids=range(len(PAGES)))
def test_removes_boilerplate(page, main_text):
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize("insert", INSERTS, ids=range(len(INSERTS)))
def test_keeps_all_article_content(insert, main_text):
    assert (
        main_text(
            f"<article><p>{FIRST_PARAGRAPH}{insert}<p>{SECOND_PARAGRAPH}</article>"
        )
        == f"{FIRST_PARAGRAPH}\n{INSERTS[insert]}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("frame", PAGE_TEMPLATES)
@pytest.mark.parametrize("body", BODIES)
def test_extracts_article_for_every_template_and_body(frame, body, main_text):
    page, expected = build_site_page(PAGE_TEMPLATES[frame], BODIES[body])
    assert main_text(page) == expected


def test_keeps_lead_paragraph_in_article_header(main_text):
    page = f"<header>{BOILERPLATE_TEXT}</header><article><header><h1>Flood</h1><p>{FIRST_PARAGRAPH}</header><p>{SECOND_PARAGRAPH}</article>"
    assert main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_single_word_article(main_text):
    assert (
        main_text(
            f"<nav>{NAV_LINKS}</nav><article><p>Closed</p></article><footer>{BOILERPLATE_TEXT}</footer>"
        )
        == "Closed"
    )


def test_does_not_fall_back_to_comments_when_article_is_missing(main_text):
    assert (
        main_text(
            f"<div class=right-sidebar><div id=comments><article><p>{BOILERPLATE_TEXT}</article></div></div>"
        )
        == ""
    )


def test_ambiguous_block_takes_label_of_neighbours(fitted):
    link = "<p><a href=/gauges>Readings at the bridge</a></p>"
    inner_link_page = f"<article>{ARTICLE_HTML}{link}<p>{BOILERPLATE_TEXT}"
    trailing_link_page = f"<article>{ARTICLE_HTML}<p>{BOILERPLATE_TEXT}{link}"
    assert (
        fitted.main_text(inner_link_page)
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nReadings at the bridge\n{BOILERPLATE_TEXT}"
    )
    without_edges = replace(fitted, adjacent_cost=0, sibling_cost=0)
    assert (
        fitted.main_text(trailing_link_page)
        == without_edges.main_text(inner_link_page)
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\n{BOILERPLATE_TEXT}"
    )


def test_held_out_accuracy_requires_classifier_and_edge_costs(fitted):
    held_out = [compose_page(seed) for seed in range(10_000, 11_000)]

    def compute_accuracy(classifier):
        return sum(classifier.main_text(page) == text for page, text in held_out) / len(
            held_out
        )

    full_model_accuracy = compute_accuracy(fitted)
    assert full_model_accuracy > 0.85
    assert (
        compute_accuracy(replace(fitted, adjacent_cost=0, sibling_cost=0))
        < full_model_accuracy - 0.02
    )
    assert compute_accuracy(replace(fitted, around={})) < 0.1


def test_handles_html_entities_whitespace_and_inline_markup(main_text):
    page = "<article><header><h1>Tom &amp; Jo</h1>By us</header><p> a\n\t<b>b</b>c&nbsp;&#x64; &lt;e&gt; <p><i>Ok<br>"
    assert main_text(page) == "Tom & Jo\na bc d <e>\nOk"
    assert (
        main_text(f"<article><p>&#{'0' * 5000}65;&#{'9' * 5000};&#{'0' * 20};") == "A��"
    )


MARKUP_FRAGMENTS = "<p> </p> <b> </b> <article> </div> <li> <svg> <![ <!-- <script> &# & < > <a/href <td> </tr> <br/> x".split()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_malformed_html_yields_normalised_lines(main_text, page):
    text = main_text(f"<article>{page}")
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark, fitted):
    long_page = f"<article>{'<p>Again.' * 30_000}"
    nested_page = f"{'<div>' * 20_000}{ARTICLE_HTML}"
    input_pages = [
        None,
        "",
        NAV_LINKS,
        PAGES[0],
        PAGES[0],
        long_page,
        nested_page,
        f"<article>&#{'9' * 5000};",
    ]
    pages_df = spark.createDataFrame(
        [(page,) for page in input_pages], "html string"
    ).withColumn("text", lit(0))
    article_text = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    expected = [
        "",
        "",
        "",
        article_text,
        article_text,
        "\n".join(["Again."] * 30_000),
        article_text,
        "�",
    ]
    assert [
        row.text for row in extract_main_text(pages_df, fitted).collect()
    ] == expected
    assert fit_block_classifier(generate_pages(spark, 0)).main_text(ARTICLE_HTML) == ""
    assert extract_main_text(pages_df.limit(0), fitted).collect() == []


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_sample_rows(sample_dir, "pages")
    }
    rows = page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
