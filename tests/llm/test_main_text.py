"""Tests for min-cut labelling against brute force, and text extraction from synthetic pages with various layouts."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tracewright.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from tracewright.llm.min_cut import min_cut_labels

FIRST_PARAGRAPH = "The harbour was dredged in spring, and larger ships have called there every week since then."
SECOND_PARAGRAPH = "Residents are divided about the traffic, though most of them welcome the new work it brings."
READER_COMMENT = (
    "I have lived here for forty years and I have never read anything as mistaken as this piece. "
    * 4
)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport")
    )
    + "</ul>"
)
BODY = (
    f"<h1>Harbour news</h1><p>{FIRST_PARAGRAPH}</p><p>Yes</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE = f"Harbour news\n{FIRST_PARAGRAPH}\nYes\n{SECOND_PARAGRAPH}"

PAGES = {
    "landmarks": f"<title>T</title><header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<section id='comments'><article><p>{READER_COMMENT}</article></section></main><aside>{FIRST_PARAGRAPH}</aside><footer>(c)</footer>",
    "class names": f"<body class='has-sidebar'><div class='cookieNotice'>{FIRST_PARAGRAPH}</div><div id=top-menu>{MENU}</div>"
    f"<div class='post'>{BODY}</div><div class='comment-list'><p>{READER_COMMENT}</p></div><div class=footer>(c)</div>",
    "no hints": f"<div>{MENU}</div><div>{BODY}</div><div><div><p>Nice piece, thank you.</p></div></div><p>(c) Site</p>",
    "table layout": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>All rights reserved.</table>",
    "form around all": f"<form><div class='nav'>{MENU}</div><div>{BODY}</div></form>",
    "furniture inside": f"<article><header><h1>Harbour news</h1><p>By A. Writer</p></header><p>{FIRST_PARAGRAPH}</p>"
    f"<div class='ad'>Buy now.</div><p>Yes</p><form><label>Email</label><button>Go</button></form><p>{SECOND_PARAGRAPH}</p>"
    f"<span class='sponsored'>Buy more.</span><p hidden>Secret</p>{MENU}<footer>Filed under news</footer></article>",
    "headline apart": f"<div>{MENU}</div><div><h1>Harbour news</h1><div><p>{FIRST_PARAGRAPH}<p>Yes<p>{SECOND_PARAGRAPH}</div></div>",
    "line breaks": f"<div>{MENU}</div><div><h1>Harbour news</h1>{FIRST_PARAGRAPH}<br>Yes<br/><br/>{SECOND_PARAGRAPH}</div><p>(c) Site</p>",
    "bare divisions": f"<div>{MENU}</div><div>{BODY.replace('p>', 'div>')}</div><div>We use cookies here.</div>",
    "sections": f"<div><h1>Harbour news</h1><section><p>{FIRST_PARAGRAPH}<p>Yes</section>"
    f"<section><p>{SECOND_PARAGRAPH}</section></div>{MENU}",
    "topics as classes": f"<article class='post category-social tag-ads has-comments'>{BODY}</article>"
    f"<div id='comments'><p>{READER_COMMENT}</div>",
    "teasers as articles": f"<div>{BODY}</div><div><article><h3>Ferry times</h3><p>They change in May.</article></div>",
    "replies as articles": f"<article>{BODY}<section><article><p>Sam<p>{READER_COMMENT}</article></section></article>",
    "header of a post": f"<div class='header'><h1>Site</h1></div><div class='post'><div class='post-header'>"
    f"<h1>Harbour news</h1><p>By A. Writer</div><p>{FIRST_PARAGRAPH}<p>Yes<p>{SECOND_PARAGRAPH}</div>",
    "long unmarked thread": f"<div>{BODY}</div><div>{f'<div><p>Sam<p>{SECOND_PARAGRAPH}</div>' * 30}</div>",
    "announced thread": f"<article>{BODY}<div><h2>2 Comments</h2><p>{READER_COMMENT}<p>{READER_COMMENT}</div></article>",
    "form around a long thread": f"<form><div>{BODY}</div><div class='comments'><p>{READER_COMMENT}<p>{READER_COMMENT}</div></form>",
}


@settings(max_examples=300)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=14),
)
def test_min_cut_returns_optimal_labelling_with_fewest_true_nodes(gains, edges):
    def score_labelling(labels: tuple[bool, ...]) -> tuple[int, int]:
        cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_weight, -sum(labels)

    assert tuple(min_cut_labels(gains, edges)) == max(
        product([False, True], repeat=7), key=score_labelling
    )


@pytest.fixture(scope="module")
def fitted_weights(spark):
    return fit_block_classifier(
        make_df(spark, "html string", [(html,) for html in PAGES.values()] * 20)
    )


@pytest.mark.parametrize("style", PAGES)
def test_extracts_article_with_prior_and_fitted_weights(fitted_weights, style):
    assert (
        extract_page_text(PAGES[style])
        == extract_page_text(PAGES[style], fitted_weights)
        == ARTICLE
    )


def test_classifier_learns_that_short_lines_are_content(fitted_weights):
    assert fitted_weights[0] > PRIOR_WEIGHTS[0] and fitted_weights[2] < 0


def test_smoothness_keeps_single_link_between_paragraphs():
    html = f"<article><p>{FIRST_PARAGRAPH}<p><a href='/report'>Report</a><p>{SECOND_PARAGRAPH}</article>"
    assert extract_page_text(html) == f"{FIRST_PARAGRAPH}\nReport\n{SECOND_PARAGRAPH}"


def test_strips_markup_and_decodes_html_entities():
    html = f"""<script>a = "</p>" < 1</SCRIPT><style>p {{}}</style><!-- <p>no</p> --><article>
        <P title="a > b">Fish  &amp;amp;
        <b>ch<i>ips</b> &lt;b&gt; 1 < 2 &#x1F600;&#{"9" * 5000};<svg><text>x</text></svg>"""
    assert extract_page_text(html) == "Fish &amp; chips <b> 1 < 2 \U0001f600�"


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <div </div> <a b=' > <!-- <script> <h1> <main> x &".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip()
        for line in extract_page_text(" ".join(fragments)).split("\n")
    )


def test_extracts_full_text_from_long_deeply_nested_and_empty_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        ("Plain text.", "Plain text."),
    ]
    cases += [(PAGES["no hints"], ARTICLE)] * 2
    cases += [
        (f"<article>{BODY * 5000}", "\n".join([ARTICLE] * 5000)),
        ("<div><b>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "html string", [(html,) for html, _ in cases]), "text"
    )
    extracted_df = extract_main_text(pages_df).select("html", "text", "n_chars")
    assert_rows_equal(extracted_df, [(html, text, len(text)) for html, text in cases])


def test_empty_input_produces_no_texts(spark):
    assert extract_main_text(make_df(spark, "html string", [])).collect() == []
