"""Tests for main text extraction on pages unseen during training. All pages are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.build import create_df, ordered
from tillbook.llm import extraction
from tillbook.llm.page_blocks import parse_leaf_blocks
from tillbook.llm.page_layouts import generate_synthetic_pages

LONG_PARAGRAPH = "The council met on Monday and talked for hours about the new bridge over the river."
ARTICLE_TEMPLATE = f"<h1>Bridge &amp; river</h1><p>{LONG_PARAGRAPH}</p>{{}}<p>It <a href=/x>will</a>\n be built.<p>Yes."
MAIN_TEXT = f"Bridge & river\n{LONG_PARAGRAPH}\nIt will be built.\nYes."
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a></ul>"
COMMENT_TEXT = (
    "I have lived here for thirty years and I never wanted any bridge at all."
)
PAGES = [
    f"""<html><head><title>Bridge</title><style>p {{}}</style><script>x = "</p>no";</script></head>
    <body><header><h1>The Daily Example</h1><nav>{NAV_LINKS_HTML}</nav></header><!-- <p>old</p> -->
    <main><article>{ARTICLE_TEMPLATE.format("<div class='ad-slot'>Buy the best boats in town today.</div>")}
    <section id=comments><h2>Comments</h2><article><p>{COMMENT_TEXT}</p></article></section></article>
    <aside><p>{COMMENT_TEXT}</p></aside></main><footer>&copy; Example</footer></body></html>""",
    f"""<body class="has-sidebar"><div id="cookieBanner">We use cookies. <button>OK</button></div>
    <div class="top-menu">{NAV_LINKS_HTML}</div><div class="post-body">{ARTICLE_TEMPLATE.format("")}</div>
    <div class="comment-list"><div class="comment"><div class="content">{COMMENT_TEXT}</div></div></div>
    <form><label>Write to us about anything you like.</label><input name=q></form>
    <div class="site-footer"><p>{COMMENT_TEXT}</p></div>""",
    f"<div class=a1>{NAV_LINKS_HTML}</div><div class=b2>{ARTICLE_TEMPLATE.format('')}</div><div>&copy; Example</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_TEMPLATE.format('<p hidden>Not shown.</p>')}</table>",
    f"""<table><tr><td colspan=2>Example<tr><td><a href=/>Home</a><br><a href=/a>About</a>
    <td>{ARTICLE_TEMPLATE.format("")}<tr><td>&copy; Example</table>""",
    f"""<header><h1>Example</h1></header><div class="post tag-social has-comments border-top">
    {ARTICLE_TEMPLATE.format("")}</div><ol class="commentlist"><li><p>{COMMENT_TEXT}</ol>""",
    f"""<article><header>{ARTICLE_TEMPLATE.format("").replace("</h1>", "</h1></header>")}</article>
    <section><article><p>{COMMENT_TEXT}</p></article><article><p>No.</p></article></section>""",
    f"""<nav>{NAV_LINKS_HTML}</nav><div class=story>{ARTICLE_TEMPLATE.format("")}</div>
    <div class=x9><article><h3><a href=/>More news</a></h3><p>{COMMENT_TEXT}</p></article></div>""",
    f"""<div class=post>{ARTICLE_TEMPLATE.format("")}</div>
    <div class=k2><h4>Readers say</h4><blockquote>{COMMENT_TEXT}</blockquote></div>""",
    f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_TEMPLATE.format('')}<div class=comments><p>{COMMENT_TEXT}</p></div>",
    f"""<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_TEMPLATE.format("").replace("h1>", "h2>")}
    <td class=ads>{COMMENT_TEXT}</table>""",
    f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_TEMPLATE.format("").replace("</h1>", "</h1></div><div>")}</div>
    </div><div><div>{COMMENT_TEXT}</div>{NAV_LINKS_HTML}</div>""",
]


@pytest.fixture(scope="module")
def extractor(spark):
    return extraction.train(generate_synthetic_pages(spark))


@pytest.mark.parametrize("number", range(len(PAGES)))
def test_extracts_article_from_unseen_layouts(extractor, number):
    assert extractor.main_text(PAGES[number]) == MAIN_TEXT


def test_block_error_rate_is_low_on_held_out_pages(spark, extractor):
    error_count = block_count = 0
    for html, main_text in generate_synthetic_pages(spark, 200, seed=1).collect():
        error_count += len(
            set(extractor.main_text(html).split("\n")) ^ set(main_text.split("\n"))
        )
        block_count += len(parse_leaf_blocks(html))
    assert error_count / block_count < 0.02


def test_preserves_text_in_malformed_html():
    html = (
        "<p><b>one<br><p>t<i>w</b>o &lt;&#233;&nbsp; </div><![odd]>x</p>"
        + "<div>" * 5000
        + "3"
    )
    assert [block.text for block in parse_leaf_blocks(html)] == [
        "one",
        "two <é",
        "x",
        "3",
    ]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(20):
        scores, transitions = rng.normal(size=6), rng.normal(size=(2, 2))
        paths = np.array(list(product((0, 1), repeat=6)))
        path_weights = np.exp(
            [
                scores @ path + sum(transitions[pair] for pair in pairwise(path))
                for path in paths
            ]
        )
        best_path = extraction.CrfExtractor({}, transitions.tolist()).best_labels(
            scores.tolist()
        )
        assert best_path == paths[path_weights.argmax()].tolist()
        padded_scores = np.append(scores, [5, 5])[None]
        mask = np.arange(8)[None] < 6
        marginals, expected_transitions = extraction.forward_backward(
            padded_scores, mask, transitions
        )
        assert marginals[mask] == pytest.approx(
            path_weights @ paths / path_weights.sum()
        )
        self_transition_counts = (paths[:, 1:] & paths[:, :-1]).sum(axis=1)
        assert expected_transitions[1, 1] == pytest.approx(
            path_weights @ self_transition_counts / path_weights.sum()
        )


def test_extracts_text_for_each_edge_case_row(spark, extractor):
    long_html = f"<article>{f'<p>{LONG_PARAGRAPH}</p>' * 20_000}</article>"
    rows = [
        (None, None, 1),
        (1, "", 1),
        (2, f"<nav>{NAV_LINKS_HTML}</nav>", 1),
        (3, long_html, 1),
        (1, "", 1),
    ]
    pages_df = create_df(spark, "page_id long, html string, text int", rows)
    actual = ordered(extraction.extract_main_text(pages_df, extractor))
    expected_text = "\n".join([LONG_PARAGRAPH] * 20_000)
    assert actual == [
        (None, "", 0),
        (1, "", 0),
        (1, "", 0),
        (2, "", 0),
        (3, expected_text, len(expected_text)),
    ]


def test_labels_only_pages_with_main_article_markup(spark):
    pages_df = create_df(spark, "html string", [(html,) for html in (*PAGES, None)])
    expected = sorted((PAGES[index], MAIN_TEXT) for index in (0, 6))
    assert ordered(extraction.label_pages_from_markup(pages_df)) == expected


def test_empty_input_yields_untrained_model_and_no_rows(spark):
    pages_df = create_df(spark, "html string", [])
    extractor = extraction.train(extraction.label_pages_from_markup(pages_df))
    assert extractor.main_text(PAGES[0]) == ""
    assert extraction.extract_main_text(pages_df, extractor).count() == 0
