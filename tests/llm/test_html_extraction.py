"""Tests for main text extraction, using synthetic pages with layouts the decision tree was not trained on."""

import html
import re

import numpy as np
import pytest

from tests.llm.support import generate_text
from tests.support import collect_by_key, frame
from visitcast.llm import html_extraction, queries
from visitcast.llm.algorithms.decision_tree import predict_label, fit_decision_tree
from visitcast.llm.algorithms.text_blocks import extract_text_blocks

PAGES_SCHEMA = "page_id long, url string, html string, text int, n_chars string"
FIRST = generate_text(1, 45)
SECOND = generate_text(2, 70)
OTHER = generate_text(3, 30)
LINKS = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in OTHER.split()[:5])
ARTICLE = f"<h1>The title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
MAIN_TEXT = f"The title\n{FIRST}\nShort.\n{SECOND}"


@pytest.fixture(scope="module")
def tree(spark):
    return html_extraction.fit_block_tree(html_extraction.load_labelled_pages(spark))


def extract_page_text(tree, page):
    return "\n".join(
        text
        for text, features in extract_text_blocks(page)
        if predict_label(tree, features)
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{LINKS}</nav><article>{ARTICLE}</article><aside>{OTHER}</aside><footer>Bye",
        f'<div id="cookieBar">{OTHER}</div><div class="post">{ARTICLE}</div><div class="comments"><p>{SECOND}</div>',
        f"<main>{ARTICLE}<form><p>{OTHER}</p><button>Go</button></form><div class='ad-slot'>{OTHER}</div></main>",
        f"<div><ul>{LINKS}</ul></div><div>{ARTICLE}</div><div><ul>{LINKS}</ul></div><div>Copyright some site</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<td>Buy this now</table>",
        f'<body class="has-sidebar"><div class="sidebar-layout">{ARTICLE}<div class="sidebar">{OTHER}</div></div>',
        f"<article>{ARTICLE}</article><section><h3>Readers</h3><div><p>{OTHER}</p></div></section>",
        f'<article><p class="notice">{OTHER}</p>{ARTICLE}<p class="advert">{OTHER}</p></article>',
        f"<article><div><h1>The title</h1></div><ul>{LINKS}</ul><p>{FIRST}<div>Short.</div><ul>{LINKS}</ul><p>{SECOND}",
    ],
)
def test_extracts_article_from_unseen_layouts(tree, page):
    assert extract_page_text(tree, page) == MAIN_TEXT


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;lt; b&#33; &eacute;\n\t c&nbsp;d<p>e<b>f</b> g",
            ["a &lt; b! é c d", "ef g"],
        ),
        (
            '<title>t</title><script>x="</p><p>y"</script><style>p{}</style><!-- <p>c -->one<br>two<br> <br>3',
            ["one two", "3"],
        ),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div>c <svg><text>d</text></svg>e',
            ["c e"],
        ),
        ("</div></p>a < b<![bogus[ c ]]><div>d</span>", ["a < b", "d"]),
        ("a&#" + "9" * 5000 + ";", ["a\ufffd"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "references",
        "code and breaks",
        "hidden",
        "broken",
        "endless reference",
        "deep nesting",
    ],
)
def test_splits_html_into_text_blocks(page, blocks):
    assert [text for text, _ in extract_text_blocks(page)] == blocks


def test_features_describe_block_and_neighbours():
    _, (_, features), _ = extract_text_blocks(
        '<p><a href="/">one</a><p>two <a href="/">three</a><p>four five six'
    )
    assert (features.words, features.previous_words, features.next_words) == (2, 1, 3)
    assert (
        features.link_density,
        features.previous_link_density,
        features.next_link_density,
    ) == (0.5, 1, 0)


def test_decision_tree_generalizes_to_held_out_rows():
    features = np.random.default_rng(0).integers(0, 10, (600, 3)).astype(float)
    labels = (features[:, 0] > 6) | (features[:, 1] < 2) & (features[:, 2] > 3)
    fitted_tree = fit_decision_tree(features[:400], labels[:400], 4, 1)
    assert [predict_label(fitted_tree, row) for row in features[400:]] == labels[
        400:
    ].tolist()


def test_leave_one_page_out_cross_validation_accuracy(spark):
    pages = html_extraction.load_labelled_pages(spark).collect()
    blocks = [
        (page_index, features, text in page.main_text.split("\n"))
        for page_index, page in enumerate(pages)
        for text, features in extract_text_blocks(page.html)
    ]
    page_indices, features, labels = map(np.array, zip(*blocks))
    hyperparams = html_extraction.TREE_DEPTH, html_extraction.MIN_LEAF_BLOCKS
    trees = [
        fit_decision_tree(
            features[page_indices != held_out],
            labels[page_indices != held_out],
            *hyperparams,
        )
        for held_out in set(page_indices)
    ]
    assert (
        np.mean(
            [
                predict_label(trees[page_index], block_features) == label
                for page_index, block_features, label in blocks
            ]
        )
        >= 0.9
    )


def test_fits_tree_on_custom_labelled_pages(spark):
    pages = [{"html": "<nav>keep me</nav><p>not me", "main_text": "keep me"}] * 3 + [
        {},
        {"html": "<p>unlabelled"},
    ]
    custom_tree = html_extraction.fit_block_tree(
        frame(spark, "html string, main_text string", pages)
    )
    assert extract_page_text(custom_tree, "<p>text<nav>menu</nav>") == "menu"


def test_handles_edge_case_long_and_duplicate_rows(spark, tree):
    long_page = "<article>" + f"<p>{FIRST}" * 5000 + "<div>End."
    pages = [None, "", "<nav>only a menu</nav>", "plain", "plain", long_page]
    rows = html_extraction.extract_main_text(
        frame(spark, PAGES_SCHEMA, ({"html": page} for page in pages)), tree
    ).collect()
    assert sorted(row.text for row in rows) == sorted(
        ["", "", "", "plain", "plain", f"{FIRST}\n" * 5000 + "End."]
    )
    assert (
        html_extraction.extract_main_text(
            frame(spark, PAGES_SCHEMA, []), tree
        ).collect()
        == []
    )


def test_query_returns_article_text_for_each_page(spark, corpus_dir, corpus):
    rows_by_id = collect_by_key(queries.page_texts(spark, corpus_dir), "page_id")
    pages = corpus.sql("SELECT page_id, url, html FROM pages").fetchall()
    assert len(rows_by_id) == len(pages)
    for page_id, url, page in pages:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected_text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        assert rows_by_id[page_id] == (page_id, url, expected_text, len(expected_text))
