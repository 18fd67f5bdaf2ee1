"""Tests for main text extraction. All pages here, including the malformed ones, are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import create_df, read_table, collect_sorted
from threadloom.llm import queries
from threadloom.llm.crf import Chain, ChainModel
from threadloom.llm.main_text import extract_main_text, main_text, train_block_model
from threadloom.llm.page_blocks import Page
from threadloom.llm.page_layouts import generate_layout_examples

FIRST = f"{random_text(1, 40)}."
SECOND = f"{random_text(2, 55)}."


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_block_model(queries.read_table(spark, data_dir, "pages"))


def blocks(page):
    return [block.text for block in Page.parse(page).blocks]


def test_extracts_article_text_from_stored_pages(spark, data_dir):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = read_table(data_dir, "pages").sort_by("page_id").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert collect_sorted(queries.page_texts(spark, data_dir)) == expected


def test_block_accuracy_on_held_out_layouts(model):
    correct = total = 0
    for page, text in generate_layout_examples(300, seed=99):
        expected, actual = set(text.split("\n")), set(
            main_text(page, model).split("\n")
        )
        correct += sum(
            (block in expected) == (block in actual) for block in blocks(page)
        )
        total += len(blocks(page))
    assert correct / total > 0.96


def test_removes_all_boilerplate_types(model):
    page = f"""<html><head><title>Ferry</title><style>p {{}}</style></head><body class="has-sidebar">
    <div id="cookie-banner"><p>{random_text(3, 30)}.</p><button>Accept</button></div>
    <header><h1>The Daily Dock</h1><nav><a href="/">Home</a></nav></header>
    <main><article class="post"><h1>Ferry &amp; crane</h1><p>{FIRST}<div class="ad-slot">{random_text(4, 25)}.</div>
    <h2>Later</h2><p>  A <a href="x">linked</a>\n wo<b>rd</b>.<script>var end = "</p>";</script></p>
    <ul><li>One<li>Two</ul><aside><p>{random_text(5, 50)}.</p></aside><p>{SECOND}</p>
    <section id="comments"><h3>Comments</h3><article><p>{random_text(6, 70)}.</p></article></section></article>
    <form><p>Join our list today.</p><input name="mail"></form></main>
    <div class="sidebar"><p>{random_text(7, 60)}.</p></div><footer>{random_text(8, 20)}.</footer></body></html>"""
    assert main_text(page, model).split("\n") == [
        "Ferry & crane",
        FIRST,
        "Later",
        "A linked word.",
        "One",
        "Two",
        SECOND,
    ]


def test_handles_pages_without_landmark_elements(model):
    page = f"""<div><a>Home</a> | <a>News</a></div>
    <div><h1>Ferry news</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p></div>
    <div><ul><li><a>Older story</a><li><a>Newer story</a></ul></div><div>&copy; 2020 The Daily Dock</div>"""
    assert main_text(page, model).split("\n") == ["Ferry news", FIRST, "Yes.", SECOND]
    assert main_text(f"<p>{FIRST}</p>", model) == main_text(FIRST, model) == FIRST
    assert (
        main_text("<p>Hello</p>", model)
        == main_text("<header>Site</header><p>Hello</p>", model)
        == "Hello"
    )


@pytest.mark.parametrize(
    "frame_of_page",
    [
        "<form><article>",
        '<div class="layout with-sidebar"><article class="tag-social">',
        '<div id="sidebar-grid"><main>',
    ],
)
def test_page_wrappers_are_not_treated_as_boilerplate(model, frame_of_page):
    assert main_text(f"{frame_of_page}<p>{FIRST}<aside>{SECOND}", model) == FIRST


def test_training_on_labelled_pages_changes_predictions(spark, model):
    def build_page(seed):
        return f"<article><p>{random_text(seed, 30)}.</p><address>{random_text(-seed, 30)}.</address></article>"

    labelled_df = create_df(
        spark,
        [(build_page(n), f"{random_text(n, 30)}.") for n in range(1, 60)]
        + [(None, None)],
        "html string, text string",
    )
    assert "\n" in main_text(build_page(99), model)
    assert (
        main_text(build_page(99), train_block_model(labelled=labelled_df))
        == f"{random_text(99, 30)}."
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        ("a<div>b<p>c<p>d</div>e<br>f</span></p>", ["a", "b", "c", "d", "e f"]),
        (
            "<p>1 < 2 &lt;b&gt; &#x1F600;&nbsp;&amp;amp; &bogus; R&D",
            ["1 < 2 <b> 😀 &amp; &bogus; R&D"],
        ),
        (
            "<p>a<!-- <p>no --><![odd]>b<noscript><p>no</p></noscript>c<span hidden>no</span></p>",
            ["abc"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><p>cut <a href='",
            ["a", "b", "c", "cut"],
        ),
        ("<p>a&#" + "9" * 5_000 + ";b<script>never closed <p>x", ["a�b"]),
    ],
)
def test_parses_malformed_html(page, expected):
    assert blocks(page) == expected


def test_handles_edge_case_rows(spark, model):
    long_page = (
        "<article>" + "<div><b>" * 20_000 + f"<p>{FIRST}" * 5_000 + "</i>" * 20_000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav><a>Home</a></nav>"),
        (4, long_page),
        *[(None, "<article>Hi</article>")] * 2,
    ]
    pages = with_clashing_columns(
        create_df(spark, rows, "page_id bigint, html string, text string")
    )
    assert collect_sorted(
        extract_main_text(pages, model).select("page_id", "text")
    ) == [
        *[(None, "Hi")] * 2,
        *((page_id, "") for page_id in (1, 2, 3)),
        (4, "\n".join([FIRST] * 5_000)),
    ]
    assert (
        extract_main_text(pages.limit(0), train_block_model(pages.limit(0))).count()
        == 0
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    for length in range(8):
        weights, transitions = rng.normal(size=length), rng.normal(size=(2, 2, 2))
        joined = rng.integers(0, 2, length).tolist()

        def score(labels):
            return weights @ labels + sum(
                transitions[index] for index in zip(joined[1:], labels, labels[1:])
            )

        model = ChainModel(
            {str(i): weight for i, weight in enumerate(weights.tolist())},
            transitions.tolist(),
        )
        decoded = model.decode(
            Chain([[str(i), "unknown"] for i in range(length)], joined)
        )
        assert tuple(decoded) == max(product((0, 1), repeat=length), key=score)


def test_transitions_propagate_labels_to_positions_without_features():
    def build_chain(feature):
        return Chain([[feature], [], [], []], [False, True, True, True])

    model = ChainModel.fit(
        [(build_chain("yes"), [True] * 4), (build_chain("no"), [False] * 4)] * 10
    )
    assert (model.decode(build_chain("yes")), model.decode(build_chain("no"))) == (
        [True] * 4,
        [False] * 4,
    )
