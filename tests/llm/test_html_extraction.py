"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendgauge.llm.html_extraction import (
    BlockClassifier,
    TrainingSettings,
    label_content_blocks,
    extract_main_text,
    train_block_classifier,
)
from lendgauge.llm.min_cut import solve_min_cut
from lendgauge.llm.page_features import BLOCK_FEATURES, ELEMENT_FEATURES, Page
from lendgauge.llm.queries import page_texts
from lendgauge.llm.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    connect,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.layouts import CONTAINERS, generate_pages

UNTRAINED_CLASSIFIER = BlockClassifier(
    (0.0,) * len(ELEMENT_FEATURES), (0.0,) * len(BLOCK_FEATURES)
)
ONE, TWO, JUNK = (generate_text(length, seed=length) + "." for length in (60, 45, 25))
MAIN_TEXT = f"Title {ONE} Yes. {TWO}"
PARAGRAPHS = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{JUNK}</p></header><nav><ul>{LINKS}</ul></nav><main><article>{PARAGRAPHS}
        </article><section><h2>Readers</h2><p>{JUNK * 9}</p></section></main><aside><article><p>{JUNK}</p></article>
        </aside><footer><p>{JUNK}</p></footer>""",
    "furniture inside the article": f"""<article><header><h1>Title</h1><p>By someone</p></header><p>{ONE}</p>
        <div class="adSlot">{JUNK}</div><p>Yes.</p><form><label>{JUNK}</label><input></form><p hidden>{JUNK}</p>
        <p>{TWO}<button>Share</button></p><div id="comments"><article><p>{JUNK * 9}</p></article></div></article>""",
    "class names": f"""<div class="cookie-notice"><p>{JUNK}</p></div><div class="page with-sidebar"><div class="post">
        {PARAGRAPHS}</div><div class="sidebar"><p>{JUNK}</p></div></div><div class="comment"><p>{JUNK}</p></div>""",
    "bare divs": f"""<div><ul>{LINKS}</ul></div><div><div>{JUNK}</div></div><div><h1>Title</h1><div>{ONE}</div>
        <div>Yes.</div><div>{TWO}</div></div><div><p>{JUNK}</p><ul>{LINKS}</ul></div><div>© Site</div>""",
    "table in a form": f"""<form><table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{ONE}<br>Yes.<br><br>{TWO}
        <tr><td>© Site</table></form>""",
    "misleading wrapper": f"""<div class="sidebar-layout"><div class="entry">{PARAGRAPHS.replace("h1", "h2")}</div>
        <div class="sidebar">{JUNK}</div></div>""",
    "split story": f"""<div>{LINKS}</div><div><div><h1>Title</h1><p>{ONE}</p></div><div><a href=x>{JUNK}</a></div>
        <div><p>Yes.</p><p>{TWO}</p></div></div>""",
    "flat": f"{LINKS}</li>{PARAGRAPHS}<div><a href=x>Terms</a> | <a href=y>Privacy</a></div><div>© Site</div>",
    "unmarked comments": f"""<div><div>{PARAGRAPHS}</div><div><h3>Have your say</h3>
        {f"<div><div><a href=u>someone</a> wrote</div><p>{JUNK}</p><a href=r>Answer</a></div>" * 6}</div></div>""",
    "run-together names": f'<main><div id="cookiebar">{JUNK}</div>{PARAGRAPHS}<p class="usercomments">{JUNK}</main>',
    "longer text beside it": f"<div class='a'><p>{JUNK * 8}</p></div><div class='b'>{PARAGRAPHS}</div>",
    "teasers": f"<div>{PARAGRAPHS}</div><div>{'<article><a href=x>Read more</a> soon</article>' * 3}</div>",
    "one teaser": f"<div class='post'>{PARAGRAPHS}</div><article><h2><a href=x>Next</a></h2><p>{JUNK}</p></article>",
    "a tag in the class": f"""<div id="content"><article class="post tag-social">{PARAGRAPHS.replace("h1", "h2")}
        </article></div>""",
    "a comment as an article": f"<main>{PARAGRAPHS}</main><article><p>{JUNK}</p></article>",
    "section ids": f"""<article><h1>Title</h1><p>{ONE}</p><section id="side-effects"><p>Yes.</p></section>
        <section id="related-work"><p>{TWO}</p></section></article>""",
    "a heading id": f'<article><h1>Title</h1><p>{ONE}</p><h2 id="binary-search">Yes.</h2><p>{TWO}</p></article>',
    "inline adverts": f"""<article><h1>Title</h1><p>{ONE}</p><span class="advert">{JUNK}</span><p>Yes.</p>
        <ins class="ad">{JUNK}</ins><p>{TWO}</p></article>""",
    "unclosed tags": f"<nav>{LINKS}</nav><article><h1>Title</h1><p><b>{ONE}<p>Yes.</i></span><p>{TWO}",
}


@pytest.fixture(scope="module", params=["prior", "trained"])
def classifier(request, spark, data_dir):
    pages_df = read_table(spark, data_dir, "pages")
    return (
        BlockClassifier()
        if request.param == "prior"
        else train_block_classifier(pages_df)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_lowest_cost_labelling(scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(scores, labels, strict=True)
            if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert compute_cost(solve_min_cut(scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(classifier, layout):
    page = f"<html><head><title>{JUNK}</title><style>p {{}}</style><body class='menu-open'>{LAYOUTS[layout]}"
    assert classifier.main_text(page) == MAIN_TEXT


def test_link_block_is_kept_only_with_pairwise_weights():
    page = f"<div><ul>{LINKS}</ul></div><div><p>{ONE}</p><div><a href=x>Source</a></div><p>{TWO}</p></div>"
    assert BlockClassifier().main_text(page) == f"{ONE} Source {TWO}"
    assert BlockClassifier(adjacency=0, kinship=0).main_text(page) == f"{ONE} {TWO}"


def test_keeps_both_articles_when_scores_tie(classifier):
    assert (
        classifier.main_text(
            f"<nav>{LINKS}</nav>" + f"<article>{PARAGRAPHS}</article>" * 2
        )
        == f"{MAIN_TEXT} {MAIN_TEXT}"
    )


def train_classifier(spark, labelled_pages: list[tuple[str, str]]) -> BlockClassifier:
    rows = [(page_id, None, *page) for page_id, page in enumerate(labelled_pages)]
    pages_df = make_df(spark, rows, f"{SCHEMAS['pages']}, story string")
    return train_block_classifier(
        pages_df, "story", UNTRAINED_CLASSIFIER, TrainingSettings(prior_weight=1e-5)
    )


def test_default_weights_match_training_on_synthetic_pages(spark):
    trained = train_classifier(spark, generate_pages(1000))
    assert trained.container_weights == pytest.approx(
        BlockClassifier().container_weights, abs=0.1
    )
    assert trained.block_weights == pytest.approx(
        BlockClassifier().block_weights, abs=0.1
    )


def test_ablating_classifier_or_pairwise_weights_increases_error_on_held_out_layouts(
    spark,
):
    trained = train_classifier(spark, generate_pages(400, CONTAINERS[1::2]))
    held_out = [
        (Page(markup), main_text)
        for markup, main_text in generate_pages(400, CONTAINERS[::2], first_seed=5000)
    ]

    def compute_error_rate(classifier: BlockClassifier) -> float:
        errors = (
            np.array(classifier.labels(page))
            != label_content_blocks(page.blocks, main_text)
            for page, main_text in held_out
        )
        return np.concatenate(list(errors)).mean()

    baseline_error = compute_error_rate(trained)
    assert baseline_error < 0.07
    assert (
        compute_error_rate(replace(trained, adjacency=0, kinship=0))
        > 1.1 * baseline_error
    )
    assert (
        compute_error_rate(
            replace(trained, container_weights=UNTRAINED_CLASSIFIER.container_weights)
        )
        > 3 * baseline_error
    )
    assert (
        compute_error_rate(
            replace(trained, block_weights=UNTRAINED_CLASSIFIER.block_weights)
        )
        > 3 * baseline_error
    )


def test_decodes_entities_once_and_collapses_whitespace(classifier):
    page = """<article><p> a&amp;lt;b &#x1F600;&#233; un<i>bro</i>ken\n\t 1 < 2<!-- <p>no</p> --><![odd]></p>
        <script>var p = "</p><p>no";</script><ul><li>x<li>y</ul><p>&nbsp;</p><pre>x&nbsp;y</pre></article>"""
    assert classifier.main_text(page) == "a&lt;b 😀é unbroken 1 < 2 x y x\u00a0y"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <a> </a> <svg> <p/> <body> </html> <! <![ < &# & x </>".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "  " not in BlockClassifier().main_text("".join(fragments))


def test_handles_edge_case_rows_and_empty_tables(spark):
    text_by_html = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        ONE: ONE,
        f"<article>{LONG_TEXT}": LONG_TEXT,
    }
    text_by_html |= {"<article>" + "<div>Deep." * 20_000: " ".join(["Deep."] * 20_000)}
    pages_df = with_conflicting_columns(
        make_df(
            spark, [(None, None, page) for page in text_by_html] * 2, SCHEMAS["pages"]
        )
    )
    actual = extract_main_text(pages_df, train_block_classifier(pages_df)).collect()
    assert_same_rows(
        actual, [(None, None, text, len(text)) for text in text_by_html.values()] * 2
    )

    empty_df = make_df(spark, [], SCHEMAS["pages"])
    assert train_block_classifier(empty_df) == BlockClassifier()
    assert extract_main_text(empty_df, BlockClassifier()).collect() == []


def test_extracts_only_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = connect(data_dir).sql("SELECT page_id, url, html FROM pages").fetchall()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(page_texts(spark, data_dir).collect(), expected)
