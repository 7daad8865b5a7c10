"""Tests for HTML parsing, tree decoding, and text extraction on layouts unseen in training."""

import html
import re

import numpy as np
import pytest

from citytrips.llm.boosting import fit_trees
from citytrips.llm.dom import DomForest
from citytrips.llm.extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    label_pages,
    extract_page_texts,
)
from citytrips.llm.queries import page_texts, read_table
from tests.llm.corpora import to_multiset, random_text

# All pages are synthetic test data.
TITLE = random_text(6, 0)
FIRST = random_text(70, 1)
SECOND = random_text(45, 2)
THIRD = random_text(90, 3)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
LINKS = "".join(f'<li><a href="/{n}">{random_text(2, n)}</a>' for n in range(6))
PAGES = {
    "semantic": f"""<header><h1>{random_text(2, 4)}</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article>{ARTICLE_HTML}</article><section id="comments"><article><p>{random_text(60, 5)}</p>
        </article></section></main><aside><p>{random_text(50, 6)}</p></aside><footer>{random_text(9, 7)}""",
    "named": f"""<div class="cookie-bar">{random_text(25, 8)}</div><div id="page"><div class="post-body">
        <h1>{TITLE}</h1><p>{FIRST}<div class="adSlot">{random_text(15, 9)}</div>
        <p>{SECOND}<p>{THIRD}</div>
        <div class="sidebar"><p>{random_text(55, 10)}</p></div><form>{random_text(8, 11)}</form></div>""",
    "bare": f"""<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div><h3>{random_text(2, 12)}</h3>
        <ul>{LINKS}</ul></div><div>{random_text(7, 13)} <a href="/">{random_text(1, 14)}</a></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>{random_text(6, 15)}</table>",
}


@pytest.fixture(scope="module")
def model(spark, smallest_dir):
    return fit_extractor(label_pages(read_table(spark, smallest_dir, "pages")))


def test_parser_handles_malformed_html_entities_and_hidden_elements():
    page = """<title>no</title><script>"</p>"</script><div>one<p>t<b>w</b>o &amp\n&#233;<br>3
        <p><svg><div>no</div></svg>four</i></span></div><!-- no --><![odd]>five &lt;p&gt;"""

    assert DomForest([page]).texts == ["one", "two & é 3", "four", "five <p>"]


def test_decode_never_selects_node_without_its_parent():
    forest = DomForest(["<div><p>a<p>b</div><div><p>c<p>d</div>"])

    keep_mask = decode(forest, np.array([1.0, -5, 4, -1, -2, 3, -1]))

    assert keep_mask.tolist() == [True, False, False, False, True, True, False]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4000, 3), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)

    trees = fit_trees(features[:3000], labels[:3000], trees=20, depth=3, rate=0.5)

    assert np.mean((trees.logits(features[3000:]) > 0) == labels[3000:]) > 0.95


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert extract_page_texts([PAGES[layout]], model) == [
        f"{TITLE} {FIRST} {SECOND} {THIRD}"
    ]


def test_handles_edge_case_pages_duplicate_rows_and_conflicting_columns(spark, model):
    article_text = f"{TITLE} {FIRST} {SECOND} {THIRD}"
    long_page = f"<article>{f'<p>{FIRST}</p>' * 3000}</article>"
    cases = [
        (None, ""),
        ("", ""),
        ("<script>x", ""),
        (long_page, " ".join([FIRST] * 3000)),
    ]
    cases += [("<div>" * 1500 + f"<article>{ARTICLE_HTML}</article>", article_text)]
    cases += [(PAGES["bare"], article_text)] * 2
    rows = [(None, page, "old", "own") for page, _ in cases]
    pages = spark.createDataFrame(
        rows, "page_id long, html string, text string, features string"
    )

    actual = extract_main_text(pages, model).collect()

    assert to_multiset(actual) == to_multiset(
        (None, page, text, "own") for page, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []


def test_page_texts_job_extracts_articles(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages").collect()

    actual = page_texts(spark, sample_dir).collect()

    articles = [
        re.search("<article>(.*)</article>", page.html, re.DOTALL)[1] for page in pages
    ]
    texts = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    expected = [
        (*page[:2], text, len(text)) for page, text in zip(pages, texts, strict=True)
    ]
    assert to_multiset(actual) == to_multiset(expected)
