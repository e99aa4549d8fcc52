"""Tests for HTML parsing, subtree selection and main text extraction, using synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_input_columns_preserved,
    prose,
    make_sentence,
    stored,
    with_clashing_columns,
)
from tests.support import collect_by_key
from tickerloom.llm import queries
from tickerloom.llm.html.boosting import BoostedTrees
from tickerloom.llm.html.dom import DomForest
from tickerloom.llm.html.extractor import MainTextExtractor, select_best_subtrees
from tickerloom.llm.html.features import node_features
from tickerloom.llm.html.layouts import MAIN_WORD, OTHER_WORD, SyntheticPageGenerator

PAGE_SCHEMA = "page_id long, url string, html string"

HEADLINE = make_sentence(0, 6)
PARAGRAPHS = [prose(i, 5) for i in range(4)]
ARTICLE = f"<h1>{HEADLINE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE_TEXT = " ".join([HEADLINE, *PARAGRAPHS])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{x}">{x}</a>' for x in ("Home", "News", "About"))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader{n}</b><p>{prose(-n, 6)}</p></div>" for n in range(1, 9)
)
ADVERT = f'<div class="inline-ad">{make_sentence(7)}</div>'

LAYOUTS = {
    "landmarks": f"""<header><h1>The Daily Example</h1><nav>{LINKS}</nav></header>
        <main><article>{ARTICLE}</article><section id="comments">{COMMENTS}</section></main>
        <aside><p>{prose(20, 4)}</p></aside><footer>{make_sentence(5)}</footer>""",
    "named boxes": f"""<div class="cookie-bar">{prose(21, 2)}<button>OK</button></div>
        <div id="topMenu">{LINKS}</div><div class="page has-sidebar">
        <div class="post-body">{ARTICLE}</div><div class="sidebar"><p>{prose(22, 3)}</p></div></div>
        <div class="site-footer">{make_sentence(5)}</div>""",
    "no names": f"<div>{LINKS}</div><div><div>{ARTICLE}</div></div><div>{LINKS}© Example</div>",
    "a table": f"<table><tr><td>{LINKS}<td>{ARTICLE}</table>",
    "furniture inside": f"""<article>{ARTICLE.replace("</p>", "</p>" + ADVERT, 1)}
        <form><label>Your address</label><input><button>Send</button></form>
        <div class="comment-list">{COMMENTS}</div></article>""",
    "mixed names": f"""<div class="main-nav">{LINKS}</div>
        <div class="post has-comments">{ARTICLE}</div><div class="post-comments">{COMMENTS}</div>
        <div class="footer-content">{make_sentence(5)}</div>""",
    "bare": ARTICLE,
}


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.fit(spark.createDataFrame([], PAGE_SCHEMA))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>e&amp;f&#x1F600;&nbsp;&lt;p&gt;",
            ["ab c d", "e&f😀 <p>"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            '<div hidden><p>x</div><p style="DISPLAY: none">y</p>a<svg><text>z</svg>b',
            ["ab"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div></span>d", ["a", "b", "c", "d"]),
        ("<b>a<p>b</b>c</p>d</p>e", ["a", "bc", "d", "e"]),
        (f"a<![nonsense[ x ]]>b&#{'9' * 5000};", ["ab�"]),
        ("1 < 2 &amp;amp; 3", ["1 < 2 &amp; 3"]),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [text for text in DomForest([page]).texts if text] == blocks


MARKUP = "<p> </p> <div> </div> <li> <b> </b> <a> </a> <td> <svg> <script> <!-- <![ < &# x".split()


@given(
    st.lists(
        st.lists(st.sampled_from([*MARKUP, "<span class=ad>"])).map("".join), min_size=1
    )
)
@settings(deadline=None)
def test_malformed_html_produces_valid_tree(pages):
    forest = DomForest(pages)
    nodes = np.arange(len(forest))
    assert (forest.parent <= nodes).all() and (
        forest.end <= forest.end[forest.parent]
    ).all()
    assert nodes[forest.parent == nodes].tolist() == forest.roots.tolist()
    assert np.isfinite(node_features(forest)).all()


def test_subtree_selection_matches_brute_force():
    forest = DomForest(["<div><p>a<p>b</div><div>c<p>d</div>"])
    masks = np.array(list(product([False, True], repeat=len(forest))))
    valid_masks = masks[(masks <= masks[:, forest.parent]).all(axis=1)]
    for margins in np.random.default_rng(0).normal(size=(50, len(forest))):
        expected = valid_masks[np.argmax(valid_masks @ margins)]
        assert select_best_subtrees(forest, margins).tolist() == expected.tolist()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6000)).astype(np.float32)
    labels = (features[0] > 0.5) != (features[1] > -0.3)
    model = BoostedTrees.fit(
        features[:, :5000], labels[:5000], n_trees=60, depth=3, seed=1
    )
    assert np.mean((model.margins(features[:, 5000:]) > 0) == labels[5000:]) > 0.96


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(extractor, layout):
    assert extractor.main_texts(pa.array([LAYOUTS[layout]])).to_pylist() == [
        ARTICLE_TEXT
    ]


def test_held_out_accuracy_on_synthetic_pages(extractor):
    generator = SyntheticPageGenerator(seed=7)
    pages = [generator.page() for _ in range(300)]
    extracted = " ".join(extractor.main_texts(pa.array(pages)).to_pylist())
    n_main_words = " ".join(DomForest(pages).texts).count(MAIN_WORD)
    assert extracted.count(MAIN_WORD) > 0.99 * n_main_words
    assert extracted.count(OTHER_WORD) < 0.02 * n_main_words


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<script>only()</script>", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (PARAGRAPHS[0], PARAGRAPHS[0]),
        ("<article><p>Hi</article>", "Hi"),
        ("<div>" * 20_000 + f"<article>{ARTICLE}", ARTICLE_TEXT),
        (f"<article>{ARTICLE * 2000}</article>", " ".join([ARTICLE_TEXT] * 2000)),
        *[(LAYOUTS["landmarks"], ARTICLE_TEXT)] * 3,
    ]
    ids = [*range(len(cases) - 3), 50, 50, None]
    pages = spark.createDataFrame(
        [(page_id, None, page) for page_id, (page, _) in zip(ids, cases)], PAGE_SCHEMA
    )
    pages = with_clashing_columns(pages).selectExpr("*", "7 AS text", "'x' AS n_chars")
    rows = MainTextExtractor.fit(pages).extract(pages).collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for _, text in cases
    ]
    assert_input_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark, extractor):
    assert extractor.extract(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


def test_extracts_exact_article_text_from_sample_data(spark, sample_dir):
    rows = collect_by_key(queries.main_text(spark, sample_dir), "page_id")
    for page_id, page in stored(sample_dir, "pages", "page_id", "html").items():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        assert rows[page_id].text == " ".join(
            html.unescape(re.sub("<.*?>", " ", article)).split()
        )
