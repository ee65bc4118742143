"""Main text extraction tests. The pages defined here are fictional, handwritten and not in the training set."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydeck.llm import queries
from tallydeck.llm.extraction.dom import Page
from tallydeck.llm.extraction.main_text import extract_main_text, fit_extractor
from tallydeck.llm.extraction.starter_pages import generate_synthetic_pages
from tallydeck.llm.extraction.tree_model import Forest, TreeModel
from tallydeck.llm.tables import read_corpus
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_rows_df,
    with_colliding_columns,
)

TITLE = "Harbour bridge to reopen in May"
BLOCKS = [
    "The old harbour bridge will carry traffic again in May, the council said on Monday, after two years of repairs.",
    "Why so long?",
    "Engineers found rust in nine of its twelve girders, and the steel for new ones had to be rolled abroad.",
]
ARTICLE_HTML = "".join(f"<p>{block}</p>" for block in BLOCKS)
TITLED_ARTICLE_HTML = f"<h1>{TITLE}</h1>{ARTICLE_HTML}"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "Local news", "Sport", "Weather")
)
COMMENT_TEXT = (
    "I crossed that bridge every day for thirty years and I will believe it when I see it with my own eyes. "
    * 3
)
COOKIE_NOTICE = "We use cookies to make this site work and to measure how it is used. By staying here you agree to that."
COMMENTS_HTML = "".join(
    f'<div class="{{0}}"><b>Reader {n}</b><p>{COMMENT_TEXT}</p></div>' for n in range(6)
)
MARKUP_PIECES = [
    " ",
    *"< > </ /> <!-- --> = ' \" & # p a h1 h2 li td svg script title body x".split(),
]

LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">The Courier</a></h1><p>News since 1901</p></header>
        <nav><ul>{NAV_LINKS_HTML}</ul></nav>
        <main><article><header><h1>{TITLE}</h1></header>{ARTICLE_HTML}<footer>Filed under <a href="/t">roads</a></footer>
        </article><section id="comments"><h2>6 comments</h2>{COMMENTS_HTML.format("")}</section></main>
        <aside><h3>About us</h3><p>{COMMENT_TEXT}</p></aside><footer><p>{COOKIE_NOTICE}</p></footer>""",
    "class names": f"""<div id="cookieBar">{COOKIE_NOTICE}</div><div class="top-menu"><ul>{NAV_LINKS_HTML}</ul></div>
        <div class="wrap with-sidebar"><div class="post"><h1>{TITLE}</h1><div class="post-text">{ARTICLE_HTML}</div></div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div><div id="footer">{COOKIE_NOTICE}</div>""",
    "furniture inside the article": f"""<article><h1>{TITLE}</h1><p>{BLOCKS[0]}<div class="ad-slot">{COMMENT_TEXT}</div>
        <p>{BLOCKS[1]}<aside>{COOKIE_NOTICE}</aside><p>{BLOCKS[2]}<p hidden>{COOKIE_NOTICE}<form><p>{COOKIE_NOTICE}</p><input></form>
        <div class="comments">{COMMENTS_HTML.format("comment")}</div></article>""",
    "meaningless names": f"""<div class="x1"><ul>{NAV_LINKS_HTML}</ul></div><div class="x2"><div class="x3">{TITLED_ARTICLE_HTML}</div>
        <div class="x4"><h3>Most read</h3><ul>{NAV_LINKS_HTML}</ul></div></div><div class="x5">&copy; The Courier</div>""",
    "unmarked comments": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>{TITLED_ARTICLE_HTML}</div>
        <div><h3>Readers</h3>{COMMENTS_HTML.format("c")}</div>""",
    "table": f"""<table><tr><td colspan=2><a href="/">The Courier</a><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h2>{TITLE}</h2>
        {"<br><br>".join(BLOCKS)}<tr><td colspan=2>&copy; The Courier</table>""",
    "inside a form": f'<form id="f"><div class="nav"><ul>{NAV_LINKS_HTML}</ul></div><div id="content">{TITLED_ARTICLE_HTML}</div></form>',
    "flat": f"<nav><ul>{NAV_LINKS_HTML}</ul></nav>{TITLED_ARTICLE_HTML}<footer>{COOKIE_NOTICE}</footer>",
    "bare": TITLED_ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def extract_texts(spark, model, *pages):
    return [
        row.text
        for row in extract_main_text(
            make_rows_df(spark, "html string", zip(pages)), model
        ).collect()
    ]


def parse_text_blocks(html):
    return [node.text for node in Page(html).nodes if node.text]


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, 3])
    depths = np.array([0, 1, 2, 2, 1, 3])
    features = rng.normal(size=(6, 4))
    model = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    marginals = np.zeros((6, 3))
    pair_marginals = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        edges = states[parents[1:]], states[1:]
        weight = np.exp(
            (features @ model.weights)[range(6), states].sum()
            + model.potentials[edges].sum()
        )
        marginals[range(6), states] += weight
        np.add.at(pair_marginals, edges, weight)
    normalizer = marginals[0].sum()
    actual = model.infer(Forest.of([(features, parents, depths)] * 2))
    np.testing.assert_allclose(actual[0], np.vstack([marginals / normalizer] * 2))
    np.testing.assert_allclose(actual[1], 2 * pair_marginals / normalizer)
    assert actual[2] == pytest.approx(2 * np.log(normalizer))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(spark, model, layout):
    page = f"<!DOCTYPE html><html><head><title>{TITLE} - The Courier</title></head><body>{LAYOUTS[layout]}"
    assert extract_texts(spark, model, page) == ["\n".join([TITLE, *BLOCKS])]


def test_exact_match_rate_on_held_out_synthetic_pages(spark, model):
    result_df = extract_main_text(generate_synthetic_pages(spark, 300, seed=1), model)
    assert result_df.filter("text = main_text").count() >= 0.9 * 300


def test_model_learns_from_custom_labels(spark):
    page_template = "<nav><p>{}</p></nav><article><p>Not this</p></article>"
    rows = [(page_template.format(n), str(n)) for n in range(20)] + [
        (None, "x"),
        ("<p>x", None),
    ]
    inverted_model = fit_extractor(
        make_rows_df(spark, "html string, main_text string", rows)
    )
    assert extract_texts(spark, inverted_model, page_template.format("Menu")) == [
        "Menu"
    ]
    assert extract_texts(
        spark, fit_extractor(generate_synthetic_pages(spark, 0)), page_template
    ) == [""]


def test_training_sample_is_deduplicated_and_respects_page_and_byte_limits(spark):
    rows = [
        (f"<nav>{'a' * n}</nav><p>{'b' * (90 - n)}</p>", "b" * (90 - n))
        for n in range(1, 30)
    ]
    pages_df = make_rows_df(spark, "html string, main_text string", rows)
    page_bytes = len(rows[0][0])
    page_limited_model = fit_extractor(pages_df, max_pages=3)
    byte_limited_model = fit_extractor(
        pages_df.union(pages_df).repartition(5), sample_bytes=2 * page_bytes + 1
    )
    np.testing.assert_allclose(page_limited_model.weights, byte_limited_model.weights)
    assert not np.allclose(
        page_limited_model.weights,
        fit_extractor(pages_df, sample_bytes=2 * page_bytes).weights,
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp; &lt;d&gt; &#233;&#x20AC; &amp;amp; </p>",
            ["a bc <d> é€ &amp;"],
        ),
        (
            '<script>"</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<ul><li>a<li>b<br>c</ul></div>d", ["a", "b", "c", "d"]),
        ("a<svg><title>no</title><path/></svg>b<button>no</button>", ["ab"]),
        ("<p>cut<a href='x", ["cut"]),
        ("<p>cut</", ["cut"]),
        ("<p>open<script>never closed", ["open"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
)
def test_parses_markup_into_plain_text_blocks(html, expected):
    assert parse_text_blocks(html) == expected


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP_PIECES)))
def test_parses_arbitrary_markup_into_valid_tree(fragments):
    nodes = Page("".join(fragments)).nodes
    assert all(node.depth == nodes[node.parent].depth + 1 for node in nodes[1:])


def test_handles_nulls_duplicates_and_colliding_columns(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "<nav><a href=/>Home</a></nav>"),
        (3, "Just words."),
        (3, "Just words."),
    ]
    pages_df = with_colliding_columns(
        make_rows_df(spark, "page_id long, html string", rows), "text"
    )
    result_df = extract_main_text(pages_df, model)
    assert_rows(
        result_df.select("page_id", "text"), [(None, ""), (1, ""), (2, ""), *rows[3:]]
    )
    assert_colliding_columns_preserved(result_df)
    assert extract_main_text(pages_df.limit(0), model).isEmpty()


def test_handles_very_long_and_deeply_nested_pages(spark, model):
    long_page = f"<article>{ARTICLE_HTML * 5_000}</article>"
    deep_page = "<div>" * 5_000 + f"<article>{TITLED_ARTICLE_HTML}"
    assert extract_texts(spark, model, long_page, deep_page) == [
        "\n".join(BLOCKS * 5_000),
        "\n".join([TITLE, *BLOCKS]),
    ]


def test_extracts_article_element_from_each_sample_page(spark, sample_dir):
    articles = {
        row.page_id: "\n".join(
            parse_text_blocks(
                row.html.partition("<article>")[2].partition("</article>")[0]
            )
        )
        for row in read_corpus(spark, sample_dir, "pages").collect()
    }
    result_df = queries.page_texts(spark, sample_dir).drop("url")
    assert_rows(
        result_df, [(page_id, text, len(text)) for page_id, text in articles.items()]
    )
