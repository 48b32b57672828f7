"""Tests that the tree model computes exact marginals and extracts articles from unseen layouts."""

import html
import re
from itertools import product

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.dom import Forest
from shelfcast.llm.layouts import generate_page
from shelfcast.llm.main_text import TrainingSettings, fit_content_model
from shelfcast.llm.tables import read_corpus_table
from shelfcast.llm.tree_model import Trees, edge_marginals
from tests.llm.corpus import collect_by_id, generate_prose, table

PAGE_SCHEMA = "page_id bigint, html string"
TITLE = generate_prose(6, seed=1)
SHORT = "Indeed."
FIRST, SECOND, COMMENT, TEASER = (
    generate_prose(n, seed=n) + "." for n in (70, 50, 60, 20)
)
LINKS = "<ul>" + "<li><a href=/x>some link</a>" * 5 + "</ul>"
BODY = f"<p>{FIRST}<p>{SHORT}<p>{SECOND}</p>"

# Synthetic pages that all contain the same article.
LAYOUTS = {
    "tags": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{BODY}<aside><p>{TEASER}</p></aside>
        <footer>{TEASER}</footer></article><section id=comments><article><p>{COMMENT}</p>
        <p>{COMMENT}</p><p>{COMMENT}</p></article></section></main><footer>{TEASER}</footer>""",
    "classes": f"""<div class=cookieBanner><p>{TEASER}</p></div><div class="page has-sidebar">
        <div id=content><h1>{TITLE}</h1><p>{FIRST}</p><div class=ad-slot><p>{TEASER}</p></div>
        <span class=sponsored>{TEASER}</span><p>{SHORT}</p><p>{SECOND}</p>
        <form><p>{TEASER}</p></form></div><div class=sidebar><p>{COMMENT}</p></div></div>""",
    "anonymous": f"""<div class=x1>{LINKS}</div><div class=x2><div><h1>{TITLE}</h1>{BODY}</div>
        <div><h3>2 answers</h3><div><div><a href=/u>ann</a></div><p>{COMMENT}</p></div>
        <div><div><a href=/u>ben</a></div><p>{TEASER}</p></div></div></div>
        <div>&copy; {TEASER}</div>""",
    "table": f"""<form id=page><table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{FIRST}<br><br>{SHORT}
        <br><br>{SECOND}<tr><td>All rights reserved</table></form>""",
    "bare": f"<h1>{TITLE}</h1>{BODY}",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_content_model(read_corpus_table(spark, sample_dir, "pages"))


def extract_texts(spark, model, pages) -> list[str]:
    rows = collect_by_id(
        model.extract(table(spark, enumerate(pages), PAGE_SCHEMA)), "page_id"
    )
    return [rows[page_id].text for page_id in range(len(rows))]


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    log_potentials = np.random.default_rng(1).normal(0, 2, (7, 2, 2))
    expected = np.zeros((7, 2, 2))
    for labels in map(np.array, product((0, 1), repeat=7)):
        indices = np.arange(7), np.where(parents < 0, 1, labels[parents]), labels
        expected[indices] += np.exp(log_potentials[indices].sum())
    marginals = edge_marginals(Trees(parents, depths), log_potentials)
    assert marginals == pytest.approx(expected / expected[0].sum())


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\te<p>&lt;f&gt; &#233;&amp;amp;",
            ["a bc d e", "<f> é&amp;"],
        ),
        (
            "<title>t</title>a<script>'</p>'</script>b<!-- c --><style>p{}</style>",
            ["ab"],
        ),
        ("<p hidden>a<p>b<div style='display: none'><p>c</p></div>d", ["b", "d"]),
        ("</div><b><p>a</b>b</p><![odd]>c<svg><text>d</text></svg>", ["ab", "c"]),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f", list("abcdef")),
        (f"<p>1 < 2 &#{'9' * 5000}; <a href='cut off", ["1 < 2 \ufffd"]),
    ],
    ids=["inline", "unseen", "hidden", "stray", "implied", "damaged"],
)
def test_parsed_blocks_match_browser_rendering(page, blocks):
    assert [text for text in Forest.parse([page]).texts if text] == blocks


def test_query_extracts_article_from_each_page(spark, sample_dir):
    rows = collect_by_id(queries.page_main_text(spark, sample_dir), "page_id")
    for page in read_corpus_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows[page.page_id][1:] == (page.url, expected, len(expected))


def test_extracts_same_article_across_layouts(spark, model):
    texts = dict(
        zip(LAYOUTS, extract_texts(spark, model, LAYOUTS.values()), strict=True)
    )
    assert texts == dict.fromkeys(LAYOUTS, f"{TITLE} {FIRST} {SHORT} {SECOND}")


def test_precision_and_recall_on_held_out_layouts(model):
    extracted_chars = expected_chars = correct_chars = 0
    for seed in range(300):
        page, content = generate_page(generate_prose(300, seed).split(), seed)
        forest = Forest.parse([page])
        extracted = [
            text for text, p in zip(forest.texts, model.marginals(forest)) if p >= 0.5
        ]
        extracted_chars = extracted_chars + len("".join(extracted))
        expected_chars = expected_chars + len("".join(content))
        correct_chars += sum(len(text) for text in extracted if text in content)
    assert (
        correct_chars >= 0.97 * extracted_chars
        and correct_chars >= 0.97 * expected_chars
    )


def test_model_learns_content_from_explicit_labels(spark):
    pages = [
        (n, f"<h1>{TITLE}</h1><p>{generate_prose(30, n)}</p>", [generate_prose(30, n)])
        for n in range(20)
    ]
    labelled_df = table(
        spark, [*pages, (99, "<p>x", None)], f"{PAGE_SCHEMA}, wanted array<string>"
    )
    fitted_model = fit_content_model(
        labelled_df, "wanted", TrainingSettings(layouts_per_page=0)
    )
    assert extract_texts(spark, fitted_model, [f"<h1>{TITLE}</h1><p>{FIRST}"]) == [
        FIRST
    ]


def test_handles_edge_case_rows(spark, model):
    long_page = f"<article>{f'<p>{FIRST}' * 5000}</article>"
    nested_page = "<div>" * 3000 + BODY
    rows = [
        (1, None),
        (2, ""),
        (3, long_page),
        (3, long_page),
        (None, nested_page),
        (4, "<nav>" + LINKS),
    ]
    pages_df = table(
        spark, [(*row, 0, 0) for row in rows], f"{PAGE_SCHEMA}, text int, page int"
    )
    extracted_rows = model.extract(pages_df).collect()
    assert len(extracted_rows) == 6
    assert {row.page_id: row.text for row in extracted_rows} == {
        1: "",
        2: "",
        3: " ".join([FIRST] * 5000),
        None: f"{FIRST} {SHORT} {SECOND}",
        4: "",
    }
    assert fit_content_model(pages_df).weights is not None
    untrained_model = fit_content_model(pages_df.limit(0))
    assert untrained_model.extract(pages_df.limit(0)).collect() == []
    assert extract_texts(spark, untrained_model, ["<nav>a</nav>b"]) == ["a b"]
