"""Tests for detecting verbatim and value-substituted benchmark items. Questions are synthetic."""

import re

import pytest

from shelfcast.llm import queries
from shelfcast.llm.decontamination import drop_contaminated, find_leaks
from shelfcast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    table,
)

QUESTION_TEMPLATE = (
    "{0} rides {2} {3} to the market and buys {4} melons, while {1} walks along the river."
    " Later {0} gives {5} of {6} melons to {1}. How many melons does {0} carry home over the"
    " {2} {3} of road?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 12, "km", 9, 4, "her")
SHORT_ITEM = "What colour is a ripe banana?"


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_ITEM),
        (3, None),
        (4, "1 2 3 4 5 6 7 8 9 ok"),
    ]
    return table(spark, rows, "item_id bigint, text string")


def embedded(passage: str) -> str:
    return f"{generate_prose(100, seed=1)} {passage} {generate_prose(100, seed=2)}"


def test_detects_verbatim_and_modified_copies(spark, benchmark):
    variant = QUESTION_TEMPLATE.format(
        "Maria", "Chen", "3.5", "miles", "twenty", 7, "their"
    )
    passages = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper(),
        ORIGINAL_QUESTION.lower().replace(" ", " \n| "),
        variant,
        variant.replace("3.5 miles", "3.5miles").replace("walks", "slowly strolls"),
        f"{variant} {generate_prose(5)} {QUESTION_TEMPLATE.format('Ivo', 'Eva', 1, 'm', 2, 3, 'his')}",
        " ".join(ORIGINAL_QUESTION.split()[5:20]),
    ]
    rows = collect_by_id(
        find_leaks(make_documents(spark, map(embedded, passages)), benchmark)
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows.values()] == [
        [1]
    ] * len(passages)
    assert rows[0].leaks[0][2:] == (1.0, 1.0, 0)
    assert rows[3].leaks[0][2:] == (1.0, 1.0, 6)


def test_ignores_inconsistent_slots_and_small_overlaps(spark, benchmark):
    inconsistent_variant = (
        "Maria rides 5 miles to the market and buys 8 melons, while Chen walks along the river."
        " Later Omar gives 3 of his melons to Ines. How many melons does Yuki carry home over the"
        " 70 yards of road?"
    )
    passages = [
        inconsistent_variant,
        " ".join(ORIGINAL_QUESTION.split()[3:12]),
        "9 8 7 6 5 4 3 2 1 ok",
        "ripe banana",
    ]
    result_df = find_leaks(make_documents(spark, map(embedded, passages)), benchmark)
    assert [row.contaminated for row in result_df.collect()] == [False] * 4


def test_item_shorter_than_window_requires_full_match(spark, benchmark):
    texts = [embedded(SHORT_ITEM), SHORT_ITEM, "What colour is", "a ripe banana?"]
    rows = collect_by_id(find_leaks(make_documents(spark, texts), benchmark))
    assert [rows[doc_id].contaminated for doc_id in range(4)] == [
        True,
        True,
        False,
        False,
    ]


def test_detects_mostly_numeric_items(spark):
    median_item = (
        "Find the median of 12, 15, 18, 21, 30, 44, 52, 61, 70, 85, 91 and 99."
    )
    sum_item = (
        "Add 17 + 4 + 230 + 8 + 61 + 5 + 72 + 19 + 3 + 40 + 26 + 11 + 95 + 7 + 58"
    )
    items_df = table(
        spark, [(1, median_item), (2, sum_item)], "item_id bigint, text string"
    )
    variant = re.sub(r"\d+", lambda match: str(int(match[0]) + 1), median_item)
    unrelated_list = variant.replace("Find the median of", "We sell sizes")
    passages = [
        median_item,
        median_item.upper(),
        variant,
        sum_item,
        unrelated_list,
        sum_item.split("+ 3 ")[0],
    ]
    rows = collect_by_id(
        find_leaks(make_documents(spark, map(embedded, passages)), items_df)
    )
    assert [
        [tuple(leak) for leak in rows[doc_id].leaks] for doc_id in range(len(passages))
    ] == [
        [(1, 17, 1.0, 1.0, 0)],
        [(1, 17, 1.0, 1.0, 0)],
        [(1, 8, 1.0, 1.0, 4)],
        [(2, 16, 1.0, 1.0, 0)],
        [],
        [],
    ]


def test_detects_items_with_repeated_clauses(spark):
    template = (
        "{} has {} red apples. " * 3 + "How many red apples do they have together?"
    )
    question = template.format("Alice", 3, "Bob", 5, "Carol", 7)
    names = "Ana Ben Cleo Dan Eva Finn Gus Hana Ivo Jan".split()
    clauses = [f"{name} buys {n} green pears." for n, name in enumerate(names)]
    items_df = table(
        spark, [(1, question), (2, " ".join(clauses))], "item_id bigint, text string"
    )
    passages = [
        question,
        template.format("Bob", 5, "Carol", 7, "Alice", 3),
        " ".join([*clauses[:3], "and", *clauses[3:]]),
        template.format("Omar", 2, "Omar", 2, "Omar", 2),
        " ".join(clauses[:2]),
    ]
    rows = collect_by_id(
        find_leaks(make_documents(spark, map(embedded, passages)), items_df)
    )
    assert [
        [tuple(leak) for leak in rows[doc_id].leaks] for doc_id in range(len(passages))
    ] == [
        [(1, 23, 1.0, 1.0, 0)],
        [(1, 23, 1.0, 1.0, 6)],
        [(2, 50, 1.0, 1.0, 0)],
        [],
        [],
    ]


def test_query_matches_substring_search(spark, sample_dir):
    def load_normalized_texts(name: str) -> dict[int, str]:
        rows = read_corpus_table(spark, sample_dir, name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = load_normalized_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in load_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    rows = collect_by_id(queries.benchmark_leaks(spark, sample_dir))
    assert (
        expected_ids
        and {doc_id for doc_id, row in rows.items() if row.coverage == 1}
        == expected_ids
    )
    assert sum(row.contaminated for row in rows.values()) <= 1.1 * len(expected_ids)


def test_handles_edge_case_rows(spark, benchmark):
    docs = make_edge_case_documents(spark, "leaks", "document", "hash", "item_id")
    item_rows = [(None, generate_prose(30, seed=5)), (9, generate_prose(30, seed=6))]
    items_df = table(spark, item_rows, "item_id int, text string")
    rows = find_leaks(docs, items_df).collect()
    assert sorted(
        (row.doc_id or 0, row.leaks[0].item_id) for row in rows if row.contaminated
    ) == [
        (0, 9),
        (5, None),
        (5, None),
    ]
    clean_df = drop_contaminated(docs, items_df)
    assert clean_df.columns == docs.columns and collect_by_id(clean_df).keys() == {
        1,
        2,
        3,
        4,
        7,
    }
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 8
    assert find_leaks(make_documents(spark, []), benchmark).collect() == []
