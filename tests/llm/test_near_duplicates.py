"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.components import merge_components
from shelfcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from shelfcast.llm.odd_sketches import SimilaritySettings, compute_signatures
from shelfcast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    table,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_groups(texts: dict[int, str | None]) -> list[tuple[int, int, int, bool]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        starts = range(max(len(words) - 4, 1)) if words else ()
        shingles[doc_id] = {" ".join(words[start : start + 5]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        n_shared = len(shingles[left] & shingles[right])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            merged_group = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in texts
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force(spark, sample_dir):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    rows = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert sorted(map(tuple, rows)) == reference_groups(texts)


def test_skewed_buckets_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    cluster = [
        apply_random_edits(generate_prose(150, seed=1), rng.randint(2, 5), rng)
        for _ in range(120)
    ]
    chain = [generate_prose(150, seed=2)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    shared_prefix_texts = [
        f"{generate_prose(60, seed=3)} {generate_prose(20, seed=n + 10)}"
        for n in range(60)
    ]
    edge_cases = [
        "a b c d e f g",
        "A  b c d e f g\th",
        "one two",
        "ONE two",
        "É",
        "é",
        "",
        "",
        None,
    ]
    texts = cluster + chain + shared_prefix_texts + edge_cases + cluster[:5]
    rng.shuffle(texts)
    rows = find_near_duplicates(make_documents(spark, texts), tile_side=8).collect()
    assert sorted(map(tuple, rows)) == reference_groups(dict(enumerate(texts)))
    assert 30 < sum(not row.kept for row in rows) < 150


@pytest.mark.parametrize("n_own", [10, 25, 50])
def test_sketch_distance_tracks_jaccard_similarity(n_own):
    settings = SimilaritySettings(shingle_words=1)
    distances = []
    for trial in range(200):
        words = [f"{trial}-{i}" for i in range(400)]
        pair = pa.array([" ".join(words[n_own:]), " ".join(words[:-n_own])])
        left, right = compute_signatures(pair, settings)["sketch"]
        distances.append(np.bitwise_count((left ^ right).view(np.uint64)).sum())
    expected = settings.expected_distance(1 - n_own / 200)
    assert np.mean(distances) == pytest.approx(expected, rel=0.04)
    assert max(distances) <= settings.max_distance


@pytest.mark.parametrize("n_own", [1, 20, 300, 5000])
def test_set_sketch_accepts_pairs_at_threshold_for_any_length(n_own):
    settings = SimilaritySettings(shingle_words=1)
    for trial in range(40):
        words = [f"{trial}-{i}" for i in range(8 * n_own)]
        pair = pa.array([" ".join(words[n_own:]), " ".join(words[:-n_own])])
        left, right = compute_signatures(pair, settings)["set_sketch"]
        distance = np.bitwise_count((left ^ right).view(np.uint64)).sum()
        assert distance <= settings.max_set_distance(14 * n_own) <= 2 * n_own


def test_long_path_merges_into_one_component(spark):
    nodes = random.Random(1).sample(range(10, 200), 60)
    edges_df = table(
        spark, [*zip(nodes, nodes[1:]), (3, 3)], "node bigint, partner bigint"
    )
    components_df = table(
        spark, [(nodes[7], 5), (2, 1)], "node bigint, component bigint"
    )
    assert dict(merge_components(components_df, edges_df).collect()) == {
        2: 1,
        **dict.fromkeys(nodes, 5),
    }


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "node", "kept", "component")
    docs = docs.select(docs.columns[::-1])
    rows = find_near_duplicates(docs).collect()
    assert len(rows) == 8 and all(
        row.kept and row.component_id == row.doc_id for row in rows
    )
    deduplicated_df = drop_near_duplicates(
        docs.union(docs.withColumn("doc_id", docs.doc_id + 10))
    )
    assert deduplicated_df.columns == docs.columns and deduplicated_df.count() == 11
    assert collect_by_id(deduplicated_df).keys() == {1, 2, 3, 4, 5, 7, 11, 12, 13, None}
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
