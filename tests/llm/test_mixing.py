"""Tests for source mixing against a reference earliest-deadline-first scheduler."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from shelfcast.llm import queries
from shelfcast.llm.mixing import (
    MixSettings,
    fixed_weights,
    mix_sources,
    tempered_weights,
)
from tests.llm.corpus import make_edge_case_documents, table

SOURCE_SIZES = {"big": 300, "code": 40, "news": 25, "wiki": 9, "unweighted": 5}
SOURCE_PERCENTAGES = {"big": 70, "code": 11, "news": 10, "wiki": 9}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = [
        (doc_id, source, doc_id % 7 or None) for doc_id, source in enumerate(sources)
    ]
    return table(spark, rows, "doc_id bigint, source string, n_tokens int")


def stream(docs, **settings):
    weights = fixed_weights(
        docs.sparkSession, {**SOURCE_PERCENTAGES, "absent": 50, "unweighted": 0}
    )
    mixed_df = mix_sources(docs, weights, MixSettings(resolution=100, **settings))
    return sorted(mixed_df.collect(), key=lambda row: row.position)


def reference_schedule(n_slots: int) -> list[str]:
    weights = {
        source: Fraction(percent, 100) for source, percent in SOURCE_PERCENTAGES.items()
    }
    block_counts, schedule = Counter(), []
    for slot in range(n_slots):
        released = [
            s for s in weights if math.floor(block_counts[s] / weights[s]) <= slot
        ]
        schedule.append(
            min(
                released,
                key=lambda s: (math.ceil((block_counts[s] + 1) / weights[s]), s),
            )
        )
        block_counts[schedule[-1]] += 1
    return schedule


def largest_deviation(rows) -> float:
    weights = {row.source: row.weight for row in rows}
    block_counts = Counter()
    max_deviation = 0
    for slot, source in sorted({(row.slot, row.source) for row in rows}):
        block_counts[source] += 1
        max_deviation = max(
            max_deviation,
            *(abs(block_counts[s] - w * (slot + 1)) for s, w in weights.items())
        )
    return max_deviation


def test_blocks_match_reference_schedule_and_fill_slots(docs):
    rows = stream(docs, block_size=2)
    assert [row.position for row in rows] == list(range(len(rows)))
    assert [row.source for row in rows[::2]] == reference_schedule(len(rows) // 2)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert largest_deviation(rows) < 1


def test_new_epoch_starts_only_after_source_is_exhausted(docs):
    rows = stream(docs, block_size=3)
    assert len({row.doc_id for row in rows}) == sum(
        SOURCE_SIZES[source] for source in SOURCE_PERCENTAGES
    )
    wiki_rows = [row for row in rows if row.source == "wiki"]
    assert [row.epoch for row in wiki_rows] == [i // 9 for i in range(len(wiki_rows))]
    first_epoch = [row.doc_id for row in wiki_rows[:9]]
    assert len(set(first_epoch)) == 9 and first_epoch != sorted(first_epoch)


def test_stream_without_repeat_stops_at_first_exhausted_source(docs):
    rows = stream(docs, block_size=1, repeat=False)
    assert [row.source for row in rows] + ["wiki"] == reference_schedule(len(rows) + 1)
    assert {row.epoch for row in rows} == {0} and sum(
        row.source == "wiki" for row in rows
    ) == 9


def test_supports_weighting_by_token_count(docs):
    rows = stream(docs, block_size=12, size="n_tokens")
    token_counts = Counter()
    for row in rows:
        token_counts[row.source] += row.n_tokens or 1
    assert all(
        abs(token_counts[s] - token_counts.total() * p / 100) < 12 + 6
        for s, p in SOURCE_PERCENTAGES.items()
    )


def test_query_includes_all_documents_with_deviation_under_one_block(spark, sample_dir):
    rows = queries.source_mixture(spark, sample_dir).collect()
    assert len({row.doc_id for row in rows}) == 1000 and largest_deviation(rows) < 1


def test_rejects_more_sources_than_resolution(docs):
    with pytest.raises(ValueError, match="more sources"):
        mix_sources(docs, tempered_weights(docs), MixSettings(resolution=3))


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark, "slot", "weight", "number", "total", "_Plan", "_offset", "_start"
    )
    settings = MixSettings(block_size=1, resolution=8)
    mixed_df = mix_sources(docs, tempered_weights(docs, exponent=1), settings)
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert sorted(row.slot for row in rows) == list(range(8))
    assert {row.total for row in rows} == {"theirs"} and len(
        set(mixed_df.columns)
    ) == len(rows[0])
    assert mix_sources(docs.limit(0), tempered_weights(docs)).collect() == []
