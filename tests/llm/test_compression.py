"""Tests that compression ratio bands accept prose and reject repetitive or random text."""

import base64
import random

import pytest
import zstandard

from shelfcast.llm import queries, sql
from shelfcast.llm.compression import (
    Band,
    CompressionRules,
    assess_quality,
    calibrate_bands,
)
from shelfcast.llm.tables import read_corpus_table
from shelfcast.llm.toxicity import is_held_out
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    run_corpus_sql,
)


def generate_noise(n_words: int) -> str:
    rng = random.Random(1)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
    )


def filler(n_words: int) -> str:
    """Generate highly compressible text in which every word is unique."""
    return " ".join(f"{'spam' * 10}{i}" for i in range(n_words))


def test_text_counts_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, sql.BASIC_TEXT_COUNTS)
    assert_tables_equal(
        queries.compression_quality(spark, sample_dir).select(expected.column_names),
        expected,
    )


def test_high_quality_sample_documents_are_within_bands(spark, sample_dir):
    high_quality_df = read_corpus_table(spark, sample_dir, "labels").filter(
        "quality = 1"
    )
    assessed_df = queries.compression_quality(spark, sample_dir).join(
        high_quality_df, "doc_id"
    )
    assert {row.kept for row in assessed_df.filter("NOT base_failed").collect()} == {
        True
    }


def test_query_rejects_held_out_low_quality_text_that_passes_base_rule(
    spark, sample_dir
):
    low_quality_df = (
        read_corpus_table(spark, sample_dir, "labels")
        .filter("quality = 0")
        .filter(is_held_out())
    )
    assessed_df = queries.compression_quality(spark, sample_dir).join(
        low_quality_df, "doc_id"
    )
    assert "repetitive" in {
        row.band_fault for row in assessed_df.filter("NOT base_failed").collect()
    }


def test_bands_reject_low_quality_text_that_passes_base_rule(spark):
    mixed_text = filler(100) + " " + generate_noise(100)
    texts = [
        generate_prose(60),
        generate_prose(5000),
        filler(100),
        generate_noise(100),
        mixed_text,
    ]
    rows = collect_by_id(assess_quality(make_documents(spark, texts))).values()
    assert not any(row.base_failed for row in rows)
    assert [row.band_fault for row in rows] == [
        None,
        None,
        "repetitive",
        "incompressible",
        "odd_chunks",
    ]
    assert [row.kept for row in rows] == [True, True, False, False, False]


def test_band_bounds_are_inclusive(spark):
    content = generate_prose(100).encode()
    compressed = zstandard.ZstdCompressor(level=3, write_content_size=False).compress(
        content
    )
    ratio = len(compressed) / len(content)
    rules = CompressionRules(bands=[Band(1, ratio, ratio)])
    row = assess_quality(make_documents(spark, [content.decode()]), rules).first()
    assert (row.ratio, row.kept) == (ratio, True)


def test_calibrated_bands_are_tighter_and_decrease_with_length(spark):
    trusted_df = make_documents(
        spark, [generate_prose(n, seed) for n in (80, 1300) for seed in range(30)]
    )
    rules = calibrate_bands(trusted_df)
    assert rules.bands[0].lowest > rules.bands[-1].lowest
    padded_df = make_documents(
        spark, [" |||||| ".join(generate_prose(80, seed=99).split())]
    )
    assert (
        assess_quality(padded_df).first().kept
        and not assess_quality(padded_df, rules).first().kept
    )
    assert calibrate_bands(make_documents(spark, [None])) == CompressionRules()


def test_lengths_with_few_calibration_samples_get_wider_bands(spark):
    texts = [*[generate_prose(330, seed) for seed in range(30)], generate_prose(5000)]
    rules = calibrate_bands(make_documents(spark, texts))
    unseen_df = make_documents(
        spark, [generate_prose(n, seed=99) for n in (60, 5000, 60_000)]
    )
    assert all(row.kept for row in assess_quality(unseen_df, rules).collect())


def test_rejects_unsorted_bands():
    with pytest.raises(ValueError):
        CompressionRules(bands=[Band(64, 0, 1), Band(32, 0, 1)])


def test_handles_edge_case_rows(spark):
    assessed_df = assess_quality(
        make_edge_case_documents(spark, "kept", "ratio", "n_words", "other")
    )
    rows = collect_by_id(assessed_df)
    assert assessed_df.count() == 8 and len(set(assessed_df.columns)) == len(
        assessed_df.columns
    )
    assert {doc_id for doc_id, row in rows.items() if row.kept} == {4, 5, None}
    assert (rows[1].n_words, rows[1].ratio, rows[1].band_fault) == (0, None, None)
    assert (rows[4].n_words, rows[4].other) == (60_000, "theirs")
    assert assess_quality(make_documents(spark, [])).collect() == []
