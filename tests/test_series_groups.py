"""Tests that duplicate detection shuffles the history once, without map-side aggregation."""

import pytest
from pyspark.sql import DataFrame

from shelfcast.operators import series_groups
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.raw_profile import duplicate_profile
from shelfcast.sources.tables import read_table
from tests.comparison import assert_tables_equal, run_reference_query, get_query_plan


@pytest.fixture
def raw(spark, odd_dir):
    return read_table(spark, odd_dir, "history_raw")


def get_pre_shuffle_plan(df: DataFrame) -> str:
    pre_shuffle, post_shuffle = (
        get_query_plan(df).partition("\n(1) ")[2].split("hashpartitioning")
    )
    assert "Aggregate" in post_shuffle
    return pre_shuffle


def test_cleaning_repartitions_before_aggregating(raw):
    assert "Aggregate" not in get_pre_shuffle_plan(clean_sales(raw))


def test_cleaning_preaggregates_skewed_series_and_matches_reference(
    odd_dir, raw, monkeypatch
):
    monkeypatch.setattr(series_groups, "ROWS_PER_TASK", 20)
    cleaned_df = clean_sales(raw)
    assert "LeftSemi" in get_query_plan(cleaned_df)
    assert_tables_equal(cleaned_df, run_reference_query(odd_dir, "clean_sales"))


def test_both_duplicate_types_are_counted_after_single_shuffle(raw):
    assert "Aggregate" not in get_pre_shuffle_plan(duplicate_profile(raw))


def test_duplicate_profile_matches_reference_for_skewed_series(
    odd_dir, raw, monkeypatch
):
    monkeypatch.setattr(series_groups, "ROWS_PER_TASK", 20)
    profile = duplicate_profile(raw)
    assert "LeftSemi" in get_query_plan(profile)
    assert_tables_equal(profile, run_reference_query(odd_dir, "duplicate_profile"))
