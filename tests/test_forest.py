"""Tests for fitting, scoring and saving random forests on small and edge-case datasets."""

import json
import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64

from shelfcast.config import ForestSettings
from shelfcast.models import grouped_forest
from shelfcast.models.grouped_forest import fit_grouped_forest
from shelfcast.models.per_chain import per_chain_errors
from shelfcast.operators import lookups
from shelfcast.operators.features import (
    PLANNED_FEATURES,
    build_training_set,
    build_trend_lookup,
)
from shelfcast.operators.trends import trend_snapshot
from shelfcast.schema import DAY_KEY
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import read_table
from tests.comparison import assert_tables_equal, run_reference_query, get_query_plan
from tests.rows import make_sale, table

SMALL_FOREST = ForestSettings(trees=6, max_depth=6, min_leaf_rows=3)


@pytest.fixture(scope="module")
def sales(spark, odd_dir):
    return read_table(spark, odd_dir, "daily_sales")


@pytest.fixture(scope="module")
def plans(spark, odd_dir):
    return read_table(spark, odd_dir, "scoring_raw")


@pytest.fixture(scope="module")
def training(sales):
    return build_training_set(sales)


@pytest.fixture(scope="module")
def planned_days(odd_dir):
    """Return one plan per non-null key in date order, keeping the one whose features sort first."""
    plans_pdf = (
        run_reference_query(odd_dir, "scoring_set_job")
        .to_pandas()
        .dropna(subset=DAY_KEY)
    )
    return plans_pdf.sort_values(["sale_date", *PLANNED_FEATURES]).drop_duplicates(
        DAY_KEY
    )


@pytest.mark.parametrize("broadcast_limit", [0, lookups.BROADCAST_LIMIT_BYTES])
def test_fits_separate_model_per_group(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    features_df = spark.range(1200).select(
        (col("id") % 2).alias("chain"),
        (floor(col("id") / 2) % 2).alias("promo"),
        col("id").alias("noise"),
    )
    sales_df = features_df.withColumn(
        "units", when(col("chain") == col("promo"), 30).otherwise(10)
    )
    settings = ForestSettings(trees=6, max_depth=4)
    forests = fit_grouped_forest(sales_df, "chain", ["promo", "noise"], [], settings)
    unknown_chain_df = sales_df.limit(1).withColumn("chain", lit(9))
    scored_pdf = forests.predict(
        sales_df.union(unknown_chain_df), keep=["units"]
    ).toPandas()
    assert len(scored_pdf) == 1201
    assert (scored_pdf.model_units.isna() == (scored_pdf.chain == 9)).all()
    assert (scored_pdf.model_units - scored_pdf.units).abs().mean() < 2


def test_distinguishes_stores_with_equal_means_and_joins_by_shard(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(grouped_forest, "ROWS_PER_SHARD", 100)
    store = col("id") % 2
    promo = floor(col("id") / 2) % 2
    units = when(store == promo, 30).otherwise(10)
    sales_df = spark.range(800).withColumns(
        {
            "chain": lit("one"),
            "store": store.cast("string"),
            "promo": promo,
            "units": units,
        }
    )
    settings = ForestSettings(trees=4, max_depth=2)
    forests = fit_grouped_forest(sales_df, "chain", ["promo"], ["store"], settings)
    assert {row[1:] for row in forests.predict(sales_df, ["units"]).collect()} == {
        (10, 10),
        (30, 30),
    }

    root_rows_df = materialize(forests.at_roots(sales_df, []))
    assert root_rows_df.select("shard").distinct().count() == 8
    plan = get_query_plan(forests.descend(root_rows_df, forests.levels[0]))
    partition_keys = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert partition_keys and all("shard" in key for key in partition_keys)


@pytest.mark.parametrize(
    ("inputs_per_split", "inputs_used"), [(None, {0}), (1, {0, 1})]
)
def test_feature_subsampling_respects_inputs_per_split(
    spark, inputs_per_split, inputs_used
):
    strong = col("id") % 2
    weak = floor(col("id") / 2) % 2
    sales_df = spark.range(400).withColumns(
        {
            "chain": lit("one"),
            "strong": strong,
            "weak": weak,
            "units": 20 * strong + 5 * weak,
        }
    )
    settings = ForestSettings(trees=12, max_depth=1, inputs_per_split=inputs_per_split)
    [roots_df] = fit_grouped_forest(
        sales_df, "chain", ["strong", "weak"], [], settings
    ).levels
    assert {split.input for split in roots_df.first().splits} == inputs_used


def test_chain_errors_are_independent_of_other_chains_with_same_stores(sales):
    settings = ForestSettings(trees=4, max_depth=2)
    chain_filter = col("dataset_id") == "one"
    actual = per_chain_errors(sales, settings=settings).where(chain_filter).toArrow()
    assert actual["model_mae"][0].is_valid
    assert_tables_equal(
        actual, per_chain_errors(sales.where(chain_filter), settings=settings)
    )


def test_chain_without_model_does_not_block_other_chains(spark):
    def make_chain_sales(
        name: str | None, day_offsets: list[int], units: int, **overrides: object
    ) -> list[dict]:
        return [
            make_sale(n, units + (n > 730), dataset_id=name, **overrides)
            for n in day_offsets
        ]

    rows = [
        *make_chain_sales("complete", [0, 1, 2, 800], 5),
        *make_chain_sales("no prices", [0, 1, 800, 1000], 50, price=None),
        *make_chain_sales("too new", [800], 7),
        *make_chain_sales("closed", [0, 1], 9),
        *make_chain_sales(None, [0, 1, 800], 11),
    ]
    settings = ForestSettings(trees=2, max_depth=1)
    errors_df = per_chain_errors(table(spark, "daily_sales", rows), settings=settings)
    assert sorted(map(tuple, errors_df.collect())) == [
        ("complete", 3, 1, 1.0, 1.0),
        ("no prices", 2, 2, 1.0, None),
        ("too new", 0, 1, None, None),
    ]


def test_per_chain_errors_is_empty_for_empty_input(spark):
    settings = ForestSettings(trees=2, max_depth=1)
    assert per_chain_errors(
        table(spark, "daily_sales", []), settings=settings
    ).isEmpty()


def test_sharding_packs_one_block_per_shard_and_preserves_predictions(
    spark, monkeypatch
):
    units = pmod(xxhash64("id"), lit(50)) + 10 * (col("id") % 7)
    sales_df = spark.range(900).withColumns(
        {"chain": lit("one"), "store": (col("id") % 7).cast("string"), "units": units}
    )
    settings = ForestSettings(trees=3, max_depth=3)
    unsharded = fit_grouped_forest(sales_df, "chain", ["id"], ["store"], settings)
    monkeypatch.setattr(grouped_forest, "ROWS_PER_SHARD", 300)
    sharded = fit_grouped_forest(sales_df, "chain", ["id"], ["store"], settings)
    assert grouped_forest._pack_shards(sharded, sales_df, settings.seed).count() == 3
    assert (
        get_query_plan(sharded.predict(sales_df, ["id"])).count(
            "FlatMapCoGroupsInArrow ("
        )
        == 1
    )
    assert_tables_equal(
        sharded.predict(sales_df, ["id"]), unsharded.predict(sales_df, ["id"])
    )
