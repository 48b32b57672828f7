"""Process the stores' end-of-day sales feed, where later deliveries supersede earlier ones."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct

from shelfcast.config import DEFAULT_RULES, CleaningRules
from shelfcast.operators.cleaning import has_day_key, parse_field
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.schema import DAY_KEY

ARRIVAL_ORDER = ["received_at", "delivery_id"]


def get_invalid_deliveries(
    feed: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the unmodified raw deliveries whose date, store or product cannot be parsed."""
    invalid_date, invalid_store, invalid_product = (
        parse_field(name, rules).isNull() for name in DAY_KEY
    )
    return feed.filter(invalid_date | invalid_store | invalid_product)


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest parsed delivery per series and day as a whole record, including nulls.

    `n_deliveries` counts the deliveries per key. Existing counts are summed, so an earlier
    result can be merged with new deliveries by calling this again.
    """
    value_columns = [
        name
        for name in deliveries.columns
        if name not in (*DAY_KEY, *ARRIVAL_ORDER, "n_deliveries")
    ]
    delivery_count = (
        col("n_deliveries") if "n_deliveries" in deliveries.columns else lit(1)
    )
    return (
        deliveries.filter(has_day_key())
        .groupBy(DAY_KEY)
        .agg(
            F.max(struct(*ARRIVAL_ORDER, *value_columns)).alias("latest"),
            F.sum(delivery_count).alias("n_deliveries"),
        )
        .select(*DAY_KEY, "latest.*", "n_deliveries")
    )


def with_known_categories(deliveries: DataFrame, categories: DataFrame) -> DataFrame:
    """Look up each parsed delivery's category by product; new products keep their own."""
    category_lookup = categories.withColumnRenamed("category", "known_category")
    return (
        deliveries.join(category_lookup, "product", "left")
        .withColumn("category", coalesce("known_category", "category"))
        .select(deliveries.columns)
    )


def build_day_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that semi-joins stored rows to `keys`, which must include `sale_date`.

    The distinct dates are few enough to collect, and are pushed down to the scan to skip files.
    """
    distinct_keys = materialize_lookup(keys.distinct())
    (dates,) = distinct_keys.agg(collect_set("sale_date")).first()
    return lambda df: df.filter(col("sale_date").isin(dates)).join(
        distinct_keys, keys.columns, "semi"
    )
