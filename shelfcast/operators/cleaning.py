"""Parse and clean raw sales. The same rules apply to history, plans and deliveries.

Nothing is imputed here: fill values must come from the training period alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, nullif

from shelfcast.config import DEFAULT_RULES, CleaningRules
from shelfcast.functions.aggregates import max_by_score
from shelfcast.functions.parsing import (
    normalize_label,
    null_if_empty,
    parse_date,
    parse_flag,
    parse_number,
)
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.operators.series_groups import aggregate_within_series
from shelfcast.schema import DAY_KEY, SALES_COLUMNS

NUMERIC_FIELDS = ["price", "stock", "units", "temperature", "revenue"]


def parse_field(name: str, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return an expression that parses the named sales column from its raw string value."""
    text = col(name)
    if name == "sale_date":
        return parse_date(text, rules.date_formats)
    if name == "category":
        return normalize_label(text)
    if name == "promo":
        return parse_flag(text, rules.promo_yes, rules.promo_no)
    if name not in NUMERIC_FIELDS:
        return null_if_empty(text)
    number = parse_number(text)
    if name in rules.sentinels:
        number = nullif(number, lit(rules.sentinels[name]))
    return number.try_cast("int") if name == "units" else number


def parse_fields(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse any sales columns present. No rows are dropped, and other columns pass through."""
    sales_columns = [name for name in raw.columns if name in SALES_COLUMNS]
    return raw.withColumns({name: parse_field(name, rules) for name in sales_columns})


def has_day_key() -> Column:
    """Return a predicate checking that the parsed date, store and product are all non-null."""
    has_date, has_store, has_product = (col(name).isNotNull() for name in DAY_KEY)
    return has_date & has_store & has_product


def most_frequent_categories(parsed: DataFrame) -> DataFrame:
    """Return each product's most frequent non-null category, breaking ties by smallest value."""
    return (
        parsed.groupBy("product", "category")
        .count()
        .filter(col("product").isNotNull())
        .groupBy("product")
        .agg(max_by_score("category", col("count")).alias("category"))
    )


def deduplicate_with_counts(parsed: DataFrame) -> DataFrame:
    """Drop the category column and deduplicate parsed rows, counting occurrences in `copies`.

    The corrected category depends only on the product, so it cannot distinguish two rows.
    Dropping it keeps long pasted notes out of the shuffle.
    """
    columns = [name for name in SALES_COLUMNS if name != "category"]
    row_count = count("*").alias("copies")
    return aggregate_within_series(
        parsed.select(columns), lambda df: df.groupBy(columns).agg(row_count)
    )


def clean_sales_with_counts(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Like `clean_sales`, but include the number of raw rows per output row in `copies`."""
    parsed = parse_fields(raw, rules)
    categories = materialize_lookup(most_frequent_categories(parsed))
    cleaned = deduplicate_with_counts(parsed).join(categories, "product", "left")
    return cleaned.select(*SALES_COLUMNS, "copies")


def clean_sales(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse raw sales history, assign each product its most frequent category, and deduplicate.

    Rows are compared after parsing. Rows with the same day key but different measures are kept.
    """
    return clean_sales_with_counts(raw, rules).drop("copies")
