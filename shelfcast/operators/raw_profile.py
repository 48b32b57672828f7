"""Data quality profiling of the raw sales history and the effects of cleaning it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.config import DAY_FIRST_DATE, DEFAULT_RULES, CleaningRules
from shelfcast.functions.aggregates import max_by_score
from shelfcast.functions.parsing import (
    is_blank,
    normalize_label,
    null_if_empty,
    parse_date,
    parse_number,
)
from shelfcast.operators.cleaning import (
    NUMERIC_FIELDS,
    deduplicate_with_counts,
    parse_fields,
    parse_field,
)
from shelfcast.operators.series_groups import aggregate_within_series
from shelfcast.operators.summaries import aggregate_to_rows
from shelfcast.schema import SALES_COLUMNS, SERIES_KEY

_NULL_CHECK_COLUMNS = ["category", "price", "promo", "stock", "temperature", "revenue"]
_PARSED_FIELDS = ["sale_date", "promo", *NUMERIC_FIELDS]

# 2^14 HyperLogLog registers give a standard error of 0.8%, a sixth of the documented 5% tolerance.
_REGISTERS_LOG2 = 14


def _is_sentinel(field: str, number: Column, rules: CleaningRules) -> Column:
    if field not in rules.sentinels:
        return lit(False)
    return number.eqNullSafe(rules.sentinels[field])


def defect_profile(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the count and fraction of raw rows with each known defect type."""
    promo_values = [*rules.promo_yes, *rules.promo_no]
    promo_words = [value.lower() for value in promo_values if not value.isdigit()]
    defect_checks = {
        "date_day_first": parse_date(col("sale_date"), [DAY_FIRST_DATE]).isNotNull(),
        "date_unusable": parse_date(col("sale_date"), rules.date_formats).isNull(),
        **{
            f"{field}_sentinel": _is_sentinel(field, parse_number(col(field)), rules)
            for field in rules.sentinels
        },
        "promo_word": normalize_label(col("promo")).isin(promo_words),
        "category_untidy": normalize_label(col("category")) != col("category"),
        **{f"{field}_missing": is_blank(col(field)) for field in _NULL_CHECK_COLUMNS},
    }
    return aggregate_to_rows(
        raw.withColumns(defect_checks),
        [
            {
                "defect": name,
                "n_rows": count_if(name),
                "share": try_divide(count_if(name), count("*")),
            }
            for name in defect_checks
        ],
    )


def value_ranges(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return each numeric field's range and its missing, sentinel, valid and unparseable counts."""

    def build_field_stats(field: str) -> dict[str, object]:
        number = col(f"{field}_number")
        is_missing = col(f"{field}_missing")
        is_sentinel = _is_sentinel(field, number, rules)
        valid_value = when(~is_sentinel, number)
        return {
            "field": field,
            "n_missing": count_if(is_missing),
            "n_sentinel": count_if(is_sentinel),
            "n_valid": count(valid_value),
            "n_unreadable": count_if(number.isNull() & ~is_missing),
            "min_value": F.min(valid_value),
            "max_value": F.max(valid_value),
        }

    parsed = raw.select(
        *[
            parse_number(col(field)).alias(f"{field}_number")
            for field in NUMERIC_FIELDS
        ],
        *[is_blank(col(field)).alias(f"{field}_missing") for field in NUMERIC_FIELDS],
    )
    return aggregate_to_rows(parsed, map(build_field_stats, NUMERIC_FIELDS))


def category_dictionary(raw: DataFrame) -> DataFrame:
    """Return each product's most frequent category, with label consistency metrics."""
    labelled_count = when(col("category").isNotNull(), col("count")).otherwise(0)
    return (
        parse_fields(raw.select("product", "category"))
        .filter(col("product").isNotNull())
        .groupBy("product", "category")
        .count()
        .groupBy("product")
        .agg(
            max_by_score("category", col("count")).alias("category"),
            F.sum("count").alias("n_rows"),
            F.sum(labelled_count).alias("n_labelled"),
            F.max(labelled_count).alias("n_agreeing"),
            count("category").alias("n_categories"),
        )
        .withColumn("consistent", col("n_categories") == 1)
    )


def duplicate_profile(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile raw and clean row counts, separating exact from post-cleaning duplicates."""
    raw_values = raw.select(
        *[null_if_empty(col(name)).alias(name) for name in SALES_COLUMNS]
    )
    duplicate_group_size = when(col("count") > 1, col("count"))

    def count_duplicates(df: DataFrame) -> DataFrame:
        # Store and product are already clean. Parsing them again would cause a second shuffle.
        key_aliases = {name: f"_{name}" for name in SERIES_KEY}
        raw_counts = df.groupBy(SALES_COLUMNS).count().withColumnsRenamed(key_aliases)
        return (
            parse_fields(raw_counts, rules)
            .groupBy(raw_counts.drop("category", "count").columns)
            .agg(
                F.sum("count").alias("rows_in"),
                count(duplicate_group_size).alias("n_groups"),
                F.sum(duplicate_group_size).alias("n_rows_involved"),
                F.max(duplicate_group_size).alias("largest_group"),
            )
        )

    duplicate_counts = aggregate_within_series(raw_values, count_duplicates)
    return (
        duplicate_counts.agg(
            F.sum("rows_in").alias("rows_in"),
            F.sum("n_groups").alias("n_groups"),
            F.sum("n_rows_involved").alias("n_rows_involved"),
            F.max("largest_group").alias("largest_group"),
            count("*").alias("rows_out"),
        )
        .fillna(0)
        .withColumn("duplicates_removed", col("rows_in") - col("rows_out"))
        .withColumn("removed_verbatim", col("n_rows_involved") - col("n_groups"))
        .withColumn(
            "removed_respelled", col("duplicates_removed") - col("removed_verbatim")
        )
    )


def find_nullified_values(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find raw values that cleaning converts to null, to help detect new formats and sentinels."""
    unparsed = raw.select(
        parse_field("store").alias("store"),
        *[
            when(parse_field(field, rules).isNull(), col(field)).alias(field)
            for field in _PARSED_FIELDS
        ],
    )
    is_sentinel = lit(False)
    for field in rules.sentinels:
        is_field = col("field") == field
        is_sentinel |= is_field & _is_sentinel(
            field, parse_number(col("raw_value")), rules
        )
    reason = when(is_sentinel, "sentinel").otherwise("unreadable")
    return (
        unparsed.unpivot("store", _PARSED_FIELDS, "field", "raw_value")
        .filter(~is_blank(col("raw_value")))
        .groupBy("field", "raw_value")
        .agg(count("*").alias("n_rows"), count_distinct("store").alias("n_stores"))
        .select("field", "raw_value", reason.alias("reason"), "n_rows", "n_stores")
    )


def store_units(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return total units per store before and after deduplication."""
    return (
        deduplicate_with_counts(parse_fields(raw, rules))
        .groupBy("store")
        .agg(
            count("*").alias("n_rows"),
            F.sum("units").alias("total_units"),
            F.sum(col("units") * col("copies")).alias("raw_units"),
        )
        .orderBy(desc_nulls_last("total_units"), asc_nulls_last("store"))
    )


def approx_active_series(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct counts of active stores, products and series per month, to within 5%.

    The row with a null month covers all months and merges their HyperLogLog sketches.
    """
    sketch_keys = {
        "approx_stores": xxhash64("store"),
        "approx_products": xxhash64("product"),
        "approx_series": xxhash64("store", "product"),
    }
    month = trunc(parse_date(col("sale_date"), rules.date_formats), "month")
    monthly_sketches = (
        raw.filter((col("store") != "") & (col("product") != ""))
        .groupBy(month.alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            *[
                hll_sketch_agg(key, _REGISTERS_LOG2).alias(name)
                for name, key in sketch_keys.items()
            ],
        )
        .filter(col("month_start").isNotNull())
    )
    return monthly_sketches.rollup("month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_keys],
    )
