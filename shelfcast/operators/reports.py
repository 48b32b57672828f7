"""The six standard reports over cleaned sales. Each returns its rows sorted for display."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    when,
    year,
)

from shelfcast.functions.dates import month_start
from shelfcast.functions.numeric import rounded_mean


def _sum_units_by(sales: DataFrame, *keys: str) -> DataFrame:
    return (
        sales.groupBy(*keys)
        .agg(F.sum("units").alias("total_units"))
        .orderBy(desc_nulls_last("total_units"), *map(asc_nulls_last, keys))
    )


def rows_per_year(sales: DataFrame) -> DataFrame:
    """Count rows per year. Rows without a date are counted under a null year."""
    return (
        sales.groupBy(year("sale_date").alias("year"))
        .agg(count("*").alias("n_rows"))
        .orderBy(asc_nulls_last("year"))
    )


def units_by_store(sales: DataFrame) -> DataFrame:
    """Return total units sold per store, in descending order."""
    return _sum_units_by(sales, "store")


def units_by_product(sales: DataFrame) -> DataFrame:
    """Return total units sold per category and product, in descending order."""
    return _sum_units_by(sales, "category", "product")


def monthly_units(sales: DataFrame) -> DataFrame:
    """Return total units sold per month, in chronological order."""
    return (
        sales.groupBy(month_start().alias("month_start"))
        .agg(F.sum("units").alias("total_units"))
        .orderBy(asc_nulls_last("month_start"))
    )


def quality_report(sales: DataFrame) -> DataFrame:
    """Count nulls and negative units left after cleaning. These counts are null for empty input."""

    def count_where(condition: Column) -> Column:
        return when(count("*") > 0, count_if(condition))

    return sales.agg(
        count("*").alias("n_rows"),
        *[
            count_where(col(name).isNull()).alias(f"null_{name}")
            for name in ("price", "stock", "temperature", "promo", "category")
        ],
        count_where(col("units") < 0).alias("negative_units"),
    )


def promo_effect(sales: DataFrame) -> DataFrame:
    """Return mean units sold with and without a promotion."""
    return (
        sales.filter(col("promo").isNotNull())
        .groupBy("promo")
        .agg(rounded_mean("units").alias("avg_units"), count("*").alias("n_rows"))
        .orderBy("promo")
    )


STANDARD_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rows_per_year": rows_per_year,
    "units_by_store": units_by_store,
    "units_by_product": units_by_product,
    "monthly_units": monthly_units,
    "quality_report": quality_report,
    "promo_effect": promo_effect,
}
