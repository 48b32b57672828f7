"""Shared helpers for building and reshaping report DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct


def _to_struct_array(records: Iterable[Mapping[str, object]]) -> Column:
    return array(
        *[
            struct(*[lit(value).alias(name) for name, value in record.items()])
            for record in records
        ]
    )


def aggregate_to_rows(
    df: DataFrame, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Return one row per record of aggregate expressions and literals, using a single scan.

    The rows are returned even if the input is empty.
    """
    return df.agg(_to_struct_array(records).alias("records")).select(inline("records"))


def explode_records(
    df: DataFrame, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Explode each input row into one row per record of expressions and literals."""
    return df.select(inline(_to_struct_array(records)))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from records of literal values."""
    return explode_records(spark.range(1, numPartitions=1), records)


def union_overall_and_product(overall: DataFrame, by_product: DataFrame) -> DataFrame:
    """Union the overall row (scope "all") with the rows for non-null products (scope "product")."""
    null_product = lit(None).cast("string").alias("product")
    products = by_product.filter(col("product").isNotNull())
    return overall.select(lit("all").alias("scope"), null_product, "*").unionByName(
        products.withColumn("scope", lit("product"))
    )
