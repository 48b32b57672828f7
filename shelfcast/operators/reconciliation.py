"""Row-level reconciliation of history files with overlapping dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, nullif, struct, when

from shelfcast.operators.cleaning import has_day_key
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.schema import DAY_KEY, SALES_COLUMNS

FINDINGS = ("malformed", "no_key", "copied", "conflicting", "only_here")


def compare_files(records: DataFrame) -> DataFrame:
    """Label each parsed record with a `finding`, the first of `FINDINGS` that applies.

    A record is "copied" if another file has the same values, ignoring category, and "conflicting"
    if another only matches its date, store and product; `other_file` names a file with that key.
    To avoid pairwise comparisons, a value counts as shared if its min and max file names differ.
    """
    compared_values = struct(*[name for name in SALES_COLUMNS if name != "category"])
    keyed = records.withColumns({"day": struct(*DAY_KEY), "figures": compared_values})

    def find_cross_file_keys(key: str, output_col: str) -> DataFrame:
        file_range = struct(
            F.min("file_name").alias("first"), F.max("file_name").alias("last")
        )
        files = (
            keyed.filter(has_day_key()).groupBy(key).agg(file_range.alias(output_col))
        )
        return materialize_lookup(
            files.filter(col(output_col)["first"] != col(output_col)["last"])
        )

    same_day = col("same_day")
    other_file = coalesce(nullif(same_day["first"], "file_name"), same_day["last"])
    finding = (
        when(col("malformed"), "malformed")
        .when(~has_day_key(), "no_key")
        .when(col("same_figures").isNotNull(), "copied")
        .when(same_day.isNotNull(), "conflicting")
        .otherwise("only_here")
    )
    return (
        keyed.join(find_cross_file_keys("figures", "same_figures"), "figures", "left")
        .join(find_cross_file_keys("day", "same_day"), "day", "left")
        .select(
            *records.columns, finding.alias("finding"), other_file.alias("other_file")
        )
    )


def count_findings_per_file(files: DataFrame, findings: DataFrame) -> DataFrame:
    """Count records by finding for each `file_name`, including files with no records."""

    def count_finding(finding: str) -> Column:
        return count_if(col("finding") == finding).alias(f"n_{finding}")

    by_file = findings.groupBy("file_name")
    counts = by_file.agg(count("*").alias("n_rows"), *map(count_finding, FINDINGS))
    return files.join(counts, "file_name", "left").fillna(0)
