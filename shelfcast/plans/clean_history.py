"""Batch job that cleans raw sales history into the table used by reports and models."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfcast.config import DEFAULT_LAYOUT, DEFAULT_RULES, CleaningRules, CsvLayout
from shelfcast.operators.cleaning import clean_sales_with_counts
from shelfcast.sources.catalog import publish_table
from shelfcast.sources.csv_files import MALFORMED, read_history
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import quarantine, overwrite_parquet

AUDIT_FILE = "_audit.json"
QUARANTINE_SUFFIX = "_quarantine"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowAudit:
    """Counts of input rows, output rows, duplicates and malformed lines for a cleaning run."""

    rows_in: int
    rows_out: int
    duplicates_removed: int
    malformed_lines: int = 0


def store_clean_sales(
    raw_df: DataFrame,
    clean_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    layout: CsvLayout = DEFAULT_LAYOUT,
    malformed_lines: int = 0,
) -> RowAudit:
    """Clean raw rows and overwrite the Parquet output at `clean_path`.

    Audit metrics are observed in the write stage, which avoids an extra pass over the data and
    does not double-count retries.
    """
    observation = Observation()
    observed_df = clean_sales_with_counts(raw_df, rules).observe(
        observation, F.sum("copies").alias("rows_in"), count("*").alias("rows_out")
    )
    overwrite_parquet(
        observed_df.drop("copies").toDF(*layout.table_columns), clean_path
    )
    rows_in = observation.get["rows_in"] or 0
    rows_out = observation.get["rows_out"]
    audit = RowAudit(rows_in, rows_out, rows_in - rows_out, malformed_lines)
    Folder(raw_df.sparkSession, clean_path).write_text(
        AUDIT_FILE, json.dumps(asdict(audit))
    )
    log.info("cleaned sales stored in %s: %s", clean_path, audit)
    return audit


def clean_history(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    table: str,
    rules: CleaningRules = DEFAULT_RULES,
    layout: CsvLayout = DEFAULT_LAYOUT,
) -> RowAudit:
    """Clean a folder of CSV files into Parquet and publish the table. Raw files are not modified.

    Malformed lines are counted and quarantined in `<clean_path>_quarantine`.
    """
    if Folder(spark, raw_path).overlaps(Folder(spark, clean_path)):
        raise ValueError(
            f"the clean folder {clean_path} overlaps the raw folder {raw_path}"
        )
    lines = read_history(spark, raw_path, layout)
    is_well_formed = col(MALFORMED).isNull()
    malformed = lines.filter(~is_well_formed).select(
        "file_name", col(MALFORMED).alias("line_text")
    )
    if n_malformed := malformed.count():
        quarantine(
            malformed, clean_path.rstrip("/") + QUARANTINE_SUFFIX, malformed.columns
        )
    audit = store_clean_sales(
        lines.filter(is_well_formed), clean_path, rules, layout, n_malformed
    )
    publish_table(spark, table, clean_path)
    return audit
