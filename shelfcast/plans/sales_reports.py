"""Batch job that writes the six standard reports from the catalog table, one CSV folder each."""

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from shelfcast.config import DEFAULT_LAYOUT, CsvLayout
from shelfcast.operators.ordering import add_row_numbers
from shelfcast.operators.reports import STANDARD_REPORTS
from shelfcast.operators.summaries import create_literal_df
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.tables import select_sales_columns

_SEPARATOR = " | "


class ReportError(RuntimeError):
    """A report could not be computed or written."""


def run_reports(
    spark: SparkSession,
    table: str,
    reports_path: str,
    layout: CsvLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write each report to `reports_path/<report>`, preserving its row order.

    Returns a printable listing of all reports: `report`, `row_no` and `row_text`. Row 0 is the
    header.
    """

    def run_report(name: str) -> DataFrame:
        try:
            report = STANDARD_REPORTS[name](
                select_sales_columns(spark.table(table), layout)
            )
            header = layout.report_header(name, report.columns)
            numbered = add_row_numbers(report, "row_no")
            write_csv(
                numbered.drop("row_no").toDF(*header),
                posixpath.join(reports_path, name),
            )
        except Exception as error:
            raise ReportError(f"report {name} failed: {error}") from error
        row_text = concat_ws(
            _SEPARATOR, *[_format_as_text(*column) for column in report.dtypes]
        )
        rows = numbered.select(lit(name), "row_no", row_text)
        return _build_listing(spark, name, [header], first_row_no=0).union(rows)

    return reduce(
        DataFrame.union, run_concurrently(spark, run_report, STANDARD_REPORTS)
    )


def list_columns(spark: SparkSession, table: str) -> DataFrame:
    """Return the table's column names and types from the catalog as a listing named "columns"."""
    columns = [
        (column.name, column.dataType) for column in spark.catalog.listColumns(table)
    ]
    return _build_listing(spark, "columns", columns, first_row_no=1)


def _build_listing(
    spark: SparkSession,
    report_name: str,
    rows: Sequence[Sequence[str]],
    first_row_no: int,
) -> DataFrame:
    records = [
        {
            "report": report_name,
            "row_no": lit(row_no).cast("long"),
            "row_text": _SEPARATOR.join(row),
        }
        for row_no, row in enumerate(rows, first_row_no)
    ]
    return create_literal_df(spark, records)


def _format_as_text(name: str, data_type: str) -> Column:
    value = col(name).cast("decimal(38,2)") if data_type == "double" else col(name)
    return coalesce(value.cast("string"), lit(""))
