"""End-to-end tests for the cleaning, report and forecast-file jobs. All rows are synthetic."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from shelfcast.config import CsvLayout
from shelfcast.plans.clean_history import AUDIT_FILE, RowAudit, clean_history
from shelfcast.plans.sales_reports import ReportError, run_reports
from shelfcast.schema import PORTUGUESE_HEADERS, SALES_COLUMNS
from shelfcast.sources.catalog import publish_table
from shelfcast.sources.tables import read_table, overwrite_parquet, table_path

HEADER = ",".join(SALES_COLUMNS)
RECORD = 'one,2024-01-02,north,tea,"Hot, ""strong""",2.50,sim,9999,3,20,7.5'
REFORMATTED_RECORD = "one,02/01/2024,north,tea,,2.5, 1,,3.0,2e1,7.50"
REVISED_RECORD = "one,2024-01-02,north,tea,,2.5,1,,4,20,7.5"
CLEANED_ROW = (
    "one",
    date(2024, 1, 2),
    "north",
    "tea",
    'hot, "strong"',
    2.5,
    1,
    None,
    3,
    20.0,
    7.5,
)


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path.parent)


def read_csv_rows(folder: Path) -> list[dict]:
    parts = sorted(folder.glob("part-*.csv"))
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text("utf-8").splitlines())
    ]


def stringify_rows(rows: list[dict]) -> list[dict]:
    return [
        {name: "" if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]


def test_clean_history_publishes_table_and_overwrites_on_rerun(
    spark, tmp_path, table_name
):
    raw_dir = tmp_path / "raw"
    clean_dir = tmp_path / "clean"
    write_lines(raw_dir / "a.csv", "\ufeff" + HEADER, RECORD, RECORD)
    write_lines(raw_dir / "b.csv", HEADER, REFORMATTED_RECORD)
    files_before = {path: path.read_bytes() for path in raw_dir.iterdir()}

    assert clean_history(spark, str(raw_dir), str(clean_dir), table_name) == RowAudit(
        3, 1, 2
    )
    assert [tuple(row) for row in spark.table(table_name).collect()] == [CLEANED_ROW]
    assert {path: path.read_bytes() for path in raw_dir.iterdir()} == files_before

    write_lines(raw_dir / "c.csv", HEADER, REVISED_RECORD)
    write_lines(clean_dir / "part-of-a-stopped-run.parquet", "cut short")
    clean_history(spark, str(raw_dir), str(clean_dir), table_name)
    assert sorted(row.units for row in spark.table(table_name).collect()) == [3, 4]
    assert RowAudit(**json.loads((clean_dir / AUDIT_FILE).read_text())) == RowAudit(
        4, 2, 2
    )


def test_reads_portuguese_headers_and_publishes_them_as_column_names(
    spark, tmp_path, table_name
):
    header = ",".join(PORTUGUESE_HEADERS[name] for name in SALES_COLUMNS)
    raw_dir = write_lines(tmp_path / "raw" / "a.csv", header, RECORD)
    layout = CsvLayout("pt", own_names=True)
    clean_history(spark, raw_dir, str(tmp_path / "clean"), table_name, layout=layout)
    assert [tuple(row) for row in spark.table(table_name).collect()] == [CLEANED_ROW]
    assert tuple(spark.sql(f"SELECT loja, preco FROM {table_name}").first()) == (
        "north",
        2.5,
    )


def test_swapped_columns_fail_without_modifying_table(spark, tmp_path, table_name):
    raw_dir = write_lines(tmp_path / "raw" / "a.csv", HEADER, RECORD)
    clean_dir = str(tmp_path / "clean")
    clean_history(spark, raw_dir, clean_dir, table_name)
    write_lines(
        tmp_path / "raw" / "b.csv", HEADER.replace("stock,units", "units,stock"), RECORD
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        clean_history(spark, raw_dir, clean_dir, table_name)
    assert [tuple(row) for row in spark.read.parquet(clean_dir).collect()] == [
        CLEANED_ROW
    ]


def test_publish_does_not_replace_managed_table(spark, small_dir):
    spark.range(1).write.saveAsTable("managed_by_spark")
    with pytest.raises(ValueError, match="not an external table"):
        publish_table(spark, "managed_by_spark", table_path(small_dir, "daily_sales"))
    assert spark.table("managed_by_spark").count() == 1


def test_error_identifies_failed_report(spark, tmp_path, small_dir, table_name):
    overwrite_parquet(
        read_table(spark, small_dir, "daily_sales").drop("store"), str(tmp_path / "in")
    )
    publish_table(spark, table_name, str(tmp_path / "in"))
    with pytest.raises(ReportError, match="report units_by_store failed"):
        run_reports(spark, table_name, str(tmp_path / "reports"))
