"""CLI tests using a synthetic retailer with Portuguese headers and custom split dates."""

import csv
import json
import os
import shutil
from pathlib import Path

import pytest

from shelfcast.cli import main
from shelfcast.config import DEFAULT_SETTINGS, Settings
from shelfcast.schema import PORTUGUESE_HEADERS, SALES_COLUMNS
from shelfcast.sources.tables import read_sales, table_path
from tests.comparison import assert_tables_equal, run_reference_query
from tests.rows import make_sale

SETTINGS = """
layout = { language = "pt", own_names = true }
forest = { trees = 5, max_depth = 6, inputs_per_split = 9 }

[splits]
train = [2024-01-01, 2024-06-30]
validation = [2024-07-01, 2024-07-10]
test = [2024-07-11, 2024-07-18]
"""
# Synthetic lines with too few fields, too many fields and semicolon delimiters, respectively.
MALFORMED_LINES = [
    "chain,2024-01-05,north,tea",
    "chain,2024-01-05,north,tea,drinks,1,5,0,10,3,20,4.5",
    "chain;2024-01-05;north;tea;drinks;2;0;10;3;20;6",
]


def run_cli(*args: object, **options: object) -> None:
    main([*map(str, args), *[f"--{name}={value}" for name, value in options.items()]])


def write_export(path: Path, columns: list[str], day_offsets: range) -> None:
    rows = [
        make_sale(n, 10 + 20 * (n % 2), promo=n % 2, price=2.0 - n % 2)
        for n in day_offsets
    ]
    path.parent.mkdir(parents=True)
    with path.open("w", newline="") as csv_file:
        csv.writer(csv_file).writerow(PORTUGUESE_HEADERS[name] for name in columns)
        csv.DictWriter(csv_file, columns, extrasaction="ignore").writerows(rows)


def read_forecasts(folder: Path) -> dict[str, float]:
    readers = [
        csv.DictReader(path.read_text().splitlines()) for path in folder.glob("*.csv")
    ]
    return {
        row["data"]: float(row["quantidade_prevista"])
        for reader in readers
        for row in reader
    }


def test_reconcile_counts_overlapping_days_across_uploads(spark, tmp_path, capsys):
    write_export(tmp_path / "uploads" / "a" / "first.csv", SALES_COLUMNS, range(5))
    write_export(
        tmp_path / "uploads" / "b" / "again.csv", SALES_COLUMNS[::-1], range(3, 9)
    )
    (tmp_path / "settings.toml").write_text(SETTINGS)
    settings_arg = f"--settings={tmp_path / 'settings.toml'}"
    run_cli(
        settings_arg, "reconcile", uploads=tmp_path / "uploads", root=tmp_path / "root"
    )
    assert "|b/again.csv|6|0|0|2|0|4|" in capsys.readouterr().out.replace(" ", "")


def test_revisions_shows_point_in_time_snapshot(spark, tmp_path, small_dir, capsys):
    feed_path = table_path(small_dir, "sales_feed")
    run_cli(
        "--show=9999",
        "revisions",
        feed=feed_path,
        root=tmp_path,
        moment="2027-01-10T00:00+00:00",
    )
    stdout = capsys.readouterr().out
    assert "|2027-01-05|" in stdout and "|2027-01-20|" not in stdout


def test_merge_writes_upserted_sales(spark, tmp_path, small_dir):
    sales_path, feed_path = (
        table_path(small_dir, name) for name in ("daily_sales", "sales_feed")
    )
    run_cli(
        "merge",
        sales=sales_path,
        feed=feed_path,
        merged=tmp_path / "merged",
        quarantine=tmp_path / "bad",
    )
    expected = run_reference_query(small_dir, "upsert_sales_feed").drop_columns(
        "outcome"
    )
    assert_tables_equal(read_sales(spark, str(tmp_path / "merged")), expected)


def test_follow_reports_missing_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="trends needs --sales"):
        run_cli("follow", "trends", inbox=tmp_path / "inbox", root=tmp_path / "root")


def test_omitted_settings_use_defaults():
    assert Settings.from_toml("") == DEFAULT_SETTINGS


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("forests.trees = 3", "unknown settings: forests"),
        ("forest.tree = 3", "'tree'"),
        ("forest.trees = 0", "at least one tree"),
        ("forest.inputs_per_split = 0", "at least one input"),
        ("layout.language = 'xx'", "language must be one of"),
        ("splits.train = [2024-01-01, 2026-01-01]", "without overlap"),
    ],
)
def test_rejects_invalid_settings_before_running_job(tmp_path, capsys, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit):
        run_cli(
            f"--settings={tmp_path / 'settings.toml'}",
            "train",
            sales="unused",
            model="unused",
        )
    assert complaint in capsys.readouterr().err
