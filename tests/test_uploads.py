"""Tests for the upload-to-forecast pipeline, using synthetic files and malformed lines."""

import logging

import pytest

from shelfcast.config import ForestSettings, Settings
from shelfcast.plans import files_to_forecast as whole_run
from shelfcast.plans.landing import read_records, reconcile_uploads, route_files
from shelfcast.schema import PLAN_COLUMNS, SALES_COLUMNS
from shelfcast.sources.tables import read_table
from shelfcast.sources.uploads import RawArchive, read_uploads
from tests.comparison import assert_tables_equal, run_reference_query
from tests.odd_tables import write_tables
from tests.rows import make_arrow_table, make_file_lines, table

HISTORY_HEADER = ",".join(SALES_COLUMNS)
PLAN_HEADER = ",".join(PLAN_COLUMNS)
FAST_SETTINGS = Settings(forest=ForestSettings(trees=3, max_depth=3))


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, set_option):
    set_option("spark.sql.files.maxPartitionBytes", 2000)
    files = {
        "a+b [1]/long é 100%.csv": [
            f"line {n}" if n % 9 else "" for n in range(1, 1001)
        ],
        "short.csv": ["only line"],
    }
    uploads_dir = tmp_path / "my uploads"
    for name, lines in files.items():
        (uploads_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (uploads_dir / name).write_bytes("\r\n".join(lines).encode())
    expected = [
        line for name, lines in files.items() for line in make_file_lines(name, *lines)
    ]
    assert_tables_equal(
        read_uploads(spark, str(uploads_dir)),
        make_arrow_table("landing_lines", expected),
    )


def test_files_are_archived_by_kind_and_never_overwritten(spark, tmp_path):
    files = {
        "history": make_file_lines(
            "a.csv", "\ufeff" + HISTORY_HEADER, " first ", None, ""
        ),
        "scoring": make_file_lines("b.csv", PLAN_HEADER, "plan"),
        "rejected": make_file_lines("c.csv", "notes"),
    }
    route_files(table(spark, "landing_lines", sum(files.values(), [])), str(tmp_path))
    changed, new = (
        make_file_lines(name, HISTORY_HEADER, "second") for name in ("a.csv", "d.csv")
    )
    route_files(table(spark, "landing_lines", changed + new), str(tmp_path))

    files["history"] += new
    for kind, lines in files.items():
        archived_df = RawArchive(spark, str(tmp_path)).read(kind)
        assert_tables_equal(archived_df, make_arrow_table("landing_lines", lines))


def test_conflicting_upload_is_logged_archived_once_and_reconciled(
    spark, tmp_path, caplog
):
    def make_upload(*units: int):
        rows = [
            f"one,2024-01-0{n},north,tea,,2,0,9,{u},20," for n, u in enumerate(units, 1)
        ]
        return table(
            spark, "landing_lines", make_file_lines("a.csv", HISTORY_HEADER, *rows)
        )

    raw_dir = str(tmp_path / "raw")
    assert [route_files(make_upload(1, 2), raw_dir).first().kind for _ in range(2)] == [
        "history"
    ] * 2
    assert route_files(make_upload(1, 5, 3), raw_dir).first()[:3] == (
        "a.csv",
        "conflict",
        4,
    )
    assert "1 changed uploads" in caplog.text

    original, reupload = sorted(
        reconcile_uploads(make_upload(1, 5, 3), str(tmp_path)).collect()
    )
    assert tuple(original) == ("a.csv", 2, 0, 0, 1, 1, 0) and reupload[1:] == (
        3,
        0,
        0,
        1,
        1,
        1,
    )
    conflicts = spark.read.parquet(str(tmp_path / "conflicts")).collect()
    assert {
        (row.file_name, row.line_no, row.units, row.other_file) for row in conflicts
    } == {
        ("a.csv", 3, 2, reupload.file_name),
        (reupload.file_name, 3, 5, "a.csv"),
    }


def test_malformed_lines_are_quarantined_once(spark, tmp_path):
    lines = make_file_lines(
        "a.csv", HISTORY_HEADER, "," * 10, "cut,short", HISTORY_HEADER, ""
    )
    for _ in range(2):
        read_records(table(spark, "landing_lines", lines), "history", str(tmp_path))
    assert_tables_equal(
        spark.read.parquet(str(tmp_path)), make_arrow_table("landing_lines", lines[2:3])
    )


def test_pipeline_resumed_at_each_stage_matches_uninterrupted_run(
    spark, tmp_path, odd_dir, table_name, monkeypatch
):
    def interrupt(*_args: object) -> None:
        raise InterruptedError

    def fail_on_rerun(*_args: object) -> None:
        pytest.fail("a finished stage ran again")

    lines = read_table(spark, odd_dir, "landing_lines")
    root = tmp_path / "stopped"
    expected = whole_run.run_forecast_pipeline(
        lines, str(tmp_path / "unbroken"), table_name, FAST_SETTINGS
    )

    stages = [
        "store_clean_sales",
        "run_reports",
        "train_and_evaluate",
        "store_forecasts",
    ]
    for n_completed, stage in enumerate(stages):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(whole_run, stage, interrupt)
            whole_run.run_forecast_pipeline(lines, str(root), table_name, FAST_SETTINGS)
        for completed_stage in stages[:n_completed]:
            monkeypatch.setattr(whole_run, completed_stage, fail_on_rerun)

    assert_tables_equal(
        whole_run.run_forecast_pipeline(lines, str(root), table_name, FAST_SETTINGS),
        expected,
    )
    for output in (
        "quarantine/history",
        "reports/promo_effect",
        "model/errors",
        "predictions",
    ):
        assert list((root / output).glob("part-*"))


def test_pipeline_scores_initial_and_new_plans_without_retraining(
    spark, tmp_path, odd_dir, table_name, caplog
):
    def get_well_formed_rows(query_name: str) -> list[dict]:
        return [
            row
            for row in run_reference_query(odd_dir, query_name).to_pylist()
            if not row["malformed"]
        ]

    raw_dir = write_tables(
        tmp_path / "raw", {"history_raw": get_well_formed_rows("read_history_csv")}
    )
    sales = run_reference_query(raw_dir, "clean_sales")
    plans = get_well_formed_rows("read_scoring_csv")
    typed_tables = {"daily_sales": sales.to_pylist(), "scoring_raw": plans}
    typed_dir = write_tables(tmp_path / "typed", typed_tables)
    expected_inputs = run_reference_query(typed_dir, "scoring_set_job").drop_columns(
        "sale_date"
    )

    lines = read_table(spark, odd_dir, "landing_lines")
    root = str(tmp_path / "run")
    scored_df = whole_run.run_forecast_pipeline(lines, root, table_name, FAST_SETTINGS)
    assert_tables_equal(spark.table(table_name), sales)
    assert_tables_equal(scored_df.select(expected_inputs.column_names), expected_inputs)

    new_plan_lines = make_file_lines(
        "later.csv", PLAN_HEADER, "one,2027-02-01,north,tea,,2,0,9,20"
    )
    with caplog.at_level(logging.INFO, "shelfcast"):
        scored_df = whole_run.run_forecast_pipeline(
            table(spark, "landing_lines", new_plan_lines),
            root,
            table_name,
            FAST_SETTINGS,
        )
    assert "stage train is up to date" in caplog.messages
    assert scored_df.count() == len(plans) + 1
