"""Generate a small synthetic dataset with many edge-case rows.

The data is skewed: a third of each table's rows belong to one series, many on a single day.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from shelfcast.schema import PLAN_COLUMNS, SALES_COLUMNS
from shelfcast.sources.tables import TABLE_SCHEMAS, table_path
from tests.rows import make_arrow_table, make_file_lines

STORES = ["north", "North", " north", "süd", "😀", "～", "", None]
PRODUCTS = ["tea", "tea ", "a,b", 'say "hi"', "", None]
CATEGORIES = [
    "drinks",
    " DRINKS\t",
    "Crêpes",
    "CRÊPES",
    "home, garden",
    "x" * 5000,
    " ",
    "",
    None,
]
NUMBER_TEXTS = [
    *[
        "12",
        " 12\t",
        "12.0",
        "12.7",
        "-3.9",
        "+5",
        ".5",
        "5.",
        "1e2",
        "1.2E+1",
        "0",
        "-0",
        "007",
    ],
    *[
        "-99",
        "-99.00",
        "-9.9e1",
        "9999",
        "9999.0",
        "2147483647.9",
        "2147483648",
        "1e999",
    ],
    *[
        "1,5",
        "NaN",
        "inf",
        "-Infinity",
        "0x1p3",
        "1d",
        "2f",
        "1_000",
        "1e",
        "1 2",
        "١٢",
        ".",
    ],
    *["\xa012", "12\x01", "\x0112", "12\n", "NA", " ", "", None],
]
PROMO_TEXTS = ["0", "1", " Sim", "NAO\t", "não", "1.0", "yes", " ", "", None]
EDGE_CASE_DATE_TEXTS = [
    *["2025-02-29", "31/04/2025", "2025-1-5", "5/1/2025", "20250105", " 2025-01-05"],
    *[
        "2025-01-05 10:00",
        "2025-01-05\n",
        "0000-01-01",
        "1999-12-31",
        "29/02/2024",
        "",
        None,
    ],
]
EDGE_CASE_DATES = [
    None,
    date(1899, 12, 31),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2027, 1, 2),
]
MEASURES = [1.5, 2.25, 7.0, 12.0, 30.5, 0.0, -1.0, math.nan, math.inf, -math.inf, None]
FORECASTS = [
    0.125,
    1.015,
    2.675,
    8.5,
    19.75,
    1e6,
    -0.004,
    -3.0,
    math.nan,
    math.inf,
    None,
]
MALFORMED_LINES = [
    "a,b",
    "a;b;c",
    '"open,' + "," * 9,
    'x"y' + "," * 10,
    '"a"b' + "," * 10,
    " ",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    history = [_random_raw_row(rng, date(2024, 1, 1), 1096) for _ in range(400)]
    near_duplicates = [
        {**row, "category": "Other", "promo": f" {row['promo']}"}
        for row in history[:20]
    ]
    plans = [_random_raw_row(rng, date(2027, 1, 1), 12) for _ in range(300)]
    forecasts = [_random_forecast(rng) for _ in range(500)]
    sales = [_random_sale(rng, date(2024, 1, 1), 1096) for _ in range(1500)]
    sales += [_random_sale(rng, date(2026, 6, 25), 12) for _ in range(500)]
    sales += [_random_sale(rng, date(2026, 12, 22), 10) for _ in range(300)]
    return {
        "history_raw": history + history[:30] + history[:1] * 200 + near_duplicates,
        "daily_sales": list({repr(row): row for row in sales}.values()),
        "scoring_raw": [
            *plans,
            *plans[:10],
            *[{**row, "store": "new"} for row in plans[:10]],
        ],
        "sales_feed": [
            _random_delivery(rng, delivery_id)
            for delivery_id in rng.sample(range(1000), 400)
        ],
        "forecast_log": forecasts + forecasts[:20],
        "landing_lines": _random_uploads(rng),
    }


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], n_files: int = 3
) -> str:
    """Write each table to `data_dir` as `n_files` Parquet files. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True)
        for part in range(n_files):
            rows = tables.get(name, [])[part::n_files]
            pq.write_table(make_arrow_table(name, rows), path / f"part-{part}.parquet")
    return str(data_dir)


def _random_key(rng: random.Random, start_date: date, n_days: int) -> dict:
    is_hot_key = rng.random() < 1 / 3
    offset = 5 if is_hot_key and rng.random() < 0.4 else rng.randrange(n_days)
    return {
        "dataset_id": rng.choice(["one", "one", "two", "", None]),
        "sale_date": (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.05
            else start_date + timedelta(offset)
        ),
        "store": "north" if is_hot_key else rng.choice(STORES),
        "product": "tea" if is_hot_key else rng.choice(PRODUCTS),
    }


def _random_raw_row(rng: random.Random, start_date: date, n_days: int) -> dict:
    key = _random_key(rng, start_date, n_days)
    day = key["sale_date"] or start_date
    date_texts = [
        f"{day}",
        f"{day}",
        f"{day}",
        f"{day:%d/%m/%Y}",
        rng.choice(EDGE_CASE_DATE_TEXTS),
    ]
    numeric_columns = ["price", "stock", "units", "temperature", "revenue"]
    return {
        **key,
        "sale_date": rng.choice(date_texts),
        "category": rng.choice(CATEGORIES),
        "promo": rng.choice(PROMO_TEXTS),
        **{name: rng.choice(NUMBER_TEXTS) for name in numeric_columns},
    }


def _random_sale(rng: random.Random, start_date: date, n_days: int) -> dict:
    return {
        **_random_key(rng, start_date, n_days),
        "category": rng.choice(["drinks", "drinks", "Drinks", "", None]),
        "promo": rng.choice([0, 0, 1, 1, 2, None]),
        "units": rng.choice([None, 0, -4, *range(40)]),
        **{
            name: rng.choice(MEASURES)
            for name in ("price", "stock", "temperature", "revenue")
        },
    }


def _random_delivery(rng: random.Random, delivery_id: int) -> dict:
    received_at = datetime(2027, 1, 1, tzinfo=UTC) + timedelta(
        minutes=425 * rng.randrange(20)
    )
    row = _random_raw_row(rng, date(2026, 12, 22), 15)
    return {"delivery_id": delivery_id, "received_at": received_at, **row}


def _random_forecast(rng: random.Random) -> dict:
    return {
        "issued_on": rng.choice(
            [date(2026, 5, 31), date(2026, 6, 15), date(2026, 6, 30)]
        ),
        **_random_key(rng, date(2026, 6, 25), 12),
        "predicted_units": rng.choice([rng.uniform(0, 40), rng.choice(FORECASTS)]),
    }


def _random_uploads(rng: random.Random) -> list[dict]:
    def format_csv_field(text: str | None) -> str:
        text = (text or "").replace("\n", "")
        needs_quotes = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def make_upload(
        file_name: str, columns: list[str], start_date: date, bom: str = ""
    ) -> list[dict]:
        header = ",".join(columns)
        rows = [_random_raw_row(rng, start_date, 1000) for _ in range(150)]
        records = [
            ",".join(format_csv_field(row[column]) for column in columns)
            for row in rows
        ]
        edge_case_lines = [
            *MALFORMED_LINES,
            header,
            bom + header,
            "",
            None,
            "," * (len(columns) - 1),
        ]
        return make_file_lines(
            file_name, bom + header, *records, records[0], *edge_case_lines
        )

    history_start = date(2024, 1, 1)
    plan_start = date(2027, 1, 1)
    return [
        *make_upload("in/a [1].csv", SALES_COLUMNS, history_start),
        *make_upload("in/scoring.csv", SALES_COLUMNS, history_start, bom="\ufeff"),
        *make_upload("in/swapped.csv", SALES_COLUMNS[::-1], history_start),
        *make_upload("in/headless.csv", SALES_COLUMNS, history_start)[1:],
        *make_upload("in/plan.csv", PLAN_COLUMNS[::-1], plan_start, bom="\ufeff"),
        *make_upload("in/history.csv", ["revenue", *PLAN_COLUMNS], plan_start),
        *make_upload("in/twice.csv", [*PLAN_COLUMNS, "store"], plan_start),
        *make_file_lines("in/bare.csv", ",".join(SALES_COLUMNS)),
        *make_file_lines("in/notes.txt", None, "é" * 20_000),
    ]
