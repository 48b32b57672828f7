"""Tests for column functions, using synthetic edge-case strings and numbers."""

import csv
import itertools
import math
import re
from collections.abc import Callable, Iterable
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, transform

from shelfcast.config import CleaningRules
from shelfcast.functions.csv_text import field_text, split_fields
from shelfcast.functions.dates import calendar_features
from shelfcast.functions.numeric import clip_negative, round_hundredths, rounded_mean
from shelfcast.functions.parsing import parse_number
from shelfcast.operators.cleaning import parse_fields
from tests.rows import make_sale, table


def apply_column_function(
    spark, function: Callable[[Column], Column], values: Iterable
) -> list:
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize(
    ("field", "readings"),
    [
        (
            "sale_date",
            {"2024-02-29": date(2024, 2, 29), "01/02/2024": date(2024, 2, 1)},
        ),
        (
            "sale_date",
            dict.fromkeys(["2025-02-29", "31/04/2024", "2024-1-5", "2024", " ", None]),
        ),
        (
            "price",
            {"\t2.50 ": 2.5, "-99.00": None, "-1": -1.0, "9999": 9999.0, "2,5": None},
        ),
        ("stock", {"9.999e3": None, "9998": 9998.0, "-99": -99.0}),
        (
            "units",
            {"12.9": 12, "-12.9": -12, "1e2": 100, "2147483648": None, "NaN": None},
        ),
        ("promo", {" SIM ": 1, "1": 1, "Nao": 0, "0": 0, "não": None, "1.0": None}),
        ("category", {"\tCRÊPES ": "crêpes", " ": None}),
        ("store", {" North ": " North ", "": None}),
    ],
)
def test_field_is_parsed_by_its_cleaning_rule(spark, field, readings):
    raw_df = table(spark, "history_raw", [{field: text} for text in readings])
    assert [row[field] for row in parse_fields(raw_df).collect()] == list(
        readings.values()
    )


def test_cleaning_rules_can_be_overridden(spark):
    rules = CleaningRules(["d.M.yyyy"], ["Ja"], ["Nein"], {"temperature": -273.0})
    raw_row = {
        "sale_date": "5.1.2024",
        "promo": "JA",
        "temperature": "-273",
        "price": "-99",
    }
    row = (
        parse_fields(table(spark, "history_raw", [raw_row]), rules)
        .select(*raw_row)
        .first()
    )
    assert tuple(row) == (date(2024, 1, 5), 1, None, -99.0)


def test_parse_number_matches_python_float_on_all_short_strings(spark):
    def parse_finite_float(text: str) -> float | None:
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    texts = generate_all_strings("09.e-dxp ", 5)
    assert apply_column_function(spark, parse_number, texts) == [
        parse_finite_float(text) for text in texts
    ]


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    def parse_csv_line(line: str) -> list[str | None] | None:
        if not re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', line + ","):
            return None
        return [field or None for field in next(csv.reader([line])) or [""]]

    lines = generate_all_strings('a ,"', 6)
    fields = apply_column_function(
        spark, lambda line: transform(split_fields(line), field_text), lines
    )
    assert fields == [parse_csv_line(line) for line in lines]


def test_large_quoted_field_is_parsed_in_full(spark):
    text = 'a,"b' * 100_000
    line = '1,"' + text.replace('"', '""') + '"'
    assert apply_column_function(
        spark, lambda value: field_text(split_fields(value)[1]), [line]
    ) == [text]


def test_forecast_rounding_matches_numpy(spark):
    values = np.arange(4000) / 1000 + 0.005
    assert (
        apply_column_function(spark, round_hundredths, values)
        == values.round(2).tolist()
    )


def test_clip_negative_preserves_nulls(spark):
    assert apply_column_function(spark, clip_negative, [-1.0, 2.0, None]) == [
        0.0,
        2.0,
        None,
    ]


@pytest.mark.parametrize("sign", [1, -1])
def test_rounded_mean_rounds_half_away_from_zero(spark, sign):
    sales = table(
        spark, "daily_sales", [{"units": sign * units} for units in [2] + [1] * 199]
    )
    assert sales.agg(rounded_mean("units")).first()[0] == sign * 1.01


def test_week_starts_on_monday(spark):
    sales = table(
        spark,
        "daily_sales",
        [make_sale(0, 1), make_sale(4, 1), make_sale(5, 1), make_sale(34, 1), {}],
    )
    features = [
        tuple(row) for row in sales.select(*calendar_features().values()).collect()
    ]
    assert features == [(1, 0, 0), (1, 4, 0), (1, 5, 1), (2, 6, 1), (None, None, 0)]
