"""Helpers for building small test tables from dictionaries. Omitted columns default to null."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources.tables import TABLE_SCHEMAS


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def training_date(day_offset: int) -> date:
    """Return the date `day_offset` days after the start of the training period."""
    return date(2024, 1, 1) + timedelta(days=day_offset)


def make_sale(day_offset: int, units: int | None, **overrides: object) -> dict:
    """Build a sales row with valid defaults, applying any `overrides`."""
    return {
        "dataset_id": "chain",
        "sale_date": training_date(day_offset),
        "store": "north",
        "product": "tea",
        "category": "drinks",
        "price": 2.0,
        "promo": 0,
        "stock": 100.0,
        "units": units,
        "temperature": 20.0,
        **overrides,
    }


def make_delivery(
    delivery_id: int, hour: int, sale_date: object, units: object
) -> dict:
    """Build a raw feed row for the `make_sale` series, received at `hour` on a fixed date."""
    return {
        "delivery_id": delivery_id,
        "received_at": datetime(2024, 6, 1, hour, tzinfo=UTC),
        "sale_date": str(sale_date),
        "store": "north",
        "product": "tea",
        "units": str(units),
    }


def make_file_lines(file_name: str, *lines: str | None) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]
