"""Classify and parse uploaded CSV files, given as numbered lines.

Files are classified by header, never by file name. History files have the eleven sales columns
in order. Scoring files have the plan columns in any order, with or without revenue.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    try_element_at,
    when,
    xxhash64,
)

from shelfcast.functions.csv_text import field_text, split_fields, strip_byte_order_mark
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.schema import ENGLISH_HEADERS, PLAN_COLUMNS, SALES_COLUMNS

HISTORY = "history"
SCORING = "scoring"
REJECTED = "rejected"
FILE_KINDS = (HISTORY, SCORING, REJECTED)
# An upload with the same name as a stored file but different content.
CONFLICT = "conflict"
# Files with the eleven sales columns in any order. They can be compared, though not all are used.
HISTORY_ANY_ORDER = "history in any order"
FILE_COLUMNS = {
    HISTORY: SALES_COLUMNS,
    SCORING: PLAN_COLUMNS,
    HISTORY_ANY_ORDER: SALES_COLUMNS,
}
LINE_KEY = ["file_name", "line_no"]


def _is_header_of(kind: str, headers: Mapping[str, str]) -> Column:
    header_names = split(strip_byte_order_mark(col("line_text")), ",")
    expected = [headers[name] for name in FILE_COLUMNS[kind]]
    if kind == HISTORY:
        matches = header_names == lit(expected)
    elif kind == HISTORY_ANY_ORDER:
        matches = sort_array(header_names) == lit(sorted(expected))
    else:
        with_revenue = [*expected, headers["revenue"]]
        matches = sort_array(header_names).isin(
            lit(sorted(expected)), lit(sorted(with_revenue))
        )
    return (col("line_no") == 1) & matches


def select_files_by_kind(
    lines: DataFrame, kind: str, headers: Mapping[str, str] = ENGLISH_HEADERS
) -> DataFrame:
    """Return the `file_name` of every file of the given kind."""
    return lines.filter(_is_header_of(kind, headers)).select("file_name")


def content_fingerprint() -> Column:
    """Return an aggregate expression that computes a content hash over a file's lines."""
    return F.hex(bit_xor(xxhash64("line_no", "line_text"))).alias("fingerprint")


def classify_files(
    lines: DataFrame, headers: Mapping[str, str] = ENGLISH_HEADERS
) -> DataFrame:
    """Return each file's `kind` ("history", "scoring" or "rejected"), size and fingerprint."""
    kind = (
        when(bool_or(_is_header_of(HISTORY, headers)), HISTORY)
        .when(bool_or(_is_header_of(SCORING, headers)), SCORING)
        .otherwise(REJECTED)
    )
    return lines.groupBy("file_name").agg(
        kind.alias("kind"),
        count("*").alias("n_lines"),
        coalesce(F.sum(octet_length("line_text")), lit(0)).alias("n_bytes"),
        content_fingerprint(),
    )


def parse_files(
    lines: DataFrame, kind: str, headers: Mapping[str, str] = ENGLISH_HEADERS
) -> DataFrame:
    """Parse all files of the given kind into string columns, using each file's own header.

    Empty lines and repeated headers are skipped. A line with invalid quoting or the wrong field
    count is flagged as `malformed`: its columns are null, and `line_text` keeps the raw line.
    """
    columns = FILE_COLUMNS[kind]
    header = strip_byte_order_mark(col("line_text"))
    header_names = split(header, ",")
    layouts = lines.filter(_is_header_of(kind, headers)).select(
        "file_name",
        header.alias("header"),
        size(header_names).alias("n_fields"),
        *[
            array_position(header_names, headers[name]).cast("int").alias(name)
            for name in columns
        ],
    )

    line_text = col("line_text")
    well_formed = array_size("fields").eqNullSafe(col("n_fields"))
    fields = [
        when(well_formed, try_element_at("fields", name)).alias(name)
        for name in columns
    ]
    return (
        lines.filter((col("line_no") != 1) & (line_text != ""))
        .join(materialize_lookup(layouts), "file_name")
        .filter(line_text != col("header"))
        # The explode blocks predicate pushdown, which would re-split the line many times per filter.
        .withColumn("fields", explode(array(split_fields(line_text))))
        .select(*LINE_KEY, "line_text", (~well_formed).alias("malformed"), *fields)
        .withColumns({name: field_text(col(name)) for name in columns})
    )
