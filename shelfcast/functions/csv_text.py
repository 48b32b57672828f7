"""Strict parsing of a single CSV line.

`from_csv` tolerates malformed quotes and applies one schema to all rows. For uploads, malformed
quoting must be reported, and each file has its own column order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

from shelfcast.functions.parsing import null_if_empty

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote a field from `split_fields`. An empty field, quoted or not, becomes null."""
    inner_text = substring(field, 2, length(field) - 2)
    unquoted = replace(inner_text, lit('""'), lit('"'))
    return null_if_empty(when(field.startswith('"'), unquoted).otherwise(field))


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the byte order mark (BOM) that some tools write at the start of a UTF-8 file."""
    return regexp_replace(line, r"\A\uFEFF", "")
