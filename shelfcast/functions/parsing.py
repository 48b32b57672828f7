"""Parse raw strings into typed values. Unparseable input becomes null."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    nullif,
    substring,
    try_element_at,
    try_to_date,
    when,
)

from shelfcast.config import ISO_DATE

ASCII_WHITESPACE = " \t\n\v\f\r"

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal numbers.
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def strip(text: Column) -> Column:
    """Remove surrounding whitespace; `trim` alone would leave tabs and line breaks."""
    return btrim(text, lit(ASCII_WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    # Whitespace sorts before "!", so the comparison short-circuits the strip for most values.
    return text.isNull() | ((text < "!") & (strip(text) == ""))


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a label so that its variants compare equal. Blank labels become null."""
    return null_if_empty(lower(strip(text)))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional whitespace, sign, decimal point and exponent."""
    # Fast path: most numbers start with 1-9 and end in a digit, where the cast alone is strict.
    is_simple = F.ascii(text).between(ord("1"), ord("9")) & substring(
        text, -1, 1
    ).between("0", "9")
    number = when(is_simple | text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    # Unlike a CASE on the number, nullif parses the text only once.
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_flag(
    text: Column, true_values: Sequence[str], false_values: Sequence[str]
) -> Column:
    """Parse a yes/no string as 1 or 0, ignoring case and surrounding whitespace."""
    keys = lit([value.lower() for value in (*true_values, *false_values)])
    flags = lit([1] * len(true_values) + [0] * len(false_values))
    return try_element_at(map_from_arrays(keys, flags), lower(strip(text)))


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a valid date using the first of the numeric `formats` that matches exactly."""
    return coalesce(*[_parse_date_as(text, date_format) for date_format in formats])


def _parse_date_as(text: Column, date_format: str) -> Column:
    # The cast is several times faster than a formatter. The regex check keeps it strict and
    # avoids a formatter exception for every date in another format.
    parsed = (
        text.try_cast("date")
        if date_format == ISO_DATE
        else try_to_date(text, date_format)
    )
    return when(text.rlike(_date_format_to_regex(date_format)), parsed)


def _date_format_to_regex(date_format: str) -> str:
    def token_to_regex(match: re.Match) -> str:
        width = len(match[0])
        if match[0] == "yyyy":
            return r"(?!0000)\d{4}"
        return r"\d{1,2}" if width == 1 else rf"\d{{{width}}}"

    return (
        r"\A" + re.sub(r"([yMdHms])\1*", token_to_regex, re.escape(date_format)) + r"\z"
    )
