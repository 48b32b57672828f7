"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from shelfcast.config import Period, Splits

_SATURDAY = 5
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def month_start() -> Column:
    """Truncate the sale date to the first day of its month."""
    return trunc("sale_date", "month")


def calendar_features() -> dict[str, Column]:
    """Return month (1-12), weekday (Monday is 0) and a weekend flag (0 for a null date)."""
    weekday = F.weekday("sale_date")
    return {
        "month": month("sale_date"),
        "weekday": weekday,
        "is_weekend": when(weekday >= _SATURDAY, 1).otherwise(0),
    }


def is_in_period(period: Period) -> Column:
    """Check whether the sale date falls within the period."""
    return col("sale_date").between(period.first, period.last)


def split_name(splits: Splits) -> Column:
    """Return the name of the split containing the sale date, or null if there is none."""
    return (
        when(is_in_period(splits.train), "train")
        .when(is_in_period(splits.validation), "validation")
        .when(is_in_period(splits.test), "test")
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    seconds = unix_seconds(timestamp_col)
    return timestamp_seconds(seconds - pmod(seconds, _SECONDS_PER_HOUR))


def utc_date(timestamp_col: str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )
