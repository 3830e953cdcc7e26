"""Timestamp parsing and arithmetic in UTC, regardless of session time zone. A day is 86,400 s."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from wardline.functions.columns import to_column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
DAYS_PER_YEAR = 365.25

_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def parse_time(text: Column | str, other_format: str | None = None) -> Column:
    """Parse ``YYYY-MM-DD[(T| )hh:mm:ss[.ffffff][Z|(+|-)hh:mm]]``, returning null if invalid.

    The format is validated first because a plain cast also accepts values like ``2020`` or
    ``9:30``. ``other_format`` is an optional fallback Spark datetime pattern with no time zone,
    such as ``MM/dd/yyyy[ HH:mm]``. Values in that format are interpreted as UTC.
    """
    text = to_column(text)
    text_with_tz = (
        F.when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
    )
    iso_timestamp = text_with_tz.try_cast("timestamp")
    if other_format is None:
        return iso_timestamp
    utc_text = F.concat(text, F.lit("|Z"))
    return F.coalesce(
        iso_timestamp, F.try_to_timestamp(utc_text, F.lit(f"{other_format}|X"))
    )


def parse_timestamps(
    df: DataFrame, columns: Sequence[str], other_format: str | None
) -> DataFrame:
    """Parse ``columns`` as timestamps, skipping missing and non-string columns."""
    string_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    return df.withColumns(
        {name: parse_time(name, other_format) for name in string_columns}
    )


def timestamp_column(df: DataFrame, name: str) -> Column:
    """Return a column of ``df`` as a timestamp, parsing it if necessary."""
    if isinstance(df.schema[name].dataType, TimestampType):
        return to_column(name)
    return parse_time(to_column(name).cast("string"))


def elapsed_days(start: Column | str, stop: Column | str) -> Column:
    """Return the signed fractional days from ``start`` to ``stop``."""
    return (F.unix_micros(stop) - F.unix_micros(start)) / MICROS_PER_DAY


def add_days(timestamp: Column | str, days: Column | int) -> Column:
    """Shift a timestamp by whole days, preserving its UTC time of day."""
    return F.timestamp_micros(F.unix_micros(timestamp) + days * MICROS_PER_DAY)


def period_number(timestamp: Column | str, days: float = 1) -> Column:
    """Return a timestamp's bucket index, using buckets of ``days`` days from the Unix epoch."""
    return _floor_div(F.unix_micros(timestamp), int(days * MICROS_PER_DAY))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_micros(
        _floor_div(F.unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def whole_days_until(timestamp: Column | str, end_date: date) -> Column:
    """Return the days from ``timestamp`` to the start of ``end_date``, rounded down."""
    midnight_micros = (end_date - date(1970, 1, 1)).days * MICROS_PER_DAY
    return _floor_div(midnight_micros - F.unix_micros(timestamp), MICROS_PER_DAY)


def age_years(birth_date: Column | str, age_on: date) -> Column:
    """Return the age in years as of ``age_on``, to one decimal place; negative if born later."""
    return F.round(whole_days_until(birth_date, age_on) / DAYS_PER_YEAR, 1)


def _floor_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
