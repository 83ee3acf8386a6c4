"""Strict parsing of timezone-naive dates and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd from the year 0001, optionally followed by HH:mm:ss.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def parse_date(text: Column) -> Column:
    """Parse a string as ``timestamp_ntz``, returning null if the format or the calendar date is invalid.

    The regex is checked first because a cast alone trims its input and accepts partial dates such as ``2024-3``.
    """
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date_as(text: Column, pattern: str) -> Column:
    """Parse a string with a Spark datetime pattern, such as ``dd/MM/yyyy``, returning null if it does not match.

    The value is parsed as UTC to avoid DST gaps, then converted to ``timestamp_ntz`` as an offset from the epoch.
    """
    utc_timestamp = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{pattern}X"))
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(utc_timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def date_parts(timestamp: Column) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day_of_week`` (0 for Monday to 6 for Sunday)."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day_of_week": F.weekday(timestamp),
    }


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")
