"""Strict, time-zone-independent date parsing and calendar helpers. Invalid input returns null."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"

# Date formats used by the source feeds, keyed by name. The standard load accepts only "day".
DATE_FORMATS = {
    "day": DAY_FORMAT,
    "day_time": "yyyy-MM-dd HH:mm:ss",
    "slashed": "MM/dd/yyyy",
}

# A record is late if it arrives more than this many days after its publish date.
LATE_AFTER_DAYS = 7

# Regex for each supported format field, ordered from year to second.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "[0-9]{2}",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def _matches_format(text: Column, fmt: str) -> Column:
    parts = re.split(f"({'|'.join(_FIELD_PATTERNS)})", fmt)
    if not {"yyyy", "MM", "dd"} <= set(parts):
        raise ValueError(f"date format {fmt!r} needs the fields yyyy, MM and dd")
    pattern = "".join(_FIELD_PATTERNS.get(part) or re.escape(part) for part in parts)
    return text.rlike(rf"\A{pattern}\z")


def parse_timestamp(text: Column, fmt: str = DAY_FORMAT) -> Column:
    """Parse ``text`` as a timestamp, or return null if it is invalid or does not match ``fmt``.

    ``fmt`` must match the entire string. It supports the fixed-width fields yyyy, MM, dd, HH, mm
    and ss; all other characters are literals. Fields are extracted by position, so the result does
    not depend on the session time zone or time parser policy.
    """
    fields = [
        (
            F.substring(text, fmt.index(field) + 1, len(field)).try_cast("int")
            if field in fmt
            else F.lit(0)
        )
        for field in _FIELD_PATTERNS
    ]
    return F.when(_matches_format(text, fmt), F.try_make_timestamp_ntz(*fields))


def to_publish_date(timestamp: Column) -> Column:
    """Cast a timestamp to a date."""
    return timestamp.cast("date")


def parse_publish_date(text: Column, formats: Iterable[str] = (DAY_FORMAT,)) -> Column:
    """Parse ``text`` as a date using the first matching format, or return null if none match."""
    return F.coalesce(*(_parse_date(text, fmt) for fmt in formats))


def _parse_date(text: Column, fmt: str) -> Column:
    if fmt == DAY_FORMAT:
        # Fast path: this runs on every record of every load, and a cast is the cheapest parser.
        return F.when(_matches_format(text, fmt), text.try_cast("date"))
    return to_publish_date(parse_timestamp(text, fmt))


def date_to_timestamp(day: Column) -> Column:
    """Convert a date to a timestamp at the start of that day."""
    return day.cast("timestamp_ntz")


def format_day(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("date").cast("string")


def is_late(publish_date: Column, received_at: Column) -> Column:
    """Return whether a record arrived more than ``LATE_AFTER_DAYS`` days after its publish date."""
    return F.datediff(received_at.cast("date"), publish_date) > LATE_AFTER_DAYS
