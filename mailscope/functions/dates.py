"""Column expressions that parse Date headers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    map_from_arrays,
    regexp_replace,
    split,
    transform,
    try_element_at,
    try_make_timestamp_ltz,
    unix_seconds,
    upper,
)

UNDATED = "undated"

# RFC 5322 weekday, month and time zone names, with each zone's UTC offset in hours.
WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
ZONE_OFFSET_HOURS = {
    "UT": 0,
    "UTC": 0,
    "GMT": 0,
    "EST": -5,
    "EDT": -4,
    "CST": -6,
    "CDT": -5,
    "MST": -7,
    "MDT": -6,
    "PST": -8,
    "PDT": -7,
}

_DATE_HEADER_PATTERN = (
    rf"(?is)\A\s*+(?:(?:{'|'.join(WEEKDAYS)}),\s*+)?"
    rf"(\d\d?)\s++({'|'.join(MONTHS)})\s++(?!0000)(\d{{4}})\s++"
    r"([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?\s++"
    rf"([+-](?:(?:0\d|1[0-7])[0-5]\d|1800)|{'|'.join(ZONE_OFFSET_HOURS)})"
    r"\s*+(?:\(.*\)\s*+)?\z"
)
_SECONDS_PER_DAY = 86_400


def parse_date_header(header: Column) -> Column:
    """Parse a header such as ``Fri, 8 Jan 2021 09:41:13 -0330 (NST)`` into a timestamp.

    The weekday, seconds and comment are optional; case and extra whitespace are ignored. Anything
    else, such as a missing time zone or an invalid date, gives null.
    """
    # Malformed headers match the second alternative, which leaves all capture groups empty.
    fields = regexp_replace(
        header, rf"{_DATE_HEADER_PATTERN}|\A.*", "$1 $2 $3 $4 $5 0$6 $7"
    )
    # Wrap the fields in a one-element array so the regex is evaluated once, not once per field.
    return transform(array(split(upper(fields), " ")), _build_timestamp)[0]


def _build_timestamp(fields: Column) -> Column:
    day, year, hour, minute, second = (
        fields[i].try_cast("int") for i in (0, 2, 3, 4, 5)
    )
    month = array_position(lit(list(MONTHS)), fields[1]).cast("int")
    offsets = map_from_arrays(
        lit(list(ZONE_OFFSET_HOURS)),
        lit([f"{hours:+03d}00" for hours in ZONE_OFFSET_HOURS.values()]),
    )
    zone = coalesce(try_element_at(offsets, fields[6]), fields[6])
    return try_make_timestamp_ltz(year, month, day, hour, minute, second, zone)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def to_utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``, or ``undated`` for null."""
    return coalesce(date_format(to_utc_date(timestamp), "yyyy-MM"), lit(UNDATED))
