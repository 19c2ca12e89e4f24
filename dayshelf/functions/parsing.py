"""Parse dates, numbers and times of day from export strings. Blank and malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnotnull,
    lit,
    regexp_replace,
    replace,
    rpad,
    substring,
    try_to_date,
    when,
)

from dayshelf.columns import QUANTITY_TYPE
from dayshelf.config import DEFAULT_DATE_FORMAT
from dayshelf.functions.text import extract_first_group, is_not_blank, anchor_pattern

_YEAR = r"((?!0000)\d{4})"
_ISO_DATE = rf"{_YEAR}-(\d\d)-(\d\d)"
_TIME_SUFFIX = r"(?:[ T]\d\d:\d\d(?::\d\d)?)?"

_NUMBER = anchor_pattern(r"([+-]?\d{1,8}(?:[.,]\d++)?)")
_TIME_OF_DAY = anchor_pattern(r"((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)")


def parse_date(text: Column | str, form: str = DEFAULT_DATE_FORMAT) -> Column:
    """Parse an ISO date (``2024-11-04``) or one in the given format (e.g. ``4.11.2024``), dropping a trailing time."""
    part_order, separator = form[::2], form[1]
    local_pattern = f"\\{separator}".join(
        _YEAR if part == "y" else r"(\d\d?)" for part in part_order
    )
    date_pattern = anchor_pattern(f"(?:{_ISO_DATE}|{local_pattern}){_TIME_SUFFIX}")
    # Capture groups of the unmatched format are empty. Text matching neither becomes "--", which parses to null.
    iso_replacement = "-".join(
        f"${group}${4 + part_order.index(part)}" for group, part in enumerate("ymd", 1)
    )
    return try_to_date(regexp_replace(text, rf"(?s){date_pattern}|.+", iso_replacement))


def parse_number(text: Column | str) -> Column:
    """Parse a number with a decimal comma or point, rounding half away from zero to four decimal places.

    Thousands separators are not supported, so ``1.000`` is 1. Values with more than eight integer digits
    are rejected, as they are barcodes scanned into the wrong field.
    """
    return replace(extract_first_group(text, _NUMBER), lit(","), lit(".")).cast(
        QUANTITY_TYPE
    )


def parse_clock(text: Column | str) -> Column:
    """Parse ``HH:MM`` or ``HH:MM:SS`` into seconds since midnight."""
    time_str = rpad(extract_first_group(text, _TIME_OF_DAY), 8, ":00")
    hours, minutes, seconds = (
        substring(time_str, start, 2).cast("int") for start in (1, 4, 7)
    )
    return hours * 3600 + minutes * 60 + seconds


def parse_status(text: Column | str, parsed: Column | str) -> Column:
    """Return ``ok`` if the value was parsed, ``blank`` if the input was blank, and ``bad`` otherwise."""
    return (
        when(isnotnull(parsed), "ok").when(is_not_blank(text), "bad").otherwise("blank")
    )
