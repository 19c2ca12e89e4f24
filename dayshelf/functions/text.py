"""String helpers for trimming whitespace, normalising store and product keys, and fixing mojibake."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    encode,
    ifnull,
    lit,
    nullif,
    regexp_extract,
    rlike,
    substring,
    translate,
    try_validate_utf8,
    when,
)

# Exports also pad values with tabs and non-breaking spaces, which ``trim`` doesn't remove.
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"

_STRIPPED = rf"(?s)\A{SPACE}*+(.*{NON_SPACE})"
_ZERO_PADDING = rf"(?=0\d*+{SPACE}*+\z)0+(?=\d)"
_KEY = rf"(?s)\A{SPACE}*+(?:{_ZERO_PADDING})?(.*{NON_SPACE})"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string, allowing surrounding whitespace."""
    return rf"\A{SPACE}*+{pattern}{SPACE}*+\z"


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group, or null if there is no match."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def is_not_blank(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only values, and true otherwise."""
    return ifnull(rlike(text, lit(NON_SPACE)), lit(False))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(text, _STRIPPED, 1)


def strip_to_null(text: Column | str) -> Column:
    """Like :func:`strip`, but return null for blank values."""
    return extract_first_group(text, _STRIPPED)


def canonical_key(text: Column | str) -> Column:
    """Normalise a store or product number to its canonical key, or null if blank.

    Leading zeros are removed from all-digit values of any length. Other values keep their case and inner spaces.
    """
    return extract_first_group(text, _KEY)


def extract_tenant_id(global_id: Column | str) -> Column:
    """Extract the tenant id, which is the first four characters of a global id."""
    return substring(
        (col(global_id) if isinstance(global_id, str) else global_id).cast("string"),
        1,
        4,
    )


def fix_mojibake(text: Column, code_page: str) -> Column:
    """Repair UTF-8 text that was decoded with a single-byte code page. Return null if it wasn't corrupted that way.

    Each character is mapped to the Latin-1 character with the same byte value, which recovers the
    original bytes with a charset that Spark always supports.
    """
    to_latin1 = {
        bytes([value]).decode(code_page, "ignore"): chr(value)
        for value in range(0x80, 0x100)
    }
    to_latin1.pop("", None)
    non_ascii_chars = "".join(to_latin1)
    is_candidate = text.rlike(rf"\A\p{{ASCII}}*+[\p{{ASCII}}{non_ascii_chars}]++\z")
    raw_bytes = encode(
        translate(
            when(is_candidate, text), non_ascii_chars, "".join(to_latin1.values())
        ),
        "ISO-8859-1",
    )
    return try_validate_utf8(raw_bytes.cast("string"))
