"""Parse multi-line store addresses and format them for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    get,
    ifnull,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from dayshelf.functions.text import NON_SPACE, SPACE, strip

DISPLAY_SEPARATOR = " – "

_LINE = rf"{NON_SPACE}(?:[^\n]*{NON_SPACE})?"
_POSTAL_CODE_LINE = r"\A\d{4,5}\z"
_POSTAL_CODE_AND_CITY = rf"(?<!\d)(\d{{4,5}}){SPACE}++([^,]++)"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return ifnull(text, lit(""))


def format_address(
    street: Column | str, postal_code: Column | str, city: Column | str
) -> Column:
    """Concatenate street, postal code and city for display. Separators are kept even when parts are missing."""
    return concat_ws(
        DISPLAY_SEPARATOR,
        null_to_empty(street),
        null_to_empty(postal_code),
        null_to_empty(city),
    )


def address_lines(address: Column | str) -> Column:
    """Split an address into trimmed, non-blank lines."""
    return regexp_extract_all(null_to_empty(address), lit(_LINE), 0)


def parse_address_lines(lines: Column) -> dict[str, Column]:
    """Map address lines to fields, expecting street, postal code, city, country and state.

    Country and state are purely positional, so they fall back to an earlier line for short addresses.
    """
    postal_code = get(F.filter(lines, lambda line: line.rlike(_POSTAL_CODE_LINE)), 0)
    return {
        "street": null_to_empty(get(lines, 0)),
        "postal_code": null_to_empty(postal_code),
        "city": null_to_empty(
            get(lines, array_position(lines, postal_code).cast("int"))
        ),
        "country": coalesce(get(lines, 3), get(lines, 2), get(lines, 1)),
        "state": coalesce(get(lines, 4), get(lines, 2)),
    }


def extract_postal_code_and_city(lines: Column) -> dict[str, Column]:
    """Extract the postal code and city from the first line containing both, or empty strings if no line matches."""
    matched_line = null_to_empty(
        get(F.filter(lines, lambda line: line.rlike(_POSTAL_CODE_AND_CITY)), 0)
    )
    return {
        "postal_code": regexp_extract(matched_line, _POSTAL_CODE_AND_CITY, 1),
        "city": strip(regexp_extract(matched_line, _POSTAL_CODE_AND_CITY, 2)),
    }
