"""Tests for parsing and normalizing keys, dates, numbers, times of day, addresses and names."""

from datetime import date
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import array

from dayshelf.functions.addresses import (
    parse_address_lines,
    address_lines,
    format_address,
    extract_postal_code_and_city,
)
from dayshelf.functions.lineage import hash_keys
from dayshelf.functions.parsing import parse_clock, parse_date, parse_number
from dayshelf.functions.text import canonical_key
from dayshelf.operators.quality import QualityError
from dayshelf.queries import cells
from tests.support import STRICT_SETTINGS, make_product_row, make_sale_row, values


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.select("text", column_fn("text")).collect())


def test_canonical_key_normalizes_keys_and_is_idempotent(spark):
    expected = {
        "7": "7",
        " 072\t": "72",
        "\u00a0007\u3000\n": "7",
        "000": "0",
        "100": "100",
        "0" + "9" * 30: "9" * 30,
        "007a": "007a",
        "0 7": "0 7",
        "-07": "-07",
        " Brot  Mix ": "Brot  Mix",
        "0٣": "0٣",
        "\x1f7": "\x1f7",
        "a\nb🥐 ": "a\nb🥐",
    } | dict.fromkeys((None, "", " \u2028\x85"))
    assert apply_to_texts(spark, canonical_key, expected) == expected
    assert (
        apply_to_texts(spark, lambda text: canonical_key(canonical_key(text)), expected)
        == expected
    )


def test_canonical_key_does_not_truncate_long_values(spark):
    padded = "x" + " " * 200_000 + "y"
    zeros = "0" * 200_000
    expected = {f" {padded} ": padded, f"{zeros}5": "5", f"{zeros}x": f"{zeros}x"}
    assert apply_to_texts(spark, canonical_key, expected) == expected


def test_parse_date(spark):
    first_of_august = (
        "2025-08-01",
        "1.8.2025",
        "01.08.2025",
        "\u00a01.08.2025 99:99\n",
        "2025-08-01T06:30:00",
    )
    invalid_dates = (
        "31.02.2025",
        "29.2.1900",
        "2025-8-1",
        "1.8.25",
        "0000-01-01",
        "1.1.0000",
        "2025",
        "1.13.2025",
    )
    invalid_timestamps = (
        "2025-08-01T06",
        "2025-08-01  06:30",
        "1.8.2025 6:30",
        "2025-08-01T06:30:00Z",
        "x\n1.8.2025",
    )
    expected = (
        dict.fromkeys(first_of_august, date(2025, 8, 1))
        | {
            "29.2.2024": date(2024, 2, 29),
            "1.1.0001": date(1, 1, 1),
            "1582-10-10": date(1582, 10, 10),
        }
        | dict.fromkeys((None, "", *invalid_dates, *invalid_timestamps))
    )
    assert apply_to_texts(spark, parse_date, expected) == expected


def test_parse_number(spark):
    valid_numbers = {
        "2,99": "2.99",
        "2.99": "2.99",
        "1.000": "1",
        " +3\t": "3",
        "0,00005": "0.0001",
        "-0,00005": "-0.0001",
        "0,0000" + "4" + "9" * 60: "0",
        "99999999,99995": "100000000",
    }
    invalid_numbers = (
        None,
        "",
        "1.234,5",
        "1e3",
        "NaN",
        ",5",
        "5,",
        "123456789",
        "1 000",
        "--1",
        "٣",
    )
    expected = {
        text: Decimal(number) for text, number in valid_numbers.items()
    } | dict.fromkeys(invalid_numbers)
    assert apply_to_texts(spark, parse_number, expected) == expected


def test_parse_clock_returns_seconds_since_midnight(spark):
    expected = {"06:45": 24300, " 06:45:09 ": 24309, "00:00": 0, "23:59:59": 86399}
    expected |= dict.fromkeys(
        (None, "", "24:00", "6:45", "06:60", "06:45:60", "06:45:")
    )
    assert apply_to_texts(spark, parse_clock, expected) == expected


def test_addresses_are_split_by_position(spark):
    expected = {
        "Weg 1\n01067\nDresden\nDE\nSN": ["Weg 1", "01067", "Dresden", "DE", "SN"],
        "Weg 1\r\n\r\n 1010 \r\nWien\r\nAT": ["Weg 1", "1010", "Wien", "AT", "Wien"],
        "Weg 1\n01067\nDresden": ["Weg 1", "01067", "Dresden", "Dresden", "Dresden"],
        "Weg 1\n01067 Dresden": ["Weg 1", "", "", "01067 Dresden", None],
        "Weg 1\n01067": ["Weg 1", "01067", "", "01067", None],
        "Weg\r1": ["Weg\r1", "", "", None, None],
        None: ["", "", "", None, None],
    }
    assert (
        apply_to_texts(
            spark,
            lambda text: array(*parse_address_lines(address_lines(text)).values()),
            expected,
        )
        == expected
    )


def test_extracts_postal_code_and_city_from_same_line(spark):
    expected = {
        "Weg 1\n01067 Alt Dorf , DE": ["01067", "Alt Dorf"],
        "123456 Weg, 1234 , D-54321\u00a0 Ort": ["54321", "Ort"],
        "Weg 1234\nOrt": ["", ""],
        None: ["", ""],
    }
    assert (
        apply_to_texts(
            spark,
            lambda text: array(
                *extract_postal_code_and_city(address_lines(text)).values()
            ),
            expected,
        )
        == expected
    )


def test_format_address_keeps_separators_for_missing_parts(spark):
    assert apply_to_texts(
        spark, lambda text: format_address(text, text, text), [None]
    ) == {None: " –  – "}


def test_key_hash_distinguishes_null_positions(spark):
    keys_df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), (NULL, NULL), ('', ''), ('a', ''), ('', 'a') AS keys(x, y)"
    )
    assert (
        len(set(values(keys_df.select(hash_keys(["x", "y"]).alias("hash")), "hash")))
        == 6
    )


def test_name_encoding_repair_matches_codec_round_trip(spark, staged):
    # Generate synthetic mojibake by decoding a random mix of valid and invalid UTF-8 bytes as cp1250.
    rng = Random(3)
    byte_sequences = [char.encode() for char in "aä€🥐ß "] + [
        b"\xc3",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf4\xa0\xa0\xa0",
        b"\0",
    ]
    names = {
        b"".join(rng.choices(byte_sequences, k=3)).decode("cp1250", "replace")
        for _ in range(400)
    }
    names |= {"", "Semmel", "Käsetaler", "KĂ¤se🥐", "KĂ¤se\n"}

    def repair_encoding(name):
        try:
            return name.encode("cp1250").decode()
        except UnicodeError:
            return name

    product_rows = [make_product_row(1, name) for name in (*names, *names, None)]
    result_df = cells.repair_name_encoding(spark, staged(csv_products=product_rows))
    assert set(result_df.collect()) == {
        ("1001", name, repair_encoding(name), repair_encoding(name) != name, 2)
        for name in names
    }


@pytest.mark.parametrize(
    ("query", "line"),
    [
        (cells.parse_feed_dates, make_sale_row("30.02.2025", 1)),
        (cells.parse_locale_numbers, make_sale_row(1, "viel")),
    ],
)
def test_strict_parsing_rejects_invalid_values_but_allows_blanks(
    spark, staged, query, line
):
    assert set(
        values(
            query(spark, staged(csv_sales=[make_sale_row(" ", None)]), STRICT_SETTINGS),
            "status",
        )
    ) == {"blank"}
    with pytest.raises(QualityError, match="unreadable"):
        query(spark, staged(csv_sales=[line]), STRICT_SETTINGS)
