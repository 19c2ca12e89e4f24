"""Tests for extracting records from JSON envelopes of any shape. The malformed documents are synthetic."""

import json
import time
from decimal import Decimal

from dayshelf.config import configure
from dayshelf.queries import bronze, cells
from tests.support import make_master_document, values

K = "Verkaufspreise"


def make_price_record(number):
    return {"ArtikelNummer": str(number), "ArtikelPreis": "1"}


def extract_numbers_by_document(spark, staged, feed, bodies, **settings):
    documents = [
        make_master_document(feed, body, file=f"{index:03}")
        for index, body in enumerate(bodies)
    ]
    records_df = cells.unwrap_json_records(
        spark, staged(json_masters=documents), configure(**settings)
    )
    rows = values(records_df, "_source_file", "record_no", "raw_number")
    return [
        [number for file, _, number in rows if file == document["source_file"]]
        for document in documents
    ]


def test_envelope_shapes(spark, staged):
    cases = [
        ({K: [make_price_record(1), make_price_record(2)]}, ["1", "2"]),
        ({K: make_price_record(1)}, ["1"]),
        ({K: {"ArtikelNummer": "1"}}, []),
        ({K: {"ArtikelNummer": None, "ArtikelPreis": None}}, [None]),
        ({K: {K: [make_price_record(1)]}}, ["1"]),
        ({K: {K: make_price_record(1)}}, []),
        ({K: json.dumps([make_price_record(1)])}, ["1"]),
        ({K: json.dumps({K: [make_price_record(1)]})}, ["1"]),
        ({K: json.dumps(json.dumps([make_price_record(1)]))}, []),
        (
            {
                K: [
                    None,
                    5,
                    json.dumps(make_price_record(9)),
                    [make_price_record(9)],
                    {},
                    make_price_record(1),
                ]
            },
            [None, "1"],
        ),
        (
            {
                "z": {K: [make_price_record(1)]},
                K: "not json",
                "a": {K: [make_price_record(2)]},
            },
            ["1", "2"],
        ),
        ({"z": {K: [make_price_record(9)]}, K: [make_price_record(1)]}, ["1"]),
        (
            {
                "z": json.dumps({K: [make_price_record(9)]}),
                "y": {K: json.dumps([make_price_record(9)])},
                "x": [{K: [make_price_record(9)]}],
            },
            [],
        ),
        (
            [
                {K: [make_price_record(1)]},
                None,
                json.dumps({K: [make_price_record(9)]}),
                {"payload": {K: [make_price_record(2)]}},
            ],
            ["1", "2"],
        ),
        ([[{K: [make_price_record(9)]}]], []),
        ({K.lower(): [make_price_record(9)]}, []),
    ]
    assert extract_numbers_by_document(
        spark, staged, "prices", [body for body, _ in cases]
    ) == [expected for _, expected in cases]


def test_invalid_json_yields_no_records(spark, staged):
    valid_json = json.dumps({K: [make_price_record(1), make_price_record(2)]})
    trailing_data_cases = [
        valid_json + suffix for suffix in (" x", "]", ",0]", ",0", valid_json, '"')
    ]
    invalid_literal_cases = [
        valid_json.replace('"2"', literal)
        for literal in ("'2'", "02", "2.", "+2", "NaN", '"\n"', '"\\x"')
    ]
    bodies = [
        None,
        "",
        "null",
        "0",
        json.dumps(valid_json),
        valid_json[:-1] + ", 5: 1}",
        *trailing_data_cases,
        *invalid_literal_cases,
    ]
    bodies += [valid_json[:length] for length in range(1, len(valid_json))]
    assert extract_numbers_by_document(
        spark, staged, "prices", [*bodies, f" \n{valid_json}\r\n"]
    ) == [[]] * len(bodies) + [["1", "2"]]


def test_duplicate_json_keys_use_last_value(spark, staged):
    bodies = [
        '{"Artikel": [{"ArtikelNummer": "9"}], "Artikel": [{"ArtikelNummer": "8", "ArtikelNummer": "1"}]}',
        '{"Artikel": {"ArtikelNummer": "9", "ArtikelNummer": null}}',
        '{"a": {"Artikel": [{"ArtikelNummer": "9"}]}, "a": {"Artikel": [{"ArtikelNummer": "1"}]}}',
    ]
    assert extract_numbers_by_document(spark, staged, "products", bodies) == [
        ["1"],
        [None],
        ["1"],
    ]


def test_wide_envelope_is_parsed_within_time_limit(spark, staged):
    def serialize_field(name, number):
        return json.dumps({name: {K: [make_price_record(number)]}})[1:-1]

    filler_fields = (f'"field {index}": {index}' for index in range(100_000))
    body = (
        "{"
        + ", ".join(
            [
                serialize_field("z", 9),
                serialize_field("m", 2),
                *filler_fields,
                serialize_field("z", 1),
                serialize_field("a", 3),
            ]
        )
        + "}"
    )
    start_time = time.monotonic()
    assert extract_numbers_by_document(spark, staged, "prices", [body]) == [
        ["1", "2", "3"]
    ]
    assert time.monotonic() - start_time < 60


def test_json_values_preserve_original_text(spark, staged):
    expected_by_literal = {
        "17": "17",
        "1.50": "1.50",
        "12345678.5": "12345678.5",
        "1e3": "1e3",
        "true": "true",
        '[1.5,"=",{"a":"2="}]': '[1.5,"=",{"a":"2="}]',
        '"=1="': "=1=",
        '""': "",
        r'"\u00e4\"\\\n\ud83e\udd50"': 'ä"\\\n🥐',
    }
    bodies = [
        f'{{"\\u0041rtikel": [{{"ArtikelNummer": {literal}}}]}}'
        for literal in expected_by_literal
    ]
    assert extract_numbers_by_document(spark, staged, "products", bodies) == [
        [expected] for expected in expected_by_literal.values()
    ]


def test_large_documents_are_not_truncated(spark, staged):
    body = json.dumps(
        {K: json.dumps([make_price_record(number) for number in range(20_000)])}
    )
    assert extract_numbers_by_document(spark, staged, "prices", [body, body[:-9]]) == [
        list(map(str, range(20_000))),
        [],
    ]


def test_json_strings_have_no_length_limit(spark, staged):
    body = {K: json.dumps([make_price_record(1) | {"Text": "x" * 21_000_000}])}
    assert extract_numbers_by_document(spark, staged, "prices", [body]) == [["1"]]


def test_wrapper_and_field_names_are_configurable(spark, staged):
    json_config = {
        "wrappers": {"stores": "Shops' list"},
        "stores": {"store": "shop.no"},
    }
    assert extract_numbers_by_document(
        spark, staged, "stores", [{"Shops' list": [{"shop.no": 4}]}], json=json_config
    ) == [["4"]]


def test_nested_prices_are_parsed_into_typed_columns(spark, staged):
    records = [
        {"ArtikelNummer": "1070", "ArtikelPreis": "2,99"},
        {"ArtikelNummer": 1088, "ArtikelPreis": 3.49},
    ]
    raw_dir = staged(
        json_masters=[make_master_document("prices", {"payload": {K: records}})]
    )
    prices_df = bronze.normalize_json_prices(spark, raw_dir)
    expected = [("1070", Decimal("2.99"), None), ("1088", Decimal("3.49"), None)]
    assert values(prices_df, "number_product", "price", "target_date") == expected
