"""Test helpers for building small raw tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_type

from dayshelf.config import DEFAULT_CONFIG, configure
from dayshelf.queries.statements import render_statement
from dayshelf.storage.warehouse import Warehouse

STRICT_SETTINGS = configure(quality={"strict": True})
LINEAGE_COLUMNS = ("_ingest_ts", "_row_hash")


def _string_fields(names):
    return [(name, pa.string()) for name in names.split()]


_LINE_FIELDS = [*_string_fields("source_file tenant"), ("line_no", pa.int64())]
_ITEM_FIELDS = _string_fields(" ".join(DEFAULT_CONFIG.json.items.values()).lower())
_ENTRY_FIELDS = [
    *_string_fields("datum filialnummer"),
    ("artikelhistory", pa.list_(pa.struct(_ITEM_FIELDS))),
]

RAW_SCHEMAS = {
    "csv_sales": _LINE_FIELDS
    + _string_fields("datum kunde artikel vk_menge vk_betrag"),
    "csv_deliveries": _LINE_FIELDS
    + _string_fields("datum kunde_nummer artnr li_menge lieferzeit"),
    "csv_products": _LINE_FIELDS
    + _string_fields("artnr bezeichnung artikelgruppe preis mindestbestellmenge"),
    "csv_stores": _LINE_FIELDS
    + _string_fields("nummer filialname strasse plz ort land bundesland"),
    "json_movements": [
        *_string_fields("source_file tenant"),
        ("filiale", pa.list_(pa.struct(_ENTRY_FIELDS))),
    ],
    "json_masters": _string_fields("source_file tenant feed body"),
    "product_map": [
        *_LINE_FIELDS,
        ("id_product", pa.int64()),
        ("number_product", pa.int64()),
    ],
    "store_map": [
        *_LINE_FIELDS,
        ("id_store", pa.int64()),
        ("number_store", pa.int64()),
    ],
    "pack_rules": [
        *_LINE_FIELDS,
        *_string_fields("number_product_delivery number_product_sales"),
        ("factor", pa.decimal128(10, 4)),
    ],
    "feed_files": [
        *_string_fields("source_file tenant feed dialect header_line"),
        ("arrived_at", pa.timestamp("us")),
    ],
}

_file_counter = count(1)


def stage_tables(data_dir, **tables):
    """Append one Parquet file to each given table and create missing tables empty. Line numbers default to input order."""
    for name, fields in RAW_SCHEMAS.items():
        path = Path(data_dir) / f"{name}.parquet"
        if name in tables or not path.exists():
            rows = [
                {
                    "tenant": row["source_file"].split("/")[0],
                    "line_no": next(_file_counter),
                }
                | row
                for row in tables.get(name, [])
            ]
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(fields)),
                path / f"part-{next(_file_counter)}.parquet",
            )
    return str(data_dir)


def day(day_of_month):
    """Return the date for the given day of January 2025."""
    return date(2025, 1, day_of_month)


def _format_cell(value):
    return None if value is None else str(value)


def _format_date_cell(day_or_date):
    return f"{day_or_date}.1.2025" if isinstance(day_or_date, int) else day_or_date


def _make_row(source_file, **fields):
    return {"source_file": source_file} | {
        name: _format_cell(value) for name, value in fields.items()
    }


def make_sale_row(
    sale_date, quantity, product=7, store=2, file="a", tenant="1001", amount=None
):
    source_file = f"{tenant}/sales/{file}.csv"
    return _make_row(
        source_file,
        datum=_format_date_cell(sale_date),
        kunde=store,
        artikel=product,
        vk_menge=quantity,
        vk_betrag=amount,
    )


def make_delivery_row(delivery_date, quantity, product=7, store=2, file="a"):
    source_file = f"1001/deliveries/{file}.csv"
    return _make_row(
        source_file,
        datum=_format_date_cell(delivery_date),
        kunde_nummer=store,
        artnr=product,
        li_menge=quantity,
    )


def make_product_row(number, name="Semmel", price=None, moq=None, file="a"):
    return _make_row(
        f"1001/products/{file}.csv",
        artnr=number,
        bezeichnung=name,
        preis=price,
        mindestbestellmenge=moq,
    )


def make_movement_document(movement_date, *items, store=2, file="a", tenant="1003"):
    """Build a movement document for one store and day from (product, sold, delivered) tuples."""
    field_names = ("artikelnummer", "verkaufsmenge", "liefermenge")
    history = [
        dict(zip(field_names, map(_format_cell, item), strict=True)) for item in items
    ]
    entry = {
        "datum": _format_date_cell(movement_date),
        "filialnummer": _format_cell(store),
        "artikelhistory": history,
    }
    return {"source_file": f"{tenant}/movements/{file}.json", "filiale": [entry]}


def make_master_document(feed, body, file="a", tenant="1003"):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"source_file": f"{tenant}/{feed}/{file}.json", "feed": feed, "body": text}


def make_mapping_rows(entity, pairs, tenant="1001"):
    """Build lookup rows from (number, id) pairs."""
    source_file = f"{tenant}/mappings/{entity}.parquet"
    return [
        {
            "source_file": source_file,
            f"number_{entity}": number,
            f"id_{entity}": global_id,
        }
        for number, global_id in pairs
    ]


def make_pack_rule(delivery_product, sales_product, factor, tenant="1001"):
    return {
        "source_file": f"{tenant}/mappings/packs.parquet",
        "number_product_delivery": _format_cell(delivery_product),
        "number_product_sales": _format_cell(sales_product),
        "factor": None if factor is None else Decimal(factor),
    }


def make_file_listing_row(
    source_file, header_line=None, arrived_at=datetime(2025, 1, 20, 3)
):
    return {
        "source_file": source_file,
        "feed": source_file.split("/")[1],
        "dialect": source_file.rsplit(".", 1)[1],
        "arrived_at": arrived_at,
        "header_line": header_line,
    }


LOOKUPS = {
    "product_map": make_mapping_rows("product", [(7, 10010007), (29, 10010029)])
    + make_mapping_rows("product", [(7, 10030007)], "1003"),
    "store_map": make_mapping_rows("store", [(2, 100190002)])
    + make_mapping_rows("store", [(2, 100390002)], "1003"),
}


def values(df, *columns):
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def to_multiset(rows):
    """Convert rows to a multiset, normalizing floats to ignore rounding differences."""

    def normalize(value):
        if isinstance(value, list | tuple):
            return tuple(map(normalize, value))
        return (
            float(f"{value * 1.2345678912345:.9e}")
            if isinstance(value, float)
            else value
        )

    return Counter(map(normalize, rows))


def assert_same_rows(actual, expected):
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        not actual_counts - expected_counts and not expected_counts - actual_counts
    ), f"unexpected: {list((actual_counts - expected_counts).items())[:3]}; missing: {list((expected_counts - actual_counts).items())[:3]}"


def run_sql(sql, data_dir):
    """Run SQL over the raw tables in DuckDB and return the (column name, type) pairs and the rows."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = pa.table(connection.sql(sql))
    dtypes = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in result.schema
    ]
    return dtypes, list(
        zip(*(column.to_pylist() for column in result.columns), strict=True)
    )


def get_reference_rows(name, data_dir):
    return run_sql(render_statement(name), data_dir)[1]


def assert_equals_sql(result_df, sql, data_dir):
    """Assert that the DataFrame's schema and rows match the SQL result, ignoring lineage columns."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    actual_df = result_df.drop(*LINEAGE_COLUMNS)
    assert_same_rows(actual_df.collect(), expected_rows)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"columns differ: {set(actual_df.dtypes) - set(expected_dtypes)} against {expected_dtypes}"


def assert_matches_reference(result_df, name, data_dir):
    assert_equals_sql(result_df, render_statement(name), data_dir)


@contextmanager
def untouchable(files):
    """Fail if the block reads or replaces any of these data files. They are temporarily zero-filled to detect reads."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert file.exists(), f"{file} was replaced"
        file.write_bytes(content)


def list_data_files(directory):
    """Return the data files under a directory. Spark gives every written file a unique name."""
    return set(Path(directory).rglob("part-*"))


def read_log_lines(log_dir):
    return [
        line
        for file in sorted(list_data_files(log_dir))
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Crash(Exception):
    """Raised to simulate the application being killed."""


def make_failing_warehouse(warehouse, failing_table):
    """Return a warehouse that crashes on ``failing_table`` after removing its old rows and writing only some new ones."""

    def inject_failure(write_method):
        def wrapper(self, table, df):
            if table != failing_table:
                return write_method(self, table, df)
            write_method(
                warehouse.only_tenants(self.tenants), table, df.sample(0.5, seed=1)
            )
            raise Crash

        return wrapper

    class CrashingWarehouse(Warehouse):
        overwrite = inject_failure(Warehouse.overwrite)
        replace_partitions = inject_failure(Warehouse.replace_partitions)
        append = inject_failure(Warehouse.append)

    return CrashingWarehouse(warehouse.spark, warehouse.root)
