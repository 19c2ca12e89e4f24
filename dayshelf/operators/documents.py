"""Flatten JSON documents into raw rows, one per entry, item or master record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer

from dayshelf.columns import TENANT_COL
from dayshelf.config import JsonDialect
from dayshelf.functions.envelopes import (
    get_field_names,
    unmark_value,
    extract_record_values,
    unwrap_records,
)
from dayshelf.functions.sql_text import quoted
from dayshelf.operators.frames import with_columns_evaluated_once, union_all
from dayshelf.schemas import FILE_FAULTS

# Required fields for each master feed. The first is its business key (the store or product number).
REQUIRED_FIELDS = {
    "prices": ("product", "price"),
    "products": ("product", "name"),
    "stores": ("store", "name", "address"),
}


def get_required_fields(feed: str, dialect: JsonDialect) -> list[str]:
    """Return the names of a master feed's required fields in the given dialect."""
    return [dialect.names(feed)[role] for role in REQUIRED_FIELDS[feed]]


def extract_movement_entries(documents: DataFrame, dialect: JsonDialect) -> DataFrame:
    """Return one raw row per store-day entry, with a 1-based ``entry_no``. ``present`` is false for null entries."""
    entries_col = quoted(dialect.wrappers["movements"].lower())
    lineage_cols = _lineage_columns(documents)
    exploded = documents.selectExpr(
        *lineage_cols, f"posexplode({entries_col}) AS (entry_index, entry)"
    )
    return exploded.selectExpr(
        *lineage_cols,
        "entry_index + 1L AS entry_no",
        "entry IS NOT NULL AS present",
        "entry.*",
    )


def explode_movement_items(entries: DataFrame, dialect: JsonDialect) -> DataFrame:
    """Explode entries into one raw row per item, keeping the parent entry's columns.

    An entry without items yields a placeholder row with ``item_no`` 0, so the store-day is not dropped.
    """
    items_col = quoted(dialect.entries["items"].lower())
    items = entries.selectExpr(
        f"* EXCEPT ({items_col})",
        f"posexplode_outer({items_col}) AS (item_index, item)",
    )
    return items.selectExpr(
        "* EXCEPT (item_index, item)", "ifnull(item_index + 1L, 0) AS item_no", "item.*"
    )


def extract_entry_contents(documents: DataFrame, dialect: JsonDialect) -> DataFrame:
    """Return one row per non-null entry with its raw date, store and list of product numbers."""
    entry_cols = {role: quoted(name.lower()) for role, name in dialect.entries.items()}
    return (
        extract_movement_entries(documents, dialect)
        .filter("present")
        .selectExpr(
            "source_file AS _source_file",
            f"tenant AS {TENANT_COL}",
            "entry_no",
            entry_cols["date"],
            entry_cols["store"],
            f"{entry_cols['items']}.{quoted(dialect.items['product'].lower())} AS product_numbers",
        )
    )


def extract_master_records(
    documents: DataFrame, feed: str, dialect: JsonDialect
) -> DataFrame:
    """Return one row per ``record`` of a master feed, with a 1-based ``record_no`` within its file.

    A file without records yields one row with a null record. Already extracted input is returned unchanged, so a
    job that needs the records twice only has to unwrap them once.
    """
    if "record" in documents.columns:
        return documents
    # Only price lists are known to have nested wrappers; in other feeds any single object is treated as a record.
    identifying_fields = get_required_fields(feed, dialect) if feed == "prices" else ()
    records = posexplode_outer(
        unwrap_records("body", dialect.wrappers[feed], identifying_fields)
    )
    return (
        documents.filter(f"feed = '{feed}'")
        .select("*", records.alias("record_index", "record"))
        .selectExpr(
            *_lineage_columns(documents),
            "feed",
            "record_index + 1L AS record_no",
            "record",
        )
    )


def extract_master_cells(
    documents: DataFrame, feed: str, dialect: JsonDialect, fields: Sequence[str]
) -> DataFrame:
    """Return the records from :func:`extract_master_records`, with one text column for each of ``fields``."""
    records = extract_master_records(documents, feed, dialect)
    records = records.dropna(
        "all",
        subset=[name for name in ("record", FILE_FAULTS) if name in records.columns],
    )
    marked = with_columns_evaluated_once(
        records, {"marked": extract_record_values("record", fields)}
    )
    return marked.withColumns(
        {name: unmark_value(f"marked.{quoted(name)}") for name in fields}
    )


def build_record_catalog(documents: DataFrame, dialect: JsonDialect) -> DataFrame:
    """List every master feed record with its field names and raw store or product number."""

    def build_feed_catalog(feed: str) -> DataFrame:
        key_field = get_required_fields(feed, dialect)[0]
        return (
            extract_master_cells(documents, feed, dialect, [key_field])
            .withColumn("field_names", get_field_names("record"))
            .selectExpr(
                "source_file AS _source_file",
                f"tenant AS {TENANT_COL}",
                "feed",
                "record_no",
                "field_names",
                f"{quoted(key_field)} AS raw_number",
            )
        )

    return union_all(map(build_feed_catalog, REQUIRED_FIELDS))


def _lineage_columns(documents: DataFrame) -> list[str]:
    return [
        name
        for name in ("source_file", "tenant", FILE_FAULTS)
        if name in documents.columns
    ]
