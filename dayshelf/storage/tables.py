"""Warehouse table definitions: location, schema and physical layout."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from dayshelf import schemas
from dayshelf.columns import (
    STORE_PRODUCT_DAY_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    TENANT_COL,
    TOTAL_TYPE,
    Columns,
)
from dayshelf.operators.calendar import month_bucket


@dataclass(frozen=True)
class Partition:
    """A partition column's type and the SQL expression that computes its value."""

    sql_type: str
    value: str


BY_TENANT = {"tenant": Partition("string", TENANT_COL)}
BY_PRODUCT_TENANT = {"tenant": Partition("string", "left(string(id_product), 4)")}
BY_STORE_TENANT = {"tenant": Partition("string", "left(string(id_store), 4)")}
BY_LOAD = BY_TENANT | {"load_no": Partition("bigint", "load_no")}
BY_DAY = {"target_date": Partition("date", "target_date")}
# New rows mostly have recent dates, so they touch few weekly partitions regardless of history length. Null and
# out-of-range dates share one partition, which bounds the partition count.
_WEEK = "IF(year(target_date) BETWEEN 2000 AND 2049, string(trunc(target_date, 'week')), 'other')"
BY_WEEK = {"week": Partition("string", _WEEK)}
BY_MONTH = {"month": Partition("date", month_bucket("target_date"))}
BY_NEXT_MONTH = {"month": Partition("date", "next_month")}


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table.

    Rows are sorted by ``order`` within each file, so that readers can skip row groups. ``written_as_read``
    skips the pre-write shuffle, for input where each task already holds few tenants. If ``hashed_key`` is set,
    ``_row_hash`` is computed from those columns after the shuffle, because hashes don't compress in shuffle data.
    """

    layer: str
    name: str
    columns: Columns
    partitions: Mapping[str, Partition] = field(default_factory=lambda: BY_TENANT)
    order: tuple[str, ...] = ()
    file_format: str = "parquet"
    written_as_read: bool = field(default=False, compare=False)
    hashed_key: tuple[str, ...] = ()

    @property
    def all_columns(self) -> Columns:
        """The declared columns together with the partition columns."""
        return {
            **self.columns,
            **{name: partition.sql_type for name, partition in self.partitions.items()},
        }

    def as_read(self) -> Self:
        """Return a copy that skips the pre-write shuffle, for rows already clustered by the partition columns."""
        return replace(self, written_as_read=True)


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def _log_table(
    name: str, columns: Columns, partitions: Mapping[str, Partition] = BY_TENANT
) -> Table:
    """Define a log table stored as JSON Lines, which both ``grep`` and Spark can read."""
    return Table("monitoring", name, columns, partitions, file_format="json")


# Bronze. Unparseable rows are stored in the same table as valid ones, in the ``quarantined=true`` partition.
_BY_QUARANTINE_STATUS = BY_LOAD | {"quarantined": Partition("boolean", "quarantined")}
FEEDS = {
    name: Table(
        "bronze",
        name,
        {**columns, **schemas.QUARANTINE},
        _BY_QUARANTINE_STATUS,
        written_as_read=True,
    )
    for name, columns in schemas.FEEDS.items()
}
# ``size`` is set for landing files ingested by a batch job; ``run_no`` and ``batch_id`` for files ingested by a stream.
_INGESTED_FILES_SCHEMA = (
    _string_columns("raw_table", TENANT_COL, "source_file")
    | _bigint_columns("load_no", "size", "batch_id")
    | {"run_no": "int"}
)
INGESTED_FILES = Table("bronze", "taken_files", _INGESTED_FILES_SCHEMA, BY_LOAD)
STREAMED_FILES_PATH = "checkpoints/streamed_files"
ENRICHED_PRODUCTS = Table("bronze", "enriched_products", schemas.ENRICHED_PRODUCTS)
SALES_ALL = Table("bronze", "sales_all", schemas.SALES_ALL, BY_LOAD | BY_MONTH)
DELIVERIES_ALL = Table(
    "bronze", "deliveries_all", schemas.DELIVERIES_ALL, BY_LOAD | BY_MONTH
)
PRODUCTS_ALL = Table("bronze", "products_all", schemas.PRODUCTS_ALL)
STORES_ALL = Table("bronze", "stores_all", schemas.STORES_ALL)
MERGED = (SALES_ALL, DELIVERIES_ALL, PRODUCTS_ALL, STORES_ALL)

# Silver.
MAPPINGS = {
    "product": Table("silver", "product_mapping", schemas.PRODUCT_MAPPING),
    "store": Table("silver", "store_mapping", schemas.STORE_MAPPING),
}
MASTERS = {
    "product": Table("silver", "products", schemas.PRODUCTS),
    "store": Table("silver", "stores", schemas.STORES),
}
SALES_DAILY = Table(
    "silver",
    "sales_daily",
    schemas.SALES_DAILY,
    BY_TENANT | BY_MONTH,
    hashed_key=tuple(SERIES_DAY_KEY),
)
STANDINGS = Table("silver", "standings", schemas.STANDINGS, BY_TENANT | BY_NEXT_MONTH)
UNUSABLE_MOVEMENTS = Table(
    "silver", "unusable_movements", schemas.REJECTS, BY_TENANT | BY_MONTH
)
LOOKUP_DIGESTS = Table(
    "silver", "lookup_digests", _string_columns(TENANT_COL) | _bigint_columns("digest")
)
SILVER = (*MAPPINGS.values(), *MASTERS.values(), SALES_DAILY)

# Gold.
DIM_PRODUCT = Table("gold", "dim_product", schemas.DIM_PRODUCT, BY_PRODUCT_TENANT)
DIM_STORE = Table("gold", "dim_store", schemas.DIM_STORE, BY_STORE_TENANT)
FACT = Table(
    "gold",
    "fact_daily_store_product",
    schemas.FACT,
    BY_STORE_TENANT | BY_MONTH,
    tuple(STORE_PRODUCT_DAY_KEY),
)
ML_VIEW = Table(
    "gold",
    "features_ml_daily",
    schemas.ML_VIEW,
    BY_STORE_TENANT | BY_MONTH,
    tuple(STORE_PRODUCT_DAY_KEY),
)
APP_VIEW = Table(
    "gold",
    "app_view_daily",
    schemas.APP_VIEW,
    BY_STORE_TENANT | BY_MONTH,
    tuple(STORE_PRODUCT_DAY_KEY),
)
PAIR_SPANS = Table("gold", "pair_spans", schemas.PAIR_SPANS, BY_STORE_TENANT)
UNMAPPED_MOVEMENTS = Table(
    "gold", "unmapped_movements", schemas.REJECTS, BY_TENANT | BY_MONTH
)
FACT_EXPORT_PATH = "exports/ordered_fact"
GOLD = (DIM_PRODUCT, DIM_STORE, FACT, ML_VIEW, APP_VIEW)

# Monitoring.
REJECTED_MOVEMENTS = Table("monitoring", "rejected_movements", schemas.REJECTS)
EMPTY_FILES = _log_table(
    "empty_files", _string_columns(TENANT_COL, "_source_file", "kind"), BY_LOAD
)
EMPTY_SALES_LOG = "monitoring/empty_sales_log"
ISSUE_LOG = "monitoring/issue_log"
PARSE_ERRORS = _log_table(
    "parse_errors",
    _string_columns("feed", TENANT_COL, "_source_file")
    | _bigint_columns("record_no", "item_no")
    | _string_columns("field_name", "raw_value", "reason"),
    BY_LOAD,
)
INVALID_FILES = _log_table("faulty_files", schemas.FILE_FINDINGS, BY_LOAD)
MISSING_FEEDS = _log_table("absent_feeds", schemas.FILE_FINDINGS)
INPUT_CHECK = _log_table("input_check", schemas.FILE_FINDINGS)
_FIELD_COVERAGE_SCHEMA = (
    _string_columns(TENANT_COL, "feed", "field_name")
    | _bigint_columns(
        "file_count",
        "files_without_records",
        "files_lacking",
        "record_count",
        "records_with_field",
    )
    | {"passed": "boolean"}
)
MISSING_FIELDS = {
    feed: _log_table(f"missing_fields/{feed}", _FIELD_COVERAGE_SCHEMA, BY_LOAD)
    for feed in ("prices", "products", "stores")
}
DUPLICATE_KEYS = {
    lookup: _log_table(
        f"repeated_keys/{lookup}",
        _string_columns("lookup_name", TENANT_COL, "lookup_key")
        | _bigint_columns("row_count"),
    )
    for lookup in ("product_map", "store_map", "pack_rules")
}
_MISSING_MAPPING_SCHEMA = (
    _string_columns("kind", TENANT_COL, "local_number")
    | _bigint_columns("row_count")
    | {
        "first_date": "date",
        "last_date": "date",
        "sales_qty": TOTAL_TYPE,
        "delivery_qty": TOTAL_TYPE,
    }
)
MISSING_MAPPINGS = {
    kind: _log_table(f"missing_{kind}_mappings", _MISSING_MAPPING_SCHEMA)
    for kind in ("product", "store")
}
DUPLICATES = _log_table(
    "duplicates",
    _string_columns("table_name", *SERIES_KEY)
    | {"target_date": "date"}
    | _bigint_columns("input_rows", "kept_rows"),
)
ID_PREFIX_ERRORS = _log_table(
    "id_prefix_errors",
    _string_columns("kind", TENANT_COL, "_source_file")
    | _bigint_columns("line_no", "global_id", "local_number")
    | _string_columns("id_tenant"),
)
RUN_REPORT = _log_table(
    "daily_run_report",
    _string_columns(TENANT_COL, "feed")
    | {"run_date": "date"}
    | _bigint_columns("file_count", "empty_files", "good_rows", "bad_rows", "late_rows")
    | {"newest_date": "date"},
)

# All tables partitioned by load number.
LOAD_TABLES = (
    *FEEDS.values(),
    *(INGESTED_FILES, SALES_ALL, DELIVERIES_ALL),
    *(EMPTY_FILES, PARSE_ERRORS, INVALID_FILES, *MISSING_FIELDS.values()),
)

# The daily table maintained by upserts, its source lines, and its per-series stock balances.
DAILY_BY_DATE = Table(
    "silver", "sales_daily_by_date", schemas.SALES_DAILY, BY_DAY, tuple(SERIES_KEY)
)
DAILY_BY_DATE_LINES = Table(
    "silver", "sales_daily_by_date_lines", schemas.MOVEMENT_LINE, BY_TENANT | BY_WEEK
)
DAILY_BY_DATE_SERIES_STATE = Table(
    "silver", "sales_daily_by_date_standings", schemas.STANDINGS, STANDINGS.partitions
)
