"""Schemas of the bronze, silver and gold tables."""

from dayshelf.columns import (
    PUBLISHED_DECIMAL_TYPE,
    QUANTITY_TYPE,
    SERIES_KEY,
    TENANT_COL,
    TOTAL_TYPE,
    Columns,
)


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_DAY_KEY = {"target_date": "date"} | _string_columns("number_store", "number_product")
_SERIES = _string_columns(*SERIES_KEY)
_SALES_COLUMNS = {"sales_qty": QUANTITY_TYPE}
_DELIVERY_COLUMNS = {"delivery_qty": QUANTITY_TYPE, "delivery_batch": "string"}
_PRODUCT_TEXT = _string_columns("number_product", "product_name", "product_group")
_PRODUCT = _PRODUCT_TEXT | {"price": QUANTITY_TYPE, "moq": "int"}
_STORE = _string_columns(
    "number_store",
    "store_name",
    "street",
    "postal_code",
    "city",
    "country",
    "state",
    "store_address",
)
_TENANT = _string_columns(TENANT_COL)
_SOURCE_FILE = _string_columns("_source_file")
_CSV_ORIGIN = _TENANT | _SOURCE_FILE | {"line_no": "bigint"}
_JSON_ORIGIN = _TENANT | _SOURCE_FILE | {"record_no": "bigint"}
_LAST_SEEN = {"last_file": "string", "last_position": "bigint"}
_LINEAGE = {"_ingest_ts": "timestamp", "_row_hash": "bigint"}
_GRAIN = {"id_product": "bigint", "id_store": "bigint", "target_date": "date"}

MEASURES = ("sales_qty", "return_qty", "delivery_qty")

# Bronze: the normalised schema of each feed.
FEEDS: dict[str, Columns] = {
    "sales": _DAY_KEY | _SALES_COLUMNS | _CSV_ORIGIN,
    "deliveries": _DAY_KEY | _DELIVERY_COLUMNS | _CSV_ORIGIN,
    "movements": _DAY_KEY
    | _SALES_COLUMNS
    | _DELIVERY_COLUMNS
    | _TENANT
    | _SOURCE_FILE
    | {"entry_no": "bigint", "item_no": "bigint"},
    "csv_products": _PRODUCT | _CSV_ORIGIN,
    "json_products": _PRODUCT_TEXT | {"moq": "int"} | _JSON_ORIGIN,
    "prices": {
        "target_date": "date",
        "number_product": "string",
        "price": QUANTITY_TYPE,
    }
    | _JSON_ORIGIN,
    "csv_stores": _STORE | _CSV_ORIGIN,
    "json_stores": _STORE | _JSON_ORIGIN,
}
QUARANTINE = {
    "bad_cells": "array<struct<field_name string, raw_value string, reason string>>",
    "quarantined": "boolean",
}
# File-level errors, with the same type as ``bad_cells``. Emitted in an extra raw row that is quarantined at position 0.
FILE_FAULTS = "file_faults"
FILE_FINDINGS = _string_columns(
    TENANT_COL, "feed", "_source_file", "reason", "field_name", "detail"
)
ENRICHED_PRODUCTS = _PRODUCT | _JSON_ORIGIN

# Bronze: the deduplication columns used when merging feeds, and the merged table schemas.
MOVEMENT_LINE = _DAY_KEY | _SALES_COLUMNS | _DELIVERY_COLUMNS | _TENANT | _SOURCE_FILE
DELIVERY_LINE = _DAY_KEY | _DELIVERY_COLUMNS | _TENANT
PRODUCT_VERSION = _PRODUCT | _TENANT
STORE_VERSION = _STORE | _TENANT

SALES_ALL = (
    _DAY_KEY | _SALES_COLUMNS | _TENANT | _SOURCE_FILE | _DELIVERY_COLUMNS | _LINEAGE
)
DELIVERIES_ALL = DELIVERY_LINE | _SALES_COLUMNS | _SOURCE_FILE | _LINEAGE
PRODUCTS_ALL = PRODUCT_VERSION | _LAST_SEEN | _LINEAGE
STORES_ALL = STORE_VERSION | _LAST_SEEN | _LINEAGE

# Silver.
PRODUCT_MAPPING = (
    {"id_product": "bigint"}
    | _string_columns("number_product", TENANT_COL)
    | {"in_force": "boolean"}
)
STORE_MAPPING = (
    {"id_store": "bigint"}
    | _string_columns("number_store", TENANT_COL)
    | {"in_force": "boolean"}
)
PRODUCTS = {"id_product": "bigint"} | PRODUCTS_ALL
STORES = {"id_store": "bigint"} | STORES_ALL
PAIR_MOVEMENTS = (
    _GRAIN | dict.fromkeys(MEASURES, QUANTITY_TYPE) | {"stockout": "boolean"}
)
SALES_DAILY = (
    PAIR_MOVEMENTS
    | _TENANT
    | _LINEAGE
    | _string_columns("number_product", "number_store")
)
REJECTS = _SERIES | {
    "target_date": "date",
    "sales_qty": QUANTITY_TYPE,
    "delivery_qty": QUANTITY_TYPE,
    "reason": "string",
}
DAILY_SALES = _SERIES | {
    "target_date": "date",
    "sales_qty": QUANTITY_TYPE,
    "line_count": "bigint",
}
_STOCKOUT_STATS = {
    "stockout": "boolean",
    "stockout_days": "bigint",
    "last_stockout_date": "date",
}
SERIES_STATUS = (
    _SERIES | {"last_date": "date", "stock_balance": TOTAL_TYPE} | _STOCKOUT_STATS
)
STANDINGS = (
    _SERIES
    | {"last_date": "date", "net_total": TOTAL_TYPE}
    | _STOCKOUT_STATS
    | {"next_month": "date"}
)

# Gold.
DIM_PRODUCT = (
    {"id_product": "bigint"}
    | _PRODUCT_TEXT
    | {"moq": "int", "price_current": PUBLISHED_DECIMAL_TYPE}
)
DIM_STORE = {"id_store": "bigint"} | _STORE
FACT = (
    _GRAIN
    | dict.fromkeys(MEASURES, PUBLISHED_DECIMAL_TYPE)
    | {"stockout": "boolean", "price": PUBLISHED_DECIMAL_TYPE}
)
PAIR_SPANS = {
    "id_store": "bigint",
    "id_product": "bigint",
    "first_day": "date",
    "last_day": "date",
}
ML_VIEW = _GRAIN | {"sales_qty": PUBLISHED_DECIMAL_TYPE, "stockout": "boolean"}
APP_VIEW = (
    FACT
    | _string_columns("product_name", "number_product")
    | {"moq": "int"}
    | _string_columns("number_store", "store_name", "store_address")
)
