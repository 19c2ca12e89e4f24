"""Per-feed normalisers that convert a dialect's raw cells to typed bronze rows with standard column names.

Each returns all rows of its feed, with unparseable rows flagged (see :func:`cells.cast_cells`).
``extra`` adds fields that bronze doesn't store, or overrides the type of an existing field.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dayshelf.config import CsvDialect, JsonDialect
from dayshelf.functions.addresses import (
    parse_address_lines,
    address_lines,
    format_address,
)
from dayshelf.operators.cells import (
    DATE,
    KEY,
    NUMBER,
    NUMBER_OR_ZERO,
    TEXT,
    TEXT_OR_EMPTY,
    INTEGER_OR_ZERO,
    CellSchema,
    CellType,
    parse_cells,
    cast_cells,
)
from dayshelf.operators.documents import (
    extract_master_cells,
    extract_movement_entries,
    explode_movement_items,
)

# Per feed: output column -> (dialect field, cell type).
SALES_FIELDS = {
    "target_date": ("date", DATE),
    "number_store": ("store", KEY),
    "number_product": ("product", KEY),
    "sales_qty": ("quantity", NUMBER_OR_ZERO),
}
DELIVERY_FIELDS = {
    "target_date": ("date", DATE),
    "number_store": ("store", KEY),
    "number_product": ("product", KEY),
    "delivery_qty": ("quantity", NUMBER_OR_ZERO),
    "delivery_batch": ("batch", TEXT),
}
CSV_PRODUCT_FIELDS = {
    "number_product": ("product", KEY),
    "product_name": ("name", TEXT),
    "product_group": ("group", TEXT),
    "price": ("price", NUMBER),
    "moq": ("moq", INTEGER_OR_ZERO),
}
CSV_STORE_FIELDS = {
    "number_store": ("store", KEY),
    "store_name": ("name", TEXT),
    "street": ("street", TEXT_OR_EMPTY),
    "postal_code": ("postal_code", TEXT_OR_EMPTY),
    "city": ("city", TEXT_OR_EMPTY),
    "country": ("country", TEXT),
    "state": ("state", TEXT),
}
MOVEMENT_FIELDS = {
    "target_date": ("date", DATE),
    "number_store": ("store", KEY),
    "number_product": ("product", KEY),
    "sales_qty": ("sold", NUMBER_OR_ZERO),
    "delivery_qty": ("delivered", NUMBER_OR_ZERO),
    "delivery_batch": ("batch", TEXT),
}
PRICE_FIELDS = {"number_product": ("product", KEY), "price": ("price", NUMBER)}
JSON_PRODUCT_FIELDS = {
    "number_product": ("product", KEY),
    "product_name": ("name", TEXT),
    "product_group": ("group", TEXT),
    "moq": ("moq", INTEGER_OR_ZERO),
}
JSON_STORE_FIELDS = {
    "number_store": ("store", KEY),
    "store_name": ("name", TEXT),
    "address_lines": ("address", CellType(address_lines)),
}


def csv_sales(
    lines: DataFrame, dialect: CsvDialect, **extra: tuple[str, CellType]
) -> DataFrame:
    """Normalise CSV sales lines, keeping negative quantities (returns)."""
    return _normalize_csv_feed(lines, "sales", dialect, SALES_FIELDS | extra)


def csv_deliveries(
    lines: DataFrame, dialect: CsvDialect, **extra: tuple[str, CellType]
) -> DataFrame:
    """Normalise CSV delivery lines without converting packs to selling units."""
    return _normalize_csv_feed(lines, "deliveries", dialect, DELIVERY_FIELDS | extra)


def csv_products(lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Normalise all CSV snapshots of the product master."""
    return _normalize_csv_feed(lines, "products", dialect, CSV_PRODUCT_FIELDS)


def csv_stores(lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Normalise all CSV snapshots of the store master and add a display address."""
    return _with_display_address(
        _normalize_csv_feed(lines, "stores", dialect, CSV_STORE_FIELDS)
    )


def json_movements(
    documents: DataFrame, dialect: JsonDialect, **extra: tuple[str, CellType]
) -> DataFrame:
    """Flatten nested store-day documents to one row per item, each with a sales and a delivery quantity."""
    source_names = {**dialect.entries, **dialect.items}
    cell_schema = {
        column: (source_names[field].lower(), cell_type)
        for column, (field, cell_type) in (MOVEMENT_FIELDS | extra).items()
    }
    entries = parse_cells(extract_movement_entries(documents, dialect), cell_schema)
    return cast_cells(
        explode_movement_items(entries, dialect), cell_schema, ["entry_no", "item_no"]
    )


def json_prices(documents: DataFrame, dialect: JsonDialect) -> DataFrame:
    """Normalise JSON price list records. They have no date, so ``target_date`` is null."""
    return _normalize_master_feed(
        documents, "prices", dialect, PRICE_FIELDS
    ).selectExpr("date(NULL) AS target_date", "*")


def json_products(
    documents: DataFrame, dialect: JsonDialect, **extra: tuple[str, CellType]
) -> DataFrame:
    """Normalise JSON product master records. Their prices come from the price lists."""
    return _normalize_master_feed(
        documents, "products", dialect, JSON_PRODUCT_FIELDS | extra
    )


def json_stores(documents: DataFrame, dialect: JsonDialect) -> DataFrame:
    """Normalise JSON store records, splitting the multi-line address into fields."""
    stores = _normalize_master_feed(documents, "stores", dialect, JSON_STORE_FIELDS)
    return _with_display_address(
        stores.withColumns(parse_address_lines(col("address_lines")))
    )


def _normalize_csv_feed(
    lines: DataFrame, feed: str, dialect: CsvDialect, fields: CellSchema
) -> DataFrame:
    source_names = dialect.columns(feed)
    return cast_cells(
        lines,
        {
            column: (source_names[field], cell_type)
            for column, (field, cell_type) in fields.items()
        },
        ["line_no"],
    )


def _normalize_master_feed(
    documents: DataFrame, feed: str, dialect: JsonDialect, fields: CellSchema
) -> DataFrame:
    cell_schema = {
        column: (dialect.names(feed)[field], cell_type)
        for column, (field, cell_type) in fields.items()
    }
    records = extract_master_cells(
        documents, feed, dialect, [name for name, _ in cell_schema.values()]
    )
    return cast_cells(records, cell_schema, ["record_no"])


def _with_display_address(stores: DataFrame) -> DataFrame:
    return stores.withColumn(
        "store_address", format_address("street", "postal_code", "city")
    )
