"""Raw table schemas and the source interface. Feed values are strings; the bronze layer casts them."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dayshelf.columns import Columns
from dayshelf.config import DEFAULT_CONFIG, CsvDialect, JsonDialect, MartConfig
from dayshelf.functions.sql_text import to_ddl
from dayshelf.operators.frames import conform_to_schema, union_all
from dayshelf.storage.files import exists

CSV_TABLES = {
    "csv_sales": "sales",
    "csv_deliveries": "deliveries",
    "csv_products": "products",
    "csv_stores": "stores",
}
JSON_TABLES = ("json_movements", "json_masters")
JSON_MASTER_FEEDS = ("prices", "products", "stores")
LISTING_TABLE = "feed_files"
EXPORT_TABLES = (*CSV_TABLES, *JSON_TABLES, LISTING_TABLE)
# Maps (dialect, feed) to its raw table.
FEED_TABLES = {
    **{("csv", feed): table for table, feed in CSV_TABLES.items()},
    ("json", "movements"): "json_movements",
    **{("json", feed): "json_masters" for feed in JSON_MASTER_FEEDS},
}

# Split a large backlog into batches so that a failure only requires reprocessing one batch.
FILES_PER_BATCH = 10_000

_FILE_COLUMNS = {"source_file": "string", "tenant": "string"}
_LINE_COLUMNS = {"source_file": "string", "line_no": "bigint", "tenant": "string"}

LOOKUP_COLUMNS = {
    "product_map": {"id_product": "bigint", "number_product": "bigint"},
    "store_map": {"id_store": "bigint", "number_store": "bigint"},
    "pack_rules": {
        "number_product_delivery": "string",
        "number_product_sales": "string",
        "factor": "decimal(10,4)",
    },
}


def csv_columns(feed: str, dialect: CsvDialect) -> Columns:
    """Return a CSV feed's raw schema: source file, line number and tenant, followed by the data columns."""
    return _LINE_COLUMNS | dict.fromkeys(dialect.columns(feed).values(), "string")


def movement_columns(
    dialect: JsonDialect, normalise_name: Callable[[str], str] = str
) -> Columns:
    """Return the nested schema of a movement document: store-day entries, each with an array of items."""
    entry_names = {role: normalise_name(name) for role, name in dialect.entries.items()}
    item_ddl = to_ddl(
        {normalise_name(name): "string" for name in dialect.items.values()}
    )
    fields = {
        entry_names["date"]: "string",
        entry_names["store"]: "string",
        entry_names["items"]: f"array<struct<{item_ddl}>>",
    }
    return {
        normalise_name(
            dialect.wrappers["movements"]
        ): f"array<struct<{to_ddl(fields)}>>"
    }


def raw_columns(table: str, config: MartConfig) -> Columns:
    """Return the declared schema of a raw table."""
    if table in CSV_TABLES:
        return csv_columns(CSV_TABLES[table], config.csv)
    if table in LOOKUP_COLUMNS:
        return _LINE_COLUMNS | LOOKUP_COLUMNS[table]
    file_level_schemas = {
        "json_movements": movement_columns(config.json, str.lower),
        "json_masters": {"feed": "string", "body": "string"},
        LISTING_TABLE: {
            "feed": "string",
            "dialect": "string",
            "arrived_at": "timestamp_ntz",
            "header_line": "string",
        },
    }
    return _FILE_COLUMNS | file_level_schemas[table]


@dataclass(frozen=True)
class RawSource(ABC):
    """Base class for reading raw input under a root directory.

    Exports can be filtered by tenant or file. Lookups are never filtered, because a global ID
    belongs to the tenant in its prefix, regardless of which tenant supplied it.
    """

    spark: SparkSession
    root: str
    config: MartConfig = DEFAULT_CONFIG
    tenants: tuple[str, ...] | None = None
    files: DataFrame | None = None
    opened: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not exists(self.spark, self.root):
            raise FileNotFoundError(f"no raw input at {self.root}")

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read the raw table of a feed or lookup, with the schema from :func:`raw_columns`."""

    def checked_table(self, name: str) -> DataFrame:
        """Read a feed's raw table. File-based sources add ``file_faults`` and a row for each invalid file."""
        return self.table(name)

    @abstractmethod
    def stream(
        self,
        name: str,
        state_dir: str,
        ingested_files: DataFrame | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Read :meth:`checked_table` as a stream of newly added files.

        The source may persist state in ``state_dir`` and may skip any ``source_file`` in ``ingested_files``.
        """

    @abstractmethod
    def listing(self, *feeds: str) -> DataFrame:
        """List the landed files, including empty ones, for the given feeds (all feeds by default).

        Columns: ``source_file``, ``tenant``, ``feed``, ``arrived_at`` and, for CSV files, ``has_header``.
        """

    @abstractmethod
    def export_files(self) -> DataFrame:
        """Return one row per file of each export table: ``raw_table``, ``tenant`` and ``source_file``."""

    @abstractmethod
    def absent_feeds(self) -> DataFrame:
        """Return the ``tenant``, ``feed`` and expected path (``source_file``) of each missing feed."""

    @abstractmethod
    def missing_lookups(self) -> list[str]:
        """List the missing lookups that are required to build the mart."""

    @abstractmethod
    def with_fixed_lookups(self) -> Self:
        """Return this source pinned to its current lookups."""

    @abstractmethod
    def snapshot(self) -> Self:
        """Return this source pinned to its current exports, so that all steps of a job see the same files."""

    def lookup_rows(self) -> DataFrame:
        """Union all three lookups for ad hoc queries, keeping each row's source file and line number."""
        columns = {"lookup_name": "string"} | _LINE_COLUMNS
        for lookup_columns in LOOKUP_COLUMNS.values():
            columns |= lookup_columns
        lookup_dfs = (
            self.table(name).selectExpr(f"'{name}' AS lookup_name", "*")
            for name in LOOKUP_COLUMNS
        )
        return union_all(conform_to_schema(df, columns) for df in lookup_dfs)

    def only_tenants(self, tenants: Iterable[str]) -> Self:
        """Return a copy with exports filtered to the given tenants."""
        tenants = tuple(tenants)
        files = (
            None
            if self.files is None
            else self.files.filter(self.files["tenant"].isin(list(tenants)))
        )
        return replace(self, tenants=tenants, files=files)

    def only_files(self, files: DataFrame) -> Self:
        """Return a copy filtered to a subset of the files listed by :meth:`export_files`."""
        return replace(self, files=files)

    def with_rows(self, name: str, df: DataFrame) -> Self:
        """Return a copy with one table overridden by rows already read from this source, such as a micro-batch."""
        return replace(self, opened={**self.opened, name: df})

    def only_item_fields(self, roles: Collection[str]) -> Self:
        """Return a copy that reads only the given movement item fields. Spark doesn't prune through two nested arrays."""
        items = {
            role: name for role, name in self.config.json.items.items() if role in roles
        }
        return replace(
            self,
            config=replace(self.config, json=replace(self.config.json, items=items)),
        )

    def _chosen_files(self, table: str) -> DataFrame:
        return self.files.filter(f"raw_table = '{table}'").select("source_file")

    def _wanted_tenants(self, table: str = LISTING_TABLE) -> list[str] | None:
        """Return the tenants to read from a table, or None for all tenants."""
        if not self.config.tenants:
            return None if self.tenants is None else list(self.tenants)
        return [
            tenant
            for tenant, dialect in self.config.tenants.items()
            if (table == LISTING_TABLE or table.startswith(dialect))
            and (self.tenants is None or tenant in self.tenants)
        ]
