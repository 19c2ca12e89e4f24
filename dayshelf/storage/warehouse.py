"""Read and write warehouse tables under a root directory."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dayshelf.functions.lineage import hash_keys
from dayshelf.functions.sql_text import sql_in, to_ddl
from dayshelf.operators.frames import conform_to_schema, empty_frame
from dayshelf.session import WRITE_OPTIONS, run_in_parallel, storage_settings
from dayshelf.storage import files
from dayshelf.storage.tables import Table

# A scanned row's tenant, taken from the partition column. Spark reads an empty partition value back as null.
TENANT_PARTITION_EXPR = "ifnull(tenant, '')"

_SUCCESS_MARKER = "_SUCCESS"
_MAX_CONCURRENT_DELETES = 16


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under ``root``. If ``tenants`` is set, reads and overwrites are scoped to them."""

    spark: SparkSession
    root: str
    tenants: tuple[str, ...] | None = None

    def only_tenants(self, tenants: Iterable[str] | None) -> Self:
        """Return a copy scoped to the given tenants, or to all tenants if None."""
        return replace(self, tenants=None if tenants is None else tuple(tenants))

    def path(self, table: Table | str) -> str:
        """Return a table's directory, or resolve a relative path against the warehouse root."""
        return f"{self.root}/{table if isinstance(table, str) else f'{table.layer}/{table.name}'}"

    def exists(self, table: Table) -> bool:
        """Return whether the table's directory exists, even if no write has been committed."""
        return files.exists(self.spark, self.path(table))

    def is_complete(self, table: Table) -> bool:
        """Return whether a write to the table has been committed."""
        return files.exists(self.spark, f"{self.path(table)}/{_SUCCESS_MARKER}")

    def read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Read a table with its declared schema, even if it is empty."""
        return self.scan(table, missing_ok).selectExpr(*table.columns)

    def scan(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Like :meth:`read`, but include the partition columns to allow partition pruning."""
        if missing_ok and not self.exists(table):
            return empty_frame(self.spark, table.all_columns)
        if not (
            paths := [files.escape_glob(path) for path in self._folders_to_list(table)]
        ):
            return empty_frame(self.spark, table.all_columns)
        with storage_settings(self.spark):
            df = self.spark.read.load(
                paths,
                table.file_format,
                to_ddl(table.all_columns),
                basePath=self.path(table),
            )
        return (
            df
            if self.tenants is None
            else df.filter(sql_in(TENANT_PARTITION_EXPR, self.tenants))
        )

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table, or only the selected tenants' rows, and read the result back."""
        if self.tenants is None:
            self._write(table, df, "overwrite", partitionOverwriteMode="static")
            return self.read(table)
        old_files = set(self.scan(table, missing_ok=True).inputFiles())
        self.replace_partitions(
            table, df.filter(sql_in(table.partitions["tenant"].value, self.tenants))
        )
        stored_df = self.read(table)
        # Only partitions that received no new rows still have their old files. Each needs a separate write to truncate it.
        stale_dirs = sorted(
            {
                unquote(file).rpartition("/")[0]
                for file in old_files.intersection(stored_df.inputFiles())
            }
        )
        for start in range(0, len(stale_dirs), _MAX_CONCURRENT_DELETES):
            paths = stale_dirs[start : start + _MAX_CONCURRENT_DELETES]
            run_in_parallel(
                self.spark, *(partial(self._empty, table, path) for path in paths)
            )
        return self.read(table) if stale_dirs else stored_df

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(table, df, "overwrite", partitionOverwriteMode="dynamic")
        self.mark_complete(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        self._write(table, df, "append")

    def mark_complete(self, table: Table) -> None:
        """Write the table's success marker, creating an empty table if it doesn't exist."""
        files.write_text_file(self.spark, f"{self.path(table)}/{_SUCCESS_MARKER}", "")

    def empty_folder(self, table: Table, *partition_values: object) -> None:
        """Truncate the partition whose leading partition columns have the given values."""
        segments = (
            f"{name}={_escape_partition_value(str(value))}"
            for name, value in zip(table.partitions, partition_values)
        )
        partition_dir = "/".join([self.path(table), *segments])
        if files.exists(self.spark, partition_dir):
            self._empty(table, partition_dir)

    def _empty(self, table: Table, partition_dir: str) -> None:
        # Partition the empty write so that it creates no data file, which would conflict with nested partition directories.
        writer = empty_frame(self.spark, table.all_columns).write.partitionBy(
            *table.partitions
        )
        writer.save(
            partition_dir,
            table.file_format,
            "overwrite",
            partitionOverwriteMode="static",
        )

    def _folders_to_list(self, table: Table) -> list[str]:
        """Return the directories to scan, excluding other tenants because Spark lists all files before filtering."""
        root = self.path(table)
        if (
            self.tenants is None
            or "tenant" not in table.partitions
            or not self.exists(table)
        ):
            return [root]
        selected_dirs = {
            f"tenant={_escape_partition_value(tenant)}" for tenant in self.tenants
        }
        existing_dirs = {
            name
            for name in files.list_names(self.spark, root)
            if name.startswith("tenant=")
        }
        return (
            [root]
            if existing_dirs <= selected_dirs
            else [f"{root}/{name}" for name in sorted(existing_dirs & selected_dirs)]
        )

    def _write(self, table: Table, df: DataFrame, mode: str, **options: str) -> None:
        partition_cols = {
            name: expr(partition.value) for name, partition in table.partitions.items()
        }
        output_df = conform_to_schema(df.withColumns(partition_cols), table.all_columns)
        if not table.written_as_read:
            # Unlike a repartition, a rebalance splits a skewed tenant or day across several tasks.
            output_df = output_df.hint("rebalance", *table.partitions)
        if table.hashed_key:
            output_df = output_df.withColumn("_row_hash", hash_keys(table.hashed_key))
        if table.order:
            output_df = output_df.sortWithinPartitions(*table.partitions, *table.order)
        writer = output_df.write.options(**WRITE_OPTIONS, **options).partitionBy(
            *table.partitions
        )
        with storage_settings(df.sparkSession):
            writer.save(self.path(table), table.file_format, mode)


def _escape_partition_value(value: str) -> str:
    """Escape a partition value the way Spark does in directory names."""
    escaped = re.sub(
        r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""",
        lambda match: f"%{ord(match[0]):02X}",
        value,
    )
    return escaped or "__HIVE_DEFAULT_PARTITION__"
