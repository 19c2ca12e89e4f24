"""Load strategies for writing a batch of exports to bronze: full (overwrite) or incremental (append)."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, map_from_arrays

from dayshelf.columns import TENANT_COL
from dayshelf.operators.frames import empty_frame
from dayshelf.storage import tables
from dayshelf.storage.tables import Table
from dayshelf.storage.upserts import folders_of
from dayshelf.storage.warehouse import TENANT_PARTITION_EXPR, Warehouse


class Load(Protocol):
    """A batch of exports. Bronze tables are partitioned by tenant and load."""

    # Whether this load includes a file that an earlier load partially ingested.
    continues_files: bool = False

    def store(self, warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
        """Write this load's rows to a table and return the rows of all loads."""

    def own_rows(self, warehouse: Warehouse, table: Table) -> DataFrame:
        """Read the rows written by this load."""

    def earlier_rows(
        self, warehouse: Warehouse, table: Table, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows of earlier loads, pruned to the tenant and month partitions in ``near`` if given."""


class FullLoad(Load):
    """A load that overwrites all earlier loads."""

    def store(self, warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
        return warehouse.overwrite(table, df.withColumn("load_no", lit(0)))

    def own_rows(self, warehouse: Warehouse, table: Table) -> DataFrame:
        return warehouse.read(table)

    def earlier_rows(
        self, warehouse: Warehouse, table: Table, near: DataFrame | None = None
    ) -> DataFrame:
        return empty_frame(warehouse.spark, table.columns)


FULL_LOAD = FullLoad()


@dataclass(frozen=True)
class IncrementalLoad(Load):
    """A load that is appended to earlier loads. ``numbers`` maps each of its tenants to a load number."""

    numbers: Mapping[str, int]
    continues_files: bool = False

    def store(self, warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
        load_numbers = pa.table(
            {TENANT_COL: list(self.numbers), "load_no": list(self.numbers.values())}
        )
        numbered_df = df.join(
            broadcast(warehouse.spark.createDataFrame(load_numbers)), TENANT_COL, "left"
        )
        warehouse.replace_partitions(table, numbered_df)
        return warehouse.read(table)

    def own_rows(self, warehouse: Warehouse, table: Table) -> DataFrame:
        """Read the rows written by this load and any later loads."""
        return (
            warehouse.scan(table)
            .filter(col("load_no") >= self._number())
            .selectExpr(*table.columns)
        )

    def earlier_rows(
        self, warehouse: Warehouse, table: Table, near: DataFrame | None = None
    ) -> DataFrame:
        earlier_df = warehouse.scan(table).filter(col("load_no") < self._number())
        pruned_df = (
            earlier_df
            if near is None
            else earlier_df.filter(folders_of(near, tables.BY_TENANT | tables.BY_MONTH))
        )
        return pruned_df.selectExpr(*table.columns)

    def clear(self, warehouse: Warehouse, tenants: Iterable[str]) -> None:
        """Clear this load's partitions for the given tenants to remove any rows left by a failed attempt."""
        for tenant in tenants:
            for table in tables.LOAD_TABLES:
                warehouse.empty_folder(table, tenant, self.numbers[tenant])

    def _number(self) -> Column:
        """Return an expression that looks up this load's number for the tenant of a scanned partition."""
        return map_from_arrays(
            lit(list(self.numbers)), lit(list(self.numbers.values()))
        )[expr(TENANT_PARTITION_EXPR)]
