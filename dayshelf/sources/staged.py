"""Raw input that an upstream loader has staged as ``<root>/<table>.parquet``."""

import logging
from dataclasses import replace
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dayshelf.functions.sql_text import to_ddl
from dayshelf.operators.frames import empty_frame, union_all
from dayshelf.sources.raw import (
    EXPORT_TABLES,
    FEED_TABLES,
    FILES_PER_BATCH,
    LISTING_TABLE,
    LOOKUP_COLUMNS,
    RawSource,
    raw_columns,
)
from dayshelf.storage import files

logger = logging.getLogger(__name__)


class StagedTables(RawSource):
    """Source for staged Parquet tables. Each is a single file or a directory to which complete exports are appended."""

    def table(self, name: str) -> DataFrame:
        df = self.opened[name] if name in self.opened else self._open(name)
        return self._narrowed(name, df) if name in EXPORT_TABLES else df

    def stream(
        self,
        name: str,
        state_dir: str,
        ingested_files: DataFrame | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        # Use a glob so that the path can be a single file or a directory that doesn't exist yet.
        pattern = f"{files.escape_glob(self.root)}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(to_ddl(raw_columns(name, self.config)))
        return self._narrowed(
            name, reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
        )

    def listing(self, *feeds: str) -> DataFrame:
        listing_df = (
            self.table(LISTING_TABLE).filter(col("feed").isin(*feeds))
            if feeds
            else self.table(LISTING_TABLE)
        )
        return listing_df.selectExpr(
            "source_file",
            "tenant",
            "feed",
            "arrived_at",
            "header_line IS NOT NULL AS has_header",
        )

    def export_files(self) -> DataFrame:
        return union_all(
            self.table(name).selectExpr(
                f"'{name}' AS raw_table", "tenant", "source_file"
            )
            for name in EXPORT_TABLES
        ).distinct()

    def absent_feeds(self) -> DataFrame:
        missing_feeds = [
            {"tenant": tenant, "feed": feed, "source_file": f"{name}.parquet"}
            for (_, feed), name in FEED_TABLES.items()
            if not self._exists(name)
            for tenant in (
                [""]
                if self._wanted_tenants(name) is None
                else self._wanted_tenants(name)
            )
        ]
        schema = pa.schema(
            dict.fromkeys(["tenant", "feed", "source_file"], pa.string())
        )
        return self.spark.createDataFrame(pa.Table.from_pylist(missing_feeds, schema))

    def missing_lookups(self) -> list[str]:
        if missing := [
            f"{name}.parquet" for name in LOOKUP_COLUMNS if not self._exists(name)
        ]:
            return missing
        for name in ("product_map", "store_map") if self.config.tenants else ():
            lookup_tenants = {
                tenant
                for (tenant,) in self.table(name).select("tenant").distinct().collect()
            }
            missing += (
                f"{name} of {tenant}"
                for tenant in self._wanted_tenants()
                if tenant not in lookup_tenants
            )
        return missing

    def snapshot(self) -> Self:
        return self._with_opened(EXPORT_TABLES)

    def with_fixed_lookups(self) -> Self:
        return self._with_opened(tuple(LOOKUP_COLUMNS))

    def _with_opened(self, names: tuple[str, ...]) -> Self:
        """Pin the given tables to their current files. A DataFrame lists its files only once, on creation."""
        return replace(
            self,
            opened={name: self._open(name) for name in names if name not in self.opened}
            | self.opened,
        )

    def _exists(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.root}/{name}.parquet")

    def _open(self, name: str) -> DataFrame:
        columns = raw_columns(name, self.config)
        if name in EXPORT_TABLES and not self._exists(name):
            logger.warning("no %s is staged under %s", name, self.root)
            return empty_frame(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            files.escape_glob(f"{self.root}/{name}.parquet")
        )

    def _narrowed(self, name: str, df: DataFrame) -> DataFrame:
        if (tenants := self._wanted_tenants(name)) is not None:
            df = df.filter(col("tenant").isin(tenants))
        if self.files is not None:
            df = df.join(self._chosen_files(name), "source_file", "left_semi")
        return df
