"""Read raw input directly from the landing folders, by default ``<root>/<tenant>/<feed>/``."""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from dayshelf.functions.sql_text import to_ddl, quoted
from dayshelf.operators.frames import conform_to_schema, empty_frame
from dayshelf.schemas import FILE_FAULTS, QUARANTINE
from dayshelf.session import run_in_parallel
from dayshelf.sources import csv_files, json_files, manifest
from dayshelf.sources.manifest import MANIFEST_SCHEMA, ManifestEntry
from dayshelf.sources.raw import (
    CSV_TABLES,
    FILES_PER_BATCH,
    LOOKUP_COLUMNS,
    RawSource,
    movement_columns,
    raw_columns,
)
from dayshelf.storage import files
from dayshelf.storage.scratch import checkpoint, keep_table

BYTES_PER_TASK = 128 << 20

_MANIFEST_NAME = "manifest"
_FILE_FAULTS_SCHEMA = {FILE_FAULTS: QUARANTINE["bad_cells"]}


class LandingFolders(RawSource):
    """Reads export and lookup files using the paths and formats in ``config.landing``.

    Batch reads, streams, ingested-file tracking and logs all use the same :mod:`~dayshelf.sources.manifest`.
    """

    def table(self, name: str) -> DataFrame:
        if name in LOOKUP_COLUMNS:
            return (
                self.opened[name]
                if name in self.opened
                else self._read_lookup(name, self._lookup_files())
            )
        return self.checked_table(name).filter(isnull(FILE_FAULTS)).drop(FILE_FAULTS)

    def checked_table(self, name: str) -> DataFrame:
        if name in self.opened:
            return self.opened[name]
        files_df = self.export_files().filter(col("raw_table") == name)
        file_count, total_bytes = files_df.agg(count("*"), F.sum("size")).first()
        if not file_count:
            return empty_frame(
                self.spark, raw_columns(name, self.config) | _FILE_FAULTS_SCHEMA
            )
        return self._read_exports(
            name, self._dealt_to_tasks(files_df, file_count, total_bytes)
        )

    def stream(
        self,
        name: str,
        state_dir: str,
        known_files_df: DataFrame | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Append new files to a stored manifest, one part file per micro-batch, and use it as the streaming source."""
        manifest_dir = f"{state_dir}/{name}"
        pattern = f"{files.escape_glob(state_dir)}/{{{name}}}"
        new_files_df = self.export_files().filter(col("raw_table") == name)
        stored_manifest_df = (
            self.spark.read.schema(to_ddl(MANIFEST_SCHEMA)).parquet(pattern)
            if files.exists(self.spark, manifest_dir)
            else None
        )
        for seen_df in (stored_manifest_df, known_files_df):
            new_files_df = (
                new_files_df
                if seen_df is None
                else new_files_df.join(seen_df, "source_file", "left_anti")
            )
        file_count, total_bytes = new_files_df.agg(count("*"), F.sum("size")).first()
        if num_batches := -(-file_count // files_per_batch):
            new_files_df.repartitionByRange(num_batches, "source_file").write.parquet(
                manifest_dir, mode="append"
            )
        files_df = (
            self.spark.readStream.schema(to_ddl(MANIFEST_SCHEMA))
            .option("maxFilesPerTrigger", 1)
            .parquet(pattern)
        )
        return self._read_exports(
            name,
            self._dealt_to_tasks(
                files_df,
                files_per_batch,
                total_bytes // num_batches if file_count else 0,
            ),
        )

    def listing(self, *feeds: str) -> DataFrame:
        files_df = (
            self.export_files().filter(col("feed").isin(*feeds))
            if feeds
            else self.export_files()
        )
        return files_df.selectExpr(
            "source_file",
            "tenant",
            "feed",
            "modified AS arrived_at",
            "size > 0 AS has_header",
        )

    def export_files(self) -> DataFrame:
        return (
            self._manifest().filter("size IS NOT NULL")
            if self.files is None
            else conform_to_schema(self.files, MANIFEST_SCHEMA)
        )

    def absent_feeds(self) -> DataFrame:
        return (
            self._manifest()
            .filter("size IS NULL")
            .select("tenant", "feed", "source_file")
        )

    def missing_lookups(self) -> list[str]:
        missing_df = self._lookup_files().filter("size IS NULL")
        missing_df = (
            missing_df
            if self.tenants is None
            else missing_df.filter(col("tenant").isin(list(self.tenants)))
        )
        return sorted(
            pattern for (pattern,) in missing_df.select("source_file").collect()
        )

    def snapshot(self) -> Self:
        return replace(self, opened={**self.opened, _MANIFEST_NAME: self._manifest()})

    def with_fixed_lookups(self) -> Self:
        if all(name in self.opened for name in LOOKUP_COLUMNS):
            return self
        manifest_df = checkpoint(self._lookup_files())
        # Materialise the lookups so Spark has size statistics to decide whether to broadcast them.
        lookup_dfs = run_in_parallel(
            self.spark,
            *(
                partial(keep_table, self._read_lookup(name, manifest_df))
                for name in LOOKUP_COLUMNS
            ),
        )
        return replace(
            self,
            opened={
                **self.opened,
                **dict(zip(LOOKUP_COLUMNS, lookup_dfs, strict=True)),
            },
        )

    @property
    def _location(self) -> str:
        return files.qualify_path(self.spark, self.root)

    def _manifest(self) -> DataFrame:
        tenants = self._wanted_tenants()
        if _MANIFEST_NAME in self.opened:
            manifest_df = self.opened[_MANIFEST_NAME]
            return (
                manifest_df
                if tenants is None
                else manifest_df.filter(col("tenant").isin(tenants))
            )
        tenants = self._all_tenants() if tenants is None else tenants
        return checkpoint(
            manifest.list_on_executors(
                self.spark, self._location, tenants, self.config, manifest.exports_of
            )
        )

    def _lookup_files(self) -> DataFrame:
        return manifest.list_on_executors(
            self.spark,
            self._location,
            self._all_tenants(),
            self.config,
            manifest.lookups_of,
        )

    def _all_tenants(self) -> list[str]:
        return sorted(
            {
                *manifest.list_tenant_folders(self._location),
                *self.config.tenants,
                *self.config.landing,
            }
        )

    def _dealt_to_tasks(
        self, files_df: DataFrame, file_count: int, total_bytes: int
    ) -> DataFrame:
        """Range-partition the files by path, so that each task writes data for only a few tenants."""
        num_partitions = min(
            file_count,
            max(
                self.spark.sparkContext.defaultParallelism,
                total_bytes // BYTES_PER_TASK,
            ),
        )
        return files_df.repartitionByRange(num_partitions, "source_file")

    def _read_exports(self, name: str, files_df: DataFrame) -> DataFrame:
        config = self.config
        columns = raw_columns(name, self.config) | _FILE_FAULTS_SCHEMA
        ((wrapper_key, entries_sql_type),) = movement_columns(config.json).items()
        entries_type = manifest.arrow_type(entries_sql_type)

        def read_file(file: pa.NativeFile, entry: ManifestEntry) -> Iterator[dict]:
            file_config = config.file_format(
                entry["tenant"], entry["feed"], "csv" if name in CSV_TABLES else "json"
            )
            if name in CSV_TABLES:
                return csv_files.read_lines(
                    file, entry["feed"], config.csv, file_config
                )
            if name == "json_masters":
                return json_files.read_master(file, file_config)
            return json_files.read_movements(
                file, config.json, file_config, entries_type
            )

        if name != "json_movements":
            return manifest.read_on_executors(
                files_df, self._location, columns, read_file
            )
        # Read documents with their original field names, then cast to the raw table's lower-case schema.
        source_columns = {
            "source_file": "string",
            "tenant": "string",
            wrapper_key: entries_sql_type,
        } | _FILE_FAULTS_SCHEMA
        documents_df = manifest.read_on_executors(
            files_df, self._location, source_columns, read_file
        )
        return documents_df.withColumn(
            wrapper_key.lower(),
            col(quoted(wrapper_key)).cast(columns[wrapper_key.lower()]),
        )

    def _read_lookup(self, name: str, manifest_df: DataFrame) -> DataFrame:
        column_types = {
            column: manifest.arrow_type(sql_type)
            for column, sql_type in LOOKUP_COLUMNS[name].items()
        }

        def read_file(file: pa.NativeFile, entry: ManifestEntry) -> Iterator[dict]:
            line_no = 1
            for batch in pq.ParquetFile(file).iter_batches():
                if missing_columns := sorted(
                    set(column_types) - set(batch.schema.names)
                ):
                    raise ValueError(
                        f"{entry['source_file']} lacks the column {missing_columns[0]}"
                    )
                arrays = {
                    column: batch[column].cast(data_type)
                    for column, data_type in column_types.items()
                }
                yield arrays | {"line_no": pa.arange(line_no, line_no + len(batch))}
                line_no += len(batch)

        files_df = manifest_df.filter(
            (col("raw_table") == name) & col("size").isNotNull()
        )
        return manifest.read_on_executors(
            files_df, self._location, raw_columns(name, self.config), read_file
        )
