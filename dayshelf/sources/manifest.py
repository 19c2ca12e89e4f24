"""Landing folder manifest: list and read every file on the executors, regardless of its depth or name.

Spark's built-in readers skip names that start with ``_`` or ``.`` and apply one format to all files. Tasks therefore
open the files directly through Arrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator, Mapping
from fnmatch import fnmatchcase
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dayshelf.columns import Columns
from dayshelf.config import MartConfig
from dayshelf.functions.sql_text import to_ddl
from dayshelf.sources.raw import FEED_TABLES, LISTING_TABLE, LOOKUP_COLUMNS
from dayshelf.storage import files

# ``raw_table`` is the file's target table, or the listing table for an unrecognised file. A null ``size`` marks an
# expected folder or lookup that is missing.
MANIFEST_SCHEMA = {
    "raw_table": "string",
    "tenant": "string",
    "source_file": "string",
    "feed": "string",
    "size": "bigint",
    "modified": "timestamp_ntz",
}

ManifestEntry = Mapping[str, Any]
"""A row of the manifest."""

FileLister = Callable[[str, str, MartConfig], Iterator[ManifestEntry]]
FileReader = Callable[[pa.NativeFile, ManifestEntry], Iterator[Mapping[str, Any]]]
"""Yields a file's rows in batches, each a mapping from column names to values."""


def list_tenant_folders(root: str) -> list[str]:
    """Return the names of the folders directly under ``root``."""
    return [
        info.base_name
        for info in _list_entries(root, recursive=False)
        if info.type == fs.FileType.Directory
    ]


def list_on_executors(
    spark: SparkSession,
    root: str,
    tenants: Iterable[str],
    config: MartConfig,
    lister: FileLister,
) -> DataFrame:
    """Run ``lister`` for each tenant on the executors and return the manifest entries."""
    schema = _arrow_schema(MANIFEST_SCHEMA)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tenant in chain.from_iterable(
            batch["tenant"].to_pylist() for batch in batches
        ):
            yield pa.RecordBatch.from_pylist(list(lister(root, tenant, config)), schema)

    # A DataFrame built from a Python list has no size statistics, so Spark never assumes data derived from it is small.
    return spark.createDataFrame(
        [(tenant,) for tenant in tenants], "tenant string"
    ).mapInArrow(list_partition, to_ddl(MANIFEST_SCHEMA))


def exports_of(root: str, tenant: str, config: MartConfig) -> Iterator[ManifestEntry]:
    """Yield an entry for each file in a tenant's feed folders and each missing folder that its dialect requires."""
    folders = {
        feed: f"{tenant}/{config.feed_files(tenant, feed).folder or feed}"
        for _, feed in FEED_TABLES
    }
    present_feeds = {
        feed for feed, folder in folders.items() if _is_folder(f"{root}/{folder}")
    }
    dialect = config.tenants.get(tenant)
    expected_dialect = dialect or (
        "json"
        if present_feeds & {"movements", "prices"}
        else "csv" if present_feeds else None
    )
    for feed, folder in folders.items():
        suffixes = {
            table: getattr(config, table_dialect).suffix
            for (table_dialect, table_feed), table in FEED_TABLES.items()
            if table_feed == feed and dialect in (None, table_dialect)
        }
        base_entry = {"tenant": tenant, "feed": feed}
        if feed in present_feeds:
            for file in _list_files(root, folder, recursive=True):
                table = next(
                    (
                        table
                        for table, suffix in suffixes.items()
                        if file["source_file"].endswith(suffix)
                    ),
                    LISTING_TABLE,
                )
                yield base_entry | file | {"raw_table": table}
        elif (expected_dialect, feed) in FEED_TABLES:
            yield base_entry | {
                "raw_table": FEED_TABLES[expected_dialect, feed],
                "source_file": folder,
            }


def lookups_of(root: str, tenant: str, config: MartConfig) -> Iterator[ManifestEntry]:
    """Yield an entry for each of a tenant's lookup files and each required pattern that matches no file."""
    has_feeds = any(
        _is_folder(f"{root}/{tenant}/{config.feed_files(tenant, feed).folder or feed}")
        for _, feed in FEED_TABLES
    )
    is_active_tenant = (
        tenant in config.tenants
        if config.tenants
        else has_feeds or tenant in config.landing
    )
    for table in LOOKUP_COLUMNS:
        patterns, required = config.lookup_patterns(tenant, table)
        files_by_path = {}
        for pattern in (
            f"{tenant}/{relative_pattern}" for relative_pattern in patterns
        ):
            candidates = _list_files(root, posixpath.dirname(pattern), recursive=False)
            matches = {
                file["source_file"]: file
                for file in candidates
                if fnmatchcase(file["source_file"], pattern)
            }
            files_by_path |= matches or (
                {pattern: {"source_file": pattern}}
                if required and is_active_tenant
                else {}
            )
        yield from (
            {"raw_table": table, "tenant": tenant} | file
            for file in files_by_path.values()
        )


def read_on_executors(
    files_df: DataFrame, root: str, columns: Columns, read_file: FileReader
) -> DataFrame:
    """Read the listed files on the executors. Columns that ``read_file`` omits come from the manifest entry, or are null."""
    schema = _arrow_schema(columns)

    def to_record_batch(
        chunk: Mapping[str, Any], entry: ManifestEntry
    ) -> pa.RecordBatch:
        num_rows = len(next(iter(chunk.values())))
        defaults = {
            field.name: pa.scalar(entry.get(field.name), field.type) for field in schema
        }
        arrays = [
            chunk[name] if name in chunk else pa.repeat(value, num_rows)
            for name, value in defaults.items()
        ]
        return pa.record_batch(arrays, schema=schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = files.resolve_arrow_path(root)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(
                f"{base_path}/{entry['source_file']}"
            ) as file:
                yield from (
                    to_record_batch(chunk, entry) for chunk in read_file(file, entry)
                )

    return files_df.mapInArrow(read_partition, to_ddl(columns))


def arrow_type(sql_type: str) -> pa.DataType:
    """Convert a Spark SQL type string to an Arrow type."""
    return _arrow_schema({"value": sql_type})[0].type


def _arrow_schema(columns: Columns) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(columns)))


def _is_folder(path: str) -> bool:
    file_system, resolved_path = files.resolve_arrow_path(path)
    return file_system.get_file_info(resolved_path).type == fs.FileType.Directory


def _list_entries(path: str, recursive: bool) -> list[fs.FileInfo]:
    file_system, resolved_path = files.resolve_arrow_path(path)
    return file_system.get_file_info(
        fs.FileSelector(resolved_path, allow_not_found=True, recursive=recursive)
    )


def _list_files(root: str, folder: str, recursive: bool) -> list[dict]:
    prefix_length = len(files.resolve_arrow_path(root)[1].rstrip("/")) + 1
    return [
        {
            "source_file": info.path[prefix_length:],
            "size": info.size,
            "modified": info.mtime_ns // 1000,
        }
        for info in _list_entries(f"{root}/{folder}", recursive)
        if info.is_file
    ]
