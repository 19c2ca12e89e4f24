"""Intermediate results stored in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dayshelf.session import WRITE_OPTIONS, storage_settings
from dayshelf.storage import files


def get_scratch_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the context's checkpoint directory. Only local mode defaults to a temporary one."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="dayshelf-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/dayshelf-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage with a reliable checkpoint."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def keep_table(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet for a lazy plan to read later. As with a checkpoint, the files aren't cleaned up."""
    return _read_back(rows, new_scratch_path(rows.sparkSession), rows.sparkSession)


def write_parquet(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Write a DataFrame as unpartitioned Parquet, using the same settings as warehouse tables."""
    with storage_settings(rows.sparkSession):
        rows.write.options(**WRITE_OPTIONS).parquet(path, mode)


class ScratchSpace:
    """Context manager for a job's temporary tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and read it back."""
        return _read_back(rows, f"{self._folder}/{uuid4().hex}", self._spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, scratch_dir = files.resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(scratch_dir, True)


def _read_back(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(path))
