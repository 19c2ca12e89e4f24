"""Store intermediate results as Parquet under ``spark.checkpoint.dir`` to truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dayshelf.storage import scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class TempTables(scratch.ScratchSpace):
    """Temporary tables deleted when the ``with`` block exits. Each write cleans up its shuffle files on commit."""

    def store(self, df: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            return super().store(df)


def materialise_table(df: DataFrame) -> DataFrame:
    """Write ``df`` and read it back. As with a checkpoint, the files are retained so lazy results can read them."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return scratch.keep_table(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files eagerly. Otherwise they remain until GC, and a job needs disk for all its steps at once."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
