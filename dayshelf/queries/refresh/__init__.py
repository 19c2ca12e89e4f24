"""Jobs that build and refresh the warehouse in ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession

from dayshelf.config import DEFAULT_CONFIG, MartConfig
from dayshelf.plans import incremental
from dayshelf.queries import start_run
from dayshelf.storage import tables


def apply_lookup_corrections(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Propagate new and corrected ids and pack rules through an existing mart and return the changed fact rows."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return incremental.propagate_lookup_changes(run, mart.source)
