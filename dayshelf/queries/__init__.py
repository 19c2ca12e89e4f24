"""Query entry points, each taking a Spark session and the raw input directory.

All accept a ``config``. Those that write tables or logs also accept ``out_dir``, the target warehouse,
which defaults to a new directory under ``spark.checkpoint.dir``. SQL files next to each module provide
independent reference implementations (see :mod:`dayshelf.queries.statements`).
"""

from pyspark.sql import SparkSession

from dayshelf.config import MartConfig
from dayshelf.plans.mart import Mart, PublishingMart, StoredMart
from dayshelf.plans.run import Run
from dayshelf.sources.landing import LandingFolders
from dayshelf.sources.raw import RawSource
from dayshelf.sources.staged import StagedTables
from dayshelf.storage.scratch import new_scratch_path
from dayshelf.storage.warehouse import Warehouse

_SOURCE_CLASSES = {"landing": LandingFolders, "staged": StagedTables}


def open_source(spark: SparkSession, data_dir: str, config: MartConfig) -> RawSource:
    """Open the raw input in ``data_dir`` using the configured layout."""
    return _SOURCE_CLASSES[config.raw_layout](spark, str(data_dir), config)


def open_mart(spark: SparkSession, data_dir: str, config: MartConfig) -> Mart:
    """Open the stored mart at ``config.report_from`` if set, otherwise a lazy mart over the raw input."""
    source = open_source(spark, data_dir, config)
    return (
        StoredMart(source, Warehouse(spark, config.report_from))
        if config.report_from
        else Mart(source)
    )


def start_run(
    spark: SparkSession, data_dir: str, config: MartConfig, out_dir: str | None
) -> tuple[Run, PublishingMart]:
    """Return a run that writes tables to ``out_dir`` and a lazy mart over the raw input to build them from."""
    run = _new_run(spark, config, out_dir)
    return run, PublishingMart(open_source(spark, data_dir, config), run.time)


def start_report(
    spark: SparkSession, data_dir: str, config: MartConfig, out_dir: str | None
) -> tuple[Run, Mart]:
    """Return a run that writes logs to ``out_dir`` and the mart to report on."""
    return _new_run(spark, config, out_dir), open_mart(spark, data_dir, config)


def _new_run(spark: SparkSession, config: MartConfig, out_dir: str | None) -> Run:
    return Run(Warehouse(spark, str(out_dir or new_scratch_path(spark))), config)
