"""Standalone entry points for the gold tables and the two ways of consuming the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dayshelf.columns import STORE_PRODUCT_DAY_KEY
from dayshelf.config import DEFAULT_CONFIG, MartConfig
from dayshelf.operators import star
from dayshelf.queries import open_mart, start_report, start_run
from dayshelf.storage import tables
from dayshelf.storage.scratch import ScratchSpace
from dayshelf.storage.warehouse import Warehouse


def dim_product(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the product dimension: the latest version of each product by global id."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return run.warehouse.overwrite(tables.DIM_PRODUCT, mart.dim_product)


def dim_store(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the store dimension: the latest version of each store by global id."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return run.warehouse.overwrite(tables.DIM_STORE, mart.dim_store)


def pack_daily_rows(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the additional fact rows that record pack deliveries under the pack's own product id."""
    mart = open_mart(spark, data_dir, config)
    return star.with_price(
        star.aggregate_daily_packs(mart.pack_lines), mart.dim_product
    )


def features_ml_daily(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the view for model training: sales and the stockout flag per store, product and day."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return run.warehouse.overwrite(tables.ML_VIEW, mart.ml_view)
