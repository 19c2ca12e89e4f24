"""Standalone silver layer steps: id mappings, master data and daily movements."""

from pyspark.sql import DataFrame, SparkSession

from dayshelf.config import DEFAULT_CONFIG, MartConfig
from dayshelf.operators import mappings, merge, movements
from dayshelf.plans.feeds import DELIVERY_FEEDS, SALES_FEEDS
from dayshelf.queries import open_mart, start_run
from dayshelf.storage import tables


def union_product_mappings(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Union all tenants' mappings from product number to global id, flagging the active id for each number."""
    return mappings.union_mappings(
        open_mart(spark, data_dir, config).source.table("product_map"), "product"
    )


def union_store_mappings(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Union all tenants' mappings from store number to global id, flagging the active id for each number."""
    return mappings.union_mappings(
        open_mart(spark, data_dir, config).source.table("store_map"), "store"
    )


def daily_sales(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate net sales per tenant, store, product and day."""
    return movements.daily_sales(open_mart(spark, data_dir, config).lines(SALES_FEEDS))


def convert_pack_deliveries(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Convert each pack delivery to selling units, including the applied rule so daily totals can be traced."""
    mart = open_mart(spark, data_dir, config)
    return movements.convert_packs_to_units(mart.lines(DELIVERY_FEEDS), mart.pack_rules)


def dense_calendar(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build gap-filled daily series keyed by the tenants' own numbers, so unmapped stores and products are included."""
    return movements.fill_series_gaps(open_mart(spark, data_dir, config).usable_days)


def rejected_movements(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the daily movements excluded from gold, each with its first matching rejection reason."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    daily_df = mappings.attach_ids(mart.days, mart.product_ids, mart.store_ids)
    reject_conditions = (
        movements.invalid_key_conditions(config.quality) | movements.UNMAPPED_CONDITIONS
    )
    return run.warehouse.overwrite(
        tables.REJECTED_MOVEMENTS,
        movements.find_rejected_days(daily_df, reject_conditions),
    )
