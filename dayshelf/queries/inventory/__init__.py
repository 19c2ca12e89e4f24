"""Inventory queries: stock balances, waste and shortage indicators."""

from pyspark.sql import DataFrame, SparkSession

from dayshelf.config import DEFAULT_CONFIG, MartConfig
from dayshelf.operators import availability, movements, packs, shelf_life, stock
from dayshelf.operators.cells import LENIENT_TIME, LENIENT_NUMBER
from dayshelf.plans.feeds import DELIVERY_FEEDS
from dayshelf.queries import open_mart


def running_stock_balance(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return daily sales and deliveries with the theoretical stock balance used for the stockout flag."""
    return stock.running_balance(open_mart(spark, data_dir, config).usable_days)


def carried_stock_balance(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the running stock balance clamped at zero, and show where the stockout flag would differ."""
    return stock.clamped_running_balance(open_mart(spark, data_dir, config).usable_days)


def stockout_with_returns(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag stockouts in daily movements using ``config.stockout``, treating negative sales lines as returns."""
    return stock.balance_with_returns(
        open_mart(spark, data_dir, config).usable_days, config.stockout
    )


def resolve_pack_chains(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Resolve each pack to its final sellable product and quantity, or flag a cycle in its rules."""
    return packs.resolve_chains(open_mart(spark, data_dir, config).pack_rules)


def shelf_life_waste(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute how much delivered stock expired unsold, for products with a shelf life in the master data."""
    mart = open_mart(spark, data_dir, config)
    # Records quarantined for an invalid minimum order quantity still provide a shelf life.
    products = mart.typed("json_products", shelf_life=("shelf_life", LENIENT_NUMBER))
    return shelf_life.compute_fifo_expiry(
        mart.usable_days, shelf_life.current_shelf_lives(products)
    )


def stockout_spells(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find periods of consecutive stockout days per store and product."""
    return availability.find_stockout_periods(
        open_mart(spark, data_dir, config).fact_days
    )


def early_sellout_times(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the time from each product's last sale to the store's last sale, a secondary stockout signal."""
    items = open_mart(spark, data_dir, config).feed(
        "movements",
        first_sale_second=("first_sale", LENIENT_TIME),
        last_sale_second=("last_sale", LENIENT_TIME),
    )
    return availability.compute_sellout_times(items)


def preorder_coverage(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare customer pre-orders with same-day deliveries per store and product."""
    mart = open_mart(spark, data_dir, config)
    deliveries = movements.aggregate_daily_deliveries(
        mart.lines(DELIVERY_FEEDS), mart.pack_rules
    )
    items = mart.feed("movements", preorder_qty=("preordered", LENIENT_NUMBER))
    return availability.compute_preorder_coverage(items, deliveries)


def moq_shortfalls(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find products with deliveries below their minimum order quantity."""
    mart = open_mart(spark, data_dir, config)
    return availability.find_moq_shortfalls(mart.fact_days, mart.dim_product)
