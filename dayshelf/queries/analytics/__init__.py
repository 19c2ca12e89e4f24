"""Analytics queries on the mart: prices, revenue, features and summaries."""

from pyspark.sql import DataFrame, SparkSession

from dayshelf.config import DEFAULT_CONFIG, MartConfig
from dayshelf.operators import merge, monitoring, movements, prices, reporting
from dayshelf.operators.cells import LENIENT_NUMBER, STRIPPED
from dayshelf.plans.feeds import SALES_FEEDS
from dayshelf.queries import open_mart


def price_as_of_day(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each fact row with the list price known as of its date instead of the current price."""
    mart = open_mart(spark, data_dir, config)
    price_feeds = map(mart.feed, ("csv_products", "prices"))
    price_updates = prices.get_price_updates(
        mart.source.listing(), mart.product_ids, *price_feeds
    )
    return prices.price_as_of_day(mart.pair_spans, price_updates)


def daily_revenue(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute daily revenue and the actual price paid, for tenants whose exports include the sales amount."""
    sales = open_mart(spark, data_dir, config).feed(
        "sales", sales_amount=("amount", LENIENT_NUMBER)
    )
    return prices.aggregate_daily_revenue(
        movements.filter_valid_movements(sales, config.quality)
    )


def fill_prices(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the price paid for every calendar day of a series, forward-filling and then backward-filling gaps."""
    return prices.fill_prices(daily_revenue(spark, data_dir, config))


def product_version_history(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the change history of each product number from successive product snapshots."""
    mart = open_mart(spark, data_dir, config)
    return prices.build_product_history(
        mart.feed("csv_products"), mart.feed("json_products")
    )


def product_units(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each JSON product's sales and order units, and the number of days with fractional sales."""
    mart = open_mart(spark, data_dir, config)
    products = mart.feed(
        "json_products", unit=("unit", STRIPPED), moq_unit=("moq_unit", STRIPPED)
    )
    return reporting.product_units(products, mart.product_ids, mart.ml_view)


def lag_calendar_features(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the ML view with lags, rolling averages and calendar features."""
    return reporting.add_lag_features(open_mart(spark, data_dir, config).ml_view)


def weekly_sales_rollup(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate weekly sales, value and stockout rate by tenant, state and product group, with subtotals."""
    mart = open_mart(spark, data_dir, config)
    return reporting.weekly_rollup(mart.fact_days, mart.dim_product, mart.dim_store)


def top_products_per_store(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    count: int = 10,
) -> DataFrame:
    """Return each store's top products by sales value, with their stockout frequency."""
    mart = open_mart(spark, data_dir, config)
    return reporting.top_products(mart.fact_days, mart.dim_product, count)


def approx_active_series(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate distinct counts of stores, products and store-product pairs with sales, per tenant and week and overall."""
    return monitoring.estimate_active_series(
        merge.union_movement_feeds(
            *map(open_mart(spark, data_dir, config).feed, SALES_FEEDS)
        )
    )


def approx_sales_quantiles(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate quantiles for typical and peak daily sales per product and weekday, excluding stockout days."""
    return reporting.weekday_quantiles(open_mart(spark, data_dir, config).ml_view)
