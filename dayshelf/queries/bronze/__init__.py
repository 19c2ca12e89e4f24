"""Standalone entry points for the bronze layer: normalising a single feed or merging feeds."""

from pyspark.sql import DataFrame, SparkSession

from dayshelf.config import DEFAULT_CONFIG, MartConfig
from dayshelf.operators.cells import filter_valid_rows
from dayshelf.plans import bronze
from dayshelf.plans.feeds import DELIVERY_FEEDS, SALES_FEEDS, STORE_FEEDS
from dayshelf.queries import start_run


def normalize_csv_sales(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse CSV sales and write them per tenant, quarantining rows with an invalid date or quantity."""
    return _normalize_feed("sales", spark, data_dir, config, out_dir)


def normalize_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse CSV deliveries and write them per tenant, quarantining rows with an invalid date or quantity."""
    return _normalize_feed("deliveries", spark, data_dir, config, out_dir)


def normalize_csv_products(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse CSV products and write them per tenant, quarantining rows with an invalid price or MOQ."""
    return _normalize_feed("csv_products", spark, data_dir, config, out_dir)


def normalize_csv_stores(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Add a display address to the CSV store rows and write them per tenant."""
    return _normalize_feed("csv_stores", spark, data_dir, config, out_dir)


def flatten_json_movements(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Flatten the nested store-day documents and write one row per item, quarantining unparseable items."""
    return _normalize_feed("movements", spark, data_dir, config, out_dir)


def normalize_json_prices(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate required fields in the JSON price lists and write the typed records per tenant."""
    return _normalize_feed("prices", spark, data_dir, config, out_dir)


def normalize_json_products(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate required fields in the JSON product master data and write the typed records per tenant."""
    return _normalize_feed("json_products", spark, data_dir, config, out_dir)


def normalize_json_stores(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate required fields in the JSON store lists and write the records with parsed addresses."""
    return _normalize_feed("json_stores", spark, data_dir, config, out_dir)


def enrich_product_prices(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Enrich the JSON products, which have no price, with their tenant's latest list price and write them."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return bronze.enrich_products(run, mart.feed("json_products"), mart.feed("prices"))


def merge_sales_feeds(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all tenants' sales to one table, deduplicating rows within each file."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return bronze.merge_sales(run, *map(mart.feed, SALES_FEEDS))


def merge_delivery_feeds(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all tenants' deliveries to one table, deduplicating CSV deliveries across files."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return bronze.merge_deliveries(run, *map(mart.feed, DELIVERY_FEEDS))


def merge_product_feeds(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the distinct product versions from all tenants' snapshots."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return bronze.merge_products(run, mart.feed("csv_products"), mart.enriched_products)


def merge_store_feeds(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the distinct store versions from all tenants' snapshots."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return bronze.merge_stores(run, *map(mart.feed, STORE_FEEDS))


def _normalize_feed(
    feed: str,
    spark: SparkSession,
    data_dir: str,
    config: MartConfig,
    out_dir: str | None,
) -> DataFrame:
    run, mart = start_run(spark, data_dir, config, out_dir)
    return filter_valid_rows(bronze.load_feed(run, mart.source, feed))
