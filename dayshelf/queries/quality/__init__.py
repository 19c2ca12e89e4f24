"""Data quality checks and monitoring reports for the feeds, lookups and published tables."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from dayshelf import schemas
from dayshelf.columns import PRODUCT_KEY, SERIES_DAY_KEY, STORE_KEY
from dayshelf.config import DEFAULT_CONFIG, MartConfig
from dayshelf.operators import mappings, merge, monitoring, movements, packs, quality
from dayshelf.operators.documents import REQUIRED_FIELDS
from dayshelf.operators.frames import union_all
from dayshelf.plans import bronze
from dayshelf.plans.feeds import (
    DELIVERY_FEEDS,
    FEEDS,
    MOVEMENT_FEEDS,
    PARSED_FEEDS,
    SALES_FEEDS,
    STORE_FEEDS,
)
from dayshelf.queries import open_mart, start_report, start_run
from dayshelf.storage import tables
from dayshelf.storage.scratch import checkpoint

# Rules that select sales rows for the audit log: issue name -> SQL condition.
SALES_ISSUES = MappingProxyType(
    {"negative_sales": "sales_qty < 0", "no_store": "number_store IS NULL"}
)


def empty_file_report(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the CSV sales exports with no data rows and write their names to the monitoring log."""
    run, mart = start_report(spark, data_dir, config, out_dir)
    source_files_df = mart.source.table("csv_sales").selectExpr(
        "source_file AS _source_file"
    )
    return bronze.log_empty_sales_files(run, mart.source, source_files_df)


def check_many_to_one(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find duplicate keys in the mappings, pack rules and price lists. In strict mode, fail if any exist."""
    mart = open_mart(spark, data_dir, config)
    lookups = {
        "product_map": (
            mappings.get_mapping_pairs(mart.source.table("product_map"), "product"),
            "number_product",
        ),
        "store_map": (
            mappings.get_mapping_pairs(mart.source.table("store_map"), "store"),
            "number_store",
        ),
        "pack_rules": (
            packs.normalize_pack_rules(mart.source.table("pack_rules")),
            "number_product",
        ),
        "prices": (mart.feed("prices"), "number_product"),
    }
    duplicates_df = union_all(
        quality.find_duplicate_lookup_keys(df, name, key_col)
        for name, (df, key_col) in lookups.items()
    )
    if config.quality.strict:
        quality.fail_if_any(duplicates_df, "a lookup key is repeated")
    return duplicates_df


def check_required_fields(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check that each tenant's JSON master feeds yield records with the required fields. In strict mode, fail if not."""
    documents_df = open_mart(spark, data_dir, config).source.table("json_masters")
    coverage_df = union_all(
        quality.required_field_coverage(documents_df, feed, config.json)
        for feed in REQUIRED_FIELDS
    )
    if config.quality.strict:
        quality.fail_if_any(
            coverage_df.filter("NOT passed"), "a feed lacks a required field"
        )
    return coverage_df


def parse_error_quarantine(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Log every unparseable date or number that excludes a row from bronze, with its location and raw value."""
    run, mart = start_report(spark, data_dir, config, out_dir)
    return bronze.log_parse_errors(
        run, {feed: mart.typed(feed) for feed in PARSED_FEEDS}
    )


def unmapped_numbers_report(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Log the store and product numbers that have movements but no global id, with the affected volume."""
    run, mart = start_report(spark, data_dir, config, out_dir)
    unmapped_df = checkpoint(quality.find_unmapped_numbers(mart.silver_daily))
    for kind, log_table in tables.MISSING_MAPPINGS.items():
        run.warehouse.overwrite(log_table, unmapped_df.filter(f"kind = '{kind}'"))
    return unmapped_df


def duplicate_key_report(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Log duplicate natural keys in the input of each bronze merge, and how many of their rows the merge retains."""
    run, mart = start_report(spark, data_dir, config, out_dir)
    products_df = merge.union_master_feeds(
        schemas.PRODUCT_VERSION, mart.feed("csv_products"), mart.enriched_products
    )
    stores_df = merge.union_master_feeds(
        schemas.STORE_VERSION, *map(mart.feed, STORE_FEEDS)
    )
    merge_inputs = (
        (
            tables.SALES_ALL,
            merge.union_movement_feeds(*map(mart.feed, SALES_FEEDS)),
            SERIES_DAY_KEY,
        ),
        (
            tables.DELIVERIES_ALL,
            merge.union_movement_feeds(*map(mart.feed, DELIVERY_FEEDS)),
            SERIES_DAY_KEY,
        ),
        (tables.PRODUCTS_ALL, products_df.drop("seen_at"), PRODUCT_KEY),
        (tables.STORES_ALL, stores_df.drop("seen_at"), STORE_KEY),
    )
    duplicates_df = union_all(
        quality.summarize_duplicate_keys(df, table.name, keys)
        for table, df, keys in merge_inputs
    )
    return run.warehouse.overwrite(tables.DUPLICATES, duplicates_df)


def movement_rule_violations(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find normalised movements with a missing key, an implausible date or a negative quantity."""
    mart = open_mart(spark, data_dir, config)
    return union_all(
        quality.find_rule_violations(mart.feed(feed), feed, config.quality)
        for feed in MOVEMENT_FEEDS
    )


def check_id_prefixes(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Log the mapping rows whose global id doesn't start with the number of the tenant that supplied them."""
    run, mart = start_report(spark, data_dir, config, out_dir)
    invalid_df = union_all(
        quality.find_invalid_id_prefixes(mart.source.table(f"{kind}_map"), kind)
        for kind in mappings.MAPPING_KINDS
    )
    return run.report(tables.ID_PREFIX_ERRORS, invalid_df)


def check_app_view(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each tenant's app view rows with a missing required value, overlong text or a non-integer number."""
    return quality.audit_app_view(open_mart(spark, data_dir, config).app_view)


def daily_run_report(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Log movement file and row counts per tenant, feed and arrival day, including empty, invalid and late input."""
    run, mart = start_report(spark, data_dir, config, out_dir)
    typed_feeds = {feed: mart.typed(feed) for feed in MOVEMENT_FEEDS}
    suffixes = {
        feed: getattr(config, FEEDS[feed].dialect).suffix for feed in MOVEMENT_FEEDS
    }
    return run.warehouse.overwrite(
        tables.RUN_REPORT,
        monitoring.summarize_arrivals(
            mart.source.listing(*typed_feeds), typed_feeds, suffixes
        ),
    )


def silent_store_days(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    usual_share: float = 0.75,
) -> DataFrame:
    """Find likely missing exports: days on which a store reports no sales although it usually sells on that weekday."""
    sales_df = open_mart(spark, data_dir, config).lines(SALES_FEEDS)
    return monitoring.find_missing_sales_days(
        movements.filter_valid_movements(sales_df, config.quality), usual_share
    )


def reconcile_layer_totals(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum each tenant's sales quantity at every stage from feeds to fact table. Bronze must equal rejects plus silver."""
    return monitoring.sales_by_stage(open_mart(spark, data_dir, config).sales_stages())
