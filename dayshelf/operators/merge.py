"""Merge and deduplicate the normalised feeds of all tenants and both dialects."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dayshelf import schemas
from dayshelf.columns import PRODUCT_KEY, SERIES_DAY_KEY, STORE_KEY, Columns
from dayshelf.operators.frames import (
    conform_to_schema,
    keep_last_per_key,
    add_lineage_columns,
    union_all,
)


def union_movement_feeds(*feeds: DataFrame) -> DataFrame:
    """Union sales, delivery and combined feeds into a common schema in which duplicates are identical rows.

    A quantity is null if the feed doesn't report it. Identical sales in two files are separate sales,
    so lines that report sales keep their source file. A delivery-only line is the same delivery
    whichever file repeats it, so its source file is set to null.
    """
    comparable_feeds = (
        feed if "sales_qty" in feed.columns else feed.drop("_source_file")
        for feed in feeds
    )
    return union_all(
        conform_to_schema(feed, schemas.MOVEMENT_LINE) for feed in comparable_feeds
    )


def deduplicate_movements(*feeds: DataFrame) -> DataFrame:
    """Return the distinct movement lines across the given feeds."""
    return union_movement_feeds(*feeds).distinct()


def deduplicate_movements_by_day(*feeds: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_movements`, partitioning by series and day so daily sums need no further shuffle."""
    return deduplicate_movements(
        union_movement_feeds(*feeds).repartition(*SERIES_DAY_KEY)
    )


def merge_sales(*feeds: DataFrame, run_time: datetime) -> DataFrame:
    """Union and deduplicate all sales lines, and add lineage columns."""
    return add_lineage_columns(
        deduplicate_movements(*feeds), SERIES_DAY_KEY, run_time
    ).selectExpr(*schemas.SALES_ALL)


def merge_deliveries(*feeds: DataFrame, run_time: datetime) -> DataFrame:
    """Union and deduplicate all delivery lines, and add lineage columns."""
    return add_lineage_columns(
        deduplicate_movements(*feeds), SERIES_DAY_KEY, run_time
    ).selectExpr(*schemas.DELIVERIES_ALL)


def union_merged_movements(
    sales_all: DataFrame, deliveries_all: DataFrame
) -> DataFrame:
    """Union the merged sales and deliveries tables into movement lines.

    Items of a combined feed appear in both, so each table contributes only its own quantity.
    """
    return union_movement_feeds(
        sales_all.drop("delivery_qty"), deliveries_all.drop("sales_qty")
    )


def union_master_feeds(columns: Columns, *feeds: DataFrame) -> DataFrame:
    """Union master feeds on the given columns, adding each row's source file and position as ``seen_at``."""

    def add_source_position(feed: DataFrame) -> DataFrame:
        position_col = "line_no" if "line_no" in feed.columns else "record_no"
        df = feed.selectExpr("*", f"(_source_file, {position_col}) AS seen_at")
        return conform_to_schema(
            df, {**columns, "seen_at": "struct<last_file string, last_position bigint>"}
        )

    return union_all(map(add_source_position, feeds))


def merge_products(*feeds: DataFrame, run_time: datetime) -> DataFrame:
    """Return the distinct product versions, each with the file and position of its last occurrence."""
    return add_lineage_columns(
        _deduplicate_versions(schemas.PRODUCT_VERSION, *feeds), PRODUCT_KEY, run_time
    )


def merge_stores(*feeds: DataFrame, run_time: datetime) -> DataFrame:
    """Return the distinct store versions, each with the file and position of its last occurrence."""
    return add_lineage_columns(
        _deduplicate_versions(schemas.STORE_VERSION, *feeds), STORE_KEY, run_time
    )


def enrich_with_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Fill missing product prices from the latest entry in the tenant's price lists. Existing prices are kept."""
    latest_prices = keep_last_per_key(
        prices.drop("target_date"), PRODUCT_KEY, ["_source_file", "record_no"]
    )
    return (
        conform_to_schema(products, schemas.ENRICHED_PRODUCTS)
        .join(
            latest_prices.selectExpr(*PRODUCT_KEY, "price AS listed_price"),
            PRODUCT_KEY,
            "left",
        )
        .withColumn("price", expr("ifnull(price, listed_price)"))
        .selectExpr(*schemas.ENRICHED_PRODUCTS)
    )


def _deduplicate_versions(columns: Columns, *feeds: DataFrame) -> DataFrame:
    versions = (
        union_master_feeds(columns, *feeds)
        .groupBy(*columns)
        .agg(F.max("seen_at").alias("seen_at"))
    )
    return versions.selectExpr(*columns, "seen_at.*")
