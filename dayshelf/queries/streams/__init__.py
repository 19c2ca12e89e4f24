"""Streaming jobs.

Each job processes the files added since its last run with the same ``out_dir`` and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from dayshelf.config import DEFAULT_CONFIG, MartConfig
from dayshelf.operators.cells import filter_valid_rows
from dayshelf.plans.feeds import FEEDS, MOVEMENT_FEEDS, SALES_FEEDS, prune_nested_fields
from dayshelf.plans.mart import Mart
from dayshelf.plans.run import Run
from dayshelf.queries import start_run
from dayshelf.storage import tables
from dayshelf.streaming import dimensions, movements
from dayshelf.streaming.ingest import ingest, summarize_sales_by_file


def ingest_sales(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Append new CSV sales files to bronze exactly once and return a summary of each stored file."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    ingest(run, mart.source, "csv_sales")
    return summarize_sales_by_file(run.warehouse)


def stream_json_movements(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Flatten new JSON movement documents into bronze exactly once, quarantining unparseable items."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    ingest(run, mart.source, "json_movements")
    return filter_valid_rows(run.warehouse.read(tables.FEEDS["movements"]))


def stream_delivery_dedup(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Deduplicate incoming CSV deliveries, regardless of how late a duplicate arrives."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return movements.deduplicate_deliveries(
        run, *_read_valid_streams(run, mart, "deliveries")
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Update daily sales totals from both dialects, correcting past days for late-arriving rows."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return movements.update_daily_sales(
        run, *_read_valid_streams(run, mart, *SALES_FEEDS)
    )


def stream_stockouts(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Update each series' stock balance and stockout statistics as sales and deliveries arrive."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return movements.update_stockouts(
        run, mart.pack_rules, *_read_valid_streams(run, mart, *MOVEMENT_FEEDS)
    )


def stream_dim_product(
    spark: SparkSession,
    data_dir: str,
    config: MartConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert incoming CSV product snapshots into the product dimension."""
    run, mart = start_run(spark, data_dir, config, out_dir)
    return dimensions.upsert_products(
        run, *_read_valid_streams(run, mart, "csv_products"), mart.product_ids
    ).drop("line_no")


def _read_valid_streams(run: Run, mart: Mart, *feeds: str) -> list[DataFrame]:
    """Return a streaming DataFrame of valid rows for each feed."""
    read_stream = prune_nested_fields(mart.source).stream
    state_dir = run.warehouse.path(tables.STREAMED_FILES_PATH)
    return [
        filter_valid_rows(
            FEEDS[feed].typed(
                read_stream(FEEDS[feed].raw_table, state_dir), mart.config
            )
        )
        for feed in feeds
    ]
