"""Maintain deduplicated deliveries, daily sales totals and per-series stock from movement streams.

All tables are partitioned by tenant and period, and each micro-batch reads and writes only the affected partitions.
"""

from pyspark.sql import DataFrame

from dayshelf import schemas
from dayshelf.columns import STORE_DAY_KEY
from dayshelf.operators import movements, stock
from dayshelf.operators.merge import union_movement_feeds
from dayshelf.plans.months import Since
from dayshelf.plans.run import Run
from dayshelf.storage import upserts
from dayshelf.storage.scratch import ScratchSpace
from dayshelf.storage.tables import BY_MONTH, BY_NEXT_MONTH, BY_TENANT, BY_WEEK, Table
from dayshelf.streaming.batches import process_available_batches

DISTINCT_DELIVERIES = Table(
    "bronze", "streamed_distinct_deliveries", schemas.DELIVERY_LINE, BY_TENANT | BY_WEEK
)
SALES_LINES = Table(
    "bronze", "streamed_sales_lines", schemas.MOVEMENT_LINE, BY_TENANT | BY_WEEK
)
STOCK_LINES = Table(
    "bronze", "streamed_stock_lines", schemas.MOVEMENT_LINE, BY_TENANT | BY_MONTH
)
DAILY_SALES = Table(
    "silver", "streamed_daily_sales", schemas.DAILY_SALES, BY_TENANT | BY_WEEK
)
SERIES_STATUS = Table(
    "silver", "streamed_series_status", schemas.STANDINGS, BY_TENANT | BY_NEXT_MONTH
)


def deduplicate_deliveries(run: Run, deliveries: DataFrame) -> DataFrame:
    """Append streamed deliveries that aren't already stored and return the full table."""
    warehouse = run.warehouse

    def append_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            upserts.append_unseen(
                warehouse, DISTINCT_DELIVERIES, scratch.store(batch_df)
            )

    process_available_batches(
        warehouse,
        DISTINCT_DELIVERIES.name,
        deliveries.selectExpr(*DISTINCT_DELIVERIES.columns),
        append_batch,
    )
    return warehouse.read(DISTINCT_DELIVERIES, missing_ok=True)


def update_daily_sales(run: Run, *feeds: DataFrame) -> DataFrame:
    """Update daily sales totals from normalised sales streams and return the stored totals."""
    warehouse = run.warehouse

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            incoming_df = scratch.store(batch_df)
            upserts.append_unseen(warehouse, SALES_LINES, incoming_df)
            # Lines and totals share the same partitioning. Affected partitions are recomputed rather than incremented,
            # so replays are idempotent and the previous totals don't need to be read.
            affected_df = upserts.partitions_touched(
                warehouse, SALES_LINES, incoming_df
            ).repartitionByRange(*STORE_DAY_KEY)
            upserts.finish_pending(warehouse, DAILY_SALES)
            upserts.replace_safely(
                warehouse, DAILY_SALES.as_read(), movements.daily_sales(affected_df)
            )

    process_available_batches(
        warehouse, DAILY_SALES.name, union_movement_feeds(*feeds), process_batch
    )
    return warehouse.read(DAILY_SALES, missing_ok=True)


def update_stockouts(run: Run, pack_rules: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Update each series' stock and stockout status from movement streams and return the current status.

    A late-arriving delivery can invalidate stockout flags on any later day, so each tenant is recomputed from
    the month of its earliest incoming row, starting from that month's opening balances.
    """
    warehouse = run.warehouse

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upserts.finish_pending(warehouse, SERIES_STATUS)
        with ScratchSpace(warehouse.spark) as scratch:
            incoming_df = scratch.store(batch_df)
            upserts.append_unseen(warehouse, STOCK_LINES, incoming_df)
            since = Since.earliest_of(incoming_df)
            opening_balances = since.openings(warehouse, SERIES_STATUS)
            daily_df = movements.aggregate_daily_movements(
                since.read(warehouse, STOCK_LINES), pack_rules, by_series=True
            )
            flagged_df = stock.flag_stockouts(
                stock.with_opening_balances(daily_df, opening_balances)
            )
            upserts.replace_safely(
                warehouse,
                SERIES_STATUS,
                stock.build_monthly_snapshots(flagged_df, opening_balances),
            )

    process_available_batches(
        warehouse,
        SERIES_STATUS.name,
        movements.filter_valid_movements(
            union_movement_feeds(*feeds), run.config.quality
        ),
        process_batch,
    )
    return stock.current_status(
        warehouse.scan(SERIES_STATUS, missing_ok=True).filter(
            f"month = {stock.OPEN_END_MONTH}"
        )
    )
