"""Waste from shelf-life expiry, assuming stock is sold first in, first out (FIFO)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    date_from_unix_date,
    expr,
    sort_array,
    struct,
)

from dayshelf.columns import PRODUCT_KEY, SERIES_KEY, SERIES_DAY_KEY, TOTAL_TYPE
from dayshelf.operators.frames import keep_last_per_key

# array_append copies the array. Aggregating in blocks limits that cost for multi-year series.
_BLOCK_SIZE = 32

_CUMULATIVE_OUTFLOW_SQL = f"""aggregate(
    sequence(1, size(steps), {_BLOCK_SIZE}),
    array(array(CAST(0 AS {TOTAL_TYPE}))),
    (blocks, start) -> array_append(blocks, aggregate(
        slice(steps, start, {_BLOCK_SIZE}),
        slice(element_at(blocks, -1), -1, 1),
        (gone, step) -> array_append(
            gone, least(CAST(greatest(element_at(gone, -1), step.outdated) + step.sold AS {TOTAL_TYPE}), step.delivered)
        ),
        gone -> slice(gone, 2, {_BLOCK_SIZE})
    )),
    blocks -> slice(flatten(blocks), 1, size(steps))
)"""


def current_shelf_lives(products: DataFrame) -> DataFrame:
    """Return the shelf life in days from each product's latest record, if it is a positive integer."""
    records = products.selectExpr(
        *PRODUCT_KEY, "shelf_life", "_source_file", "record_no"
    )
    return (
        keep_last_per_key(records, PRODUCT_KEY, ["_source_file", "record_no"])
        .filter("shelf_life >= 1 AND shelf_life = int(shelf_life)")
        .selectExpr(*PRODUCT_KEY, "int(shelf_life) AS shelf_life_days")
    )


def compute_fifo_expiry(daily: DataFrame, shelf_lives: DataFrame) -> DataFrame:
    """Compute expired quantity, sales not covered by stock, and closing stock per series and day.

    Under FIFO, the only state needed is the cumulative quantity sold or expired (``gone``). Each day
    it is raised to at least the cumulative deliveries past expiry (``outdated``), increased by the
    day's sales, and capped at cumulative deliveries (``delivered``). This is computed as a fold over
    the series' rows, of which there is at most one per date in the valid range.
    """
    # The explicit repartition keeps the windows from inheriting the join's partitioning by product.
    perishable = daily.join(shelf_lives, PRODUCT_KEY).repartition(*SERIES_KEY)
    # Emit an expiry event for each delivery, dated the day after its shelf life ends.
    events = perishable.selectExpr(
        *SERIES_KEY,
        "shelf_life_days",
        """inline(array(
            (unix_date(target_date) AS day_no, greatest(sales_qty, 0) AS sold,
             greatest(delivery_qty, 0) AS arriving, NULL AS expiring),
            (unix_date(target_date) + shelf_life_days AS day_no, NULL AS sold,
             NULL AS arriving, delivery_qty AS expiring)
        ))""",
    ).filter("sold IS NOT NULL OR expiring > 0")
    running_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")
    steps = events.withColumns(
        {
            "delivered": F.sum("arriving").over(running_window),
            "outdated": F.sum("expiring").over(running_window),
        }
    ).filter("sold IS NOT NULL")
    series = steps.groupBy(*SERIES_KEY, "shelf_life_days").agg(
        sort_array(
            collect_list(struct("day_no", "sold", "delivered", "outdated"))
        ).alias("steps")
    )
    return (
        series.withColumn("gone", expr(_CUMULATIVE_OUTFLOW_SQL))
        .selectExpr(*SERIES_KEY, "shelf_life_days", "inline(arrays_zip(steps, gone))")
        .selectExpr("*", "steps.*", "greatest(gone, steps.outdated) AS gone_at_opening")
        .withColumn("target_date", date_from_unix_date("day_no"))
        .selectExpr(
            *SERIES_DAY_KEY,
            "shelf_life_days",
            f"CAST(gone_at_opening - gone AS {TOTAL_TYPE}) AS expired_qty",
            f"CAST(greatest(gone_at_opening + sold - delivered, 0) AS {TOTAL_TYPE}) AS uncovered_qty",
            f"CAST(greatest(delivered - gone_at_opening - sold, 0) AS {TOTAL_TYPE}) AS stock_qty",
        )
    )
