"""Supply shortage indicators: stockout periods, early sellouts, unmet pre-orders and undersized deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lead

from dayshelf import schemas
from dayshelf.columns import (
    STORE_PRODUCT_KEY,
    PUBLISHED_TOTAL_TYPE,
    QUANTITY_TYPE,
    SERIES_DAY_KEY,
    STORE_KEY,
)
from dayshelf.operators.frames import skew_join
from dayshelf.storage.scratch import checkpoint


def find_stockout_periods(fact: DataFrame) -> DataFrame:
    """Return one row per run of consecutive stockout days for each store and product."""
    series_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("target_date")
    # The fact table has no date gaps, so the running count of non-stockout days identifies each period.
    with_period_id = fact.withColumns(
        {
            "spell": count_if(~col("stockout")).over(
                series_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "is_last_day": lead("target_date").over(series_window).isNull(),
        }
    )
    periods = (
        with_period_id.filter("stockout")
        .groupBy(*STORE_PRODUCT_KEY, "spell")
        .agg(
            F.min("target_date").alias("start_date"),
            F.max("target_date").alias("end_date"),
            count("*").cast("int").alias("spell_days"),
            F.sum("sales_qty").alias("sales_qty"),
            F.sum("delivery_qty").alias("delivery_qty"),
            bool_or("is_last_day").alias("ongoing"),
        )
    )
    return periods.drop("spell")


def compute_sellout_times(items: DataFrame) -> DataFrame:
    """Compute the seconds between each product's last sale and its store's last sale of the day.

    ``items`` must include ``first_sale_second`` and ``last_sale_second``.
    """
    store_day_key = [*STORE_KEY, "target_date"]
    product_times = checkpoint(
        items.filter("sales_qty > 0")
        .dropna(subset=SERIES_DAY_KEY)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.min("first_sale_second").alias("first_sale_second"),
            F.max("last_sale_second").alias("last_sale_second"),
        )
    )
    closing_times = product_times.groupBy(*store_day_key).agg(
        F.max("last_sale_second").alias("closing_second")
    )
    return skew_join(product_times, closing_times, store_day_key, "left").selectExpr(
        *SERIES_DAY_KEY,
        "first_sale_second",
        "last_sale_second",
        "closing_second - last_sale_second AS seconds_early",
    )


def compute_preorder_coverage(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare daily pre-orders with same-day deliveries. ``items`` must include ``preorder_qty``."""
    preorders = (
        items.filter("preorder_qty > 0")
        .dropna(subset=SERIES_DAY_KEY)
        .selectExpr(*schemas.MOVEMENT_LINE, "preorder_qty")
        .distinct()
        .groupBy(*SERIES_DAY_KEY)
        .agg(F.sum("preorder_qty").try_cast(QUANTITY_TYPE).alias("preorder_qty"))
    )
    return preorders.join(deliveries, SERIES_DAY_KEY, "left").selectExpr(
        *SERIES_DAY_KEY,
        "preorder_qty",
        "ifnull(delivery_qty, 0) AS delivery_qty",
        f"try_cast(greatest(preorder_qty - ifnull(delivery_qty, 0), 0) AS {QUANTITY_TYPE}) AS shortfall_qty",
    )


def find_moq_shortfalls(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return the products with deliveries below their current minimum order quantity (MOQ)."""
    product_moqs = products.filter("moq > 0").select("id_product", "moq")
    deliveries = skew_join(
        fact.filter("delivery_qty > 0"), product_moqs, ["id_product"], "inner"
    )
    per_store = deliveries.groupBy(*STORE_PRODUCT_KEY, "moq").agg(
        expr("count(*) AS delivery_days"),
        expr("count_if(delivery_qty < moq) AS short_days"),
        expr("sum(IF(delivery_qty < moq, moq - delivery_qty, NULL)) AS missing_qty"),
    )
    per_product = per_store.groupBy("id_product", "moq").agg(
        F.sum("delivery_days").alias("delivery_days"),
        F.sum("short_days").alias("short_days"),
        expr("count_if(short_days > 0) AS short_stores"),
        F.sum("missing_qty").cast(PUBLISHED_TOTAL_TYPE).alias("missing_qty"),
    )
    return per_product.filter("short_days > 0")
