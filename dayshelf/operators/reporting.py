"""Reporting queries on the star schema: chart series, weekly totals, best sellers and model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    percentile_approx,
    row_number,
    trunc,
)

from dayshelf.columns import (
    STORE_PRODUCT_KEY,
    PRODUCT_KEY,
    PUBLISHED_TOTAL_TYPE,
    TENANT_COL,
    TOTAL_TYPE,
)
from dayshelf.functions.sql_text import aliased_columns
from dayshelf.functions.text import extract_tenant_id
from dayshelf.operators.frames import keep_last_per_key
from dayshelf.storage.scratch import checkpoint

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_DAY_OF_WEEK = "weekday(target_date) + 1 AS day_of_week"


def chart_series(
    fact: DataFrame, store_id: int, product_ids: Sequence[int]
) -> DataFrame:
    """Return deliveries, sales and returns for the given store and products, ordered by product and date for plotting."""
    day_no = row_number().over(Window.partitionBy("id_product").orderBy("target_date"))
    return (
        fact.filter(
            (col("id_store") == store_id) & col("id_product").isin(list(product_ids))
        )
        .select(
            *STORE_PRODUCT_KEY,
            "target_date",
            day_no.alias("day_no"),
            "delivery_qty",
            "sales_qty",
            "return_qty",
        )
        .orderBy("id_product", "target_date")
    )


def weekly_rollup(fact: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate weekly sales, value and stockout share per tenant, state and product group, with subtotals.

    The fact table is pre-aggregated by week before the dimension joins, which is safe as each product has one price.
    """
    weekly = fact.groupBy(
        *STORE_PRODUCT_KEY, trunc("target_date", "week").alias("week_start")
    ).agg(
        F.sum("sales_qty").alias("sales_qty"),
        expr("count_if(sales_qty > 0) AS selling_days"),
        expr("count_if(sales_qty > 0 AND stockout) AS stockout_days"),
    )
    enriched = (
        weekly.join(
            products.select("id_product", "product_group", "price_current"),
            "id_product",
            "left",
        )
        .groupBy("id_store", "week_start", "product_group")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("sales_qty", "selling_days", "stockout_days")
            ),
            expr("sum(sales_qty * price_current) AS sales_value"),
        )
        .join(stores.select("id_store", "state"), "id_store", "left")
        .withColumn(TENANT_COL, extract_tenant_id("id_store"))
    )
    levels = [TENANT_COL, "week_start", "state", "product_group"]
    totals = enriched.groupingSets([levels, levels[:3], levels[:2]], *levels).agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'group' WHEN 1 THEN 'state' ELSE 'tenant' END AS detail"
        ),
        F.sum("sales_qty").cast(PUBLISHED_TOTAL_TYPE).alias("sales_qty"),
        expr("ifnull(sum(sales_value), 0)").cast(TOTAL_TYPE).alias("sales_value"),
        count_distinct("id_store").alias("stores"),
        F.sum("selling_days").alias("selling_days"),
        expr("try_divide(sum(stockout_days), sum(selling_days)) AS stockout_share"),
    )
    return totals.selectExpr(
        TENANT_COL,
        "week_start",
        "detail",
        f"* EXCEPT ({TENANT_COL}, week_start, detail)",
    )


def top_products(fact: DataFrame, products: DataFrame, top_n: int) -> DataFrame:
    """Return each store's ``top_n`` products by sales value, with their share of the store's total.

    Spark applies the rank limit in each task before the shuffle, and store totals are a separate
    aggregate, so no task has to hold all of a store's products.
    """
    totals = fact.groupBy(*STORE_PRODUCT_KEY).agg(
        *aliased_columns(sales_qty="sum(sales_qty)", stockout_days="count_if(stockout)")
    )
    sales_values = checkpoint(
        totals.join(products, "id_product")
        .withColumn("sales_value", expr("sales_qty * price_current").cast(TOTAL_TYPE))
        .select(*STORE_PRODUCT_KEY, "product_name", "sales_value", "stockout_days")
        .filter("sales_value > 0")
    )
    rank_window = Window.partitionBy("id_store").orderBy(
        desc("sales_value"), "id_product"
    )
    top_ranked = sales_values.withColumn(
        "rank_no", row_number().over(rank_window)
    ).filter(col("rank_no") <= top_n)
    return top_ranked.join(
        sales_values.groupBy("id_store").agg(F.sum("sales_value").alias("store_value")),
        "id_store",
    ).selectExpr(
        "id_store",
        "rank_no",
        "id_product",
        "product_name",
        "sales_value",
        "double(sales_value) / double(store_value) AS value_share",
        "stockout_days",
    )


def product_units(
    records: DataFrame, product_ids: DataFrame, view: DataFrame
) -> DataFrame:
    """Return the units from each mapped product's latest master record, with counts of selling and fractional-sales days."""
    unit_cols = ["id_product", "unit", "moq", "moq_unit"]
    order_cols = ["_source_file", "record_no"]
    mapped = records.join(product_ids, PRODUCT_KEY).select(*unit_cols, *order_cols)
    count_exprs = {
        "selling_days": "count(*)",
        "fractional_days": "count_if(sales_qty % 1 != 0)",
    }
    day_counts = (
        view.filter("sales_qty > 0")
        .groupBy("id_product")
        .agg(*aliased_columns(**count_exprs))
    )
    latest = keep_last_per_key(mapped, ["id_product"], order_cols).select(*unit_cols)
    return latest.join(day_counts, "id_product", "left").fillna(0, list(count_exprs))


def weekday_quantiles(view: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 daily sales per product and weekday across stores, excluding stockout days."""
    return (
        view.filter("NOT stockout AND sales_qty IS NOT NULL")
        .groupBy("id_product", expr(_DAY_OF_WEEK))
        .agg(
            count("*").alias("day_count"),
            percentile_approx("sales_qty", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def add_lag_features(view: DataFrame) -> DataFrame:
    """Add lags, rolling means and calendar columns. Window features use only prior days to avoid data leakage.

    The view has no date gaps, so row offsets equal day offsets.
    """
    date_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("target_date")
    prior_7_days = date_window.rowsBetween(-7, -1)
    prior_28_days = date_window.rowsBetween(-28, -1)
    # Summing integer hundredths is exact and much faster than summing decimals.
    return (
        view.withColumn("hundredths", expr("bigint(sales_qty * 100)"))
        .select(
            *view.columns,
            lag("sales_qty", 1).over(date_window).alias("sales_lag_1"),
            lag("sales_qty", 7).over(date_window).alias("sales_lag_7"),
            (avg("hundredths").over(prior_7_days) / 100).alias("sales_mean_7"),
            (avg("hundredths").over(prior_28_days) / 100).alias("sales_mean_28"),
            count_if("stockout")
            .over(prior_7_days)
            .cast("int")
            .alias("stockout_days_7"),
        )
        .selectExpr(
            "*",
            _DAY_OF_WEEK,
            "weekofyear(target_date) AS iso_week",
            "month(target_date) AS month_no",
        )
    )
