"""Forecast daily demand per store and product as a level multiplied by weekly seasonality.

Sales of a single product are too sparse to estimate seasonality reliably, so each estimate is shrunk
towards the store's seasonality, less so as the product's history grows. Fitting scans the history once.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    ifnull,
    isnotnull,
    lit,
    try_divide,
    weekday,
)

from dayshelf.columns import STORE_PRODUCT_KEY, STORE_PRODUCT_DAY_KEY
from dayshelf.functions.sql_text import aliased_columns
from dayshelf.storage.scratch import keep_table

# Observation weights decay exponentially with age, halving over this many days.
HALF_LIFE_DAYS = 21
# Weight of the store seasonality prior, in undecayed observations of a product on a given weekday.
STORE_SEASONALITY_WEIGHT = 12


def compute_store_seasonality(totals: DataFrame) -> DataFrame:
    """Compute the seasonal ``factor`` per store and weekday, relative to the store's average daily sales.

    ``totals`` holds the total observation ``weight`` and weighted sales (``sold``) per store, product and ``weekday``.
    """
    store_totals = totals.groupBy("id_store", "weekday").agg(
        *aliased_columns(weight="sum(weight)", sold="sum(sold)")
    )
    store_window = Window.partitionBy("id_store")
    avg_daily_sales = try_divide(
        F.sum("sold").over(store_window), F.sum("weight").over(store_window)
    )
    factor = ifnull(try_divide(try_divide("sold", "weight"), avg_daily_sales), lit(1.0))
    return store_totals.select("id_store", "weekday", factor.alias("factor"))


def fit(sales: DataFrame, cutoff: date) -> DataFrame:
    """Estimate ``expected_qty`` per store, product and weekday from all days before ``cutoff``."""
    age_days = datediff(lit(cutoff), "target_date")
    totals = keep_table(
        sales.filter((age_days > 0) & isnotnull("sales_qty"))
        .withColumn("weight", F.pow(0.5, age_days / HALF_LIFE_DAYS))
        .groupBy(*STORE_PRODUCT_KEY, weekday("target_date").alias("weekday"))
        .agg(
            *aliased_columns(
                weight="sum(weight)",
                sold="sum(weight * greatest(double(sales_qty), 0))",
            )
        )
    )
    weekday_grid = (
        totals.select(*STORE_PRODUCT_KEY)
        .distinct()
        .selectExpr("*", "explode(sequence(0, 6)) AS weekday")
    )
    weekday_stats = (
        weekday_grid.join(
            compute_store_seasonality(totals), ["id_store", "weekday"], "left"
        )
        .join(totals, [*STORE_PRODUCT_KEY, "weekday"], "left")
        .fillna({"factor": 1.0, "weight": 0.0, "sold": 0.0})
    )
    series_window = Window.partitionBy(*STORE_PRODUCT_KEY)
    level = try_divide(
        F.sum("sold").over(series_window),
        F.sum(expr("weight * factor")).over(series_window),
    )
    return weekday_stats.withColumn("level", ifnull(level, lit(0.0))).selectExpr(
        *STORE_PRODUCT_KEY,
        "weekday",
        f"(sold + {STORE_SEASONALITY_WEIGHT} * level * factor) / (weight + {STORE_SEASONALITY_WEIGHT}) AS expected_qty",
    )


def predict(
    model: DataFrame, pairs: DataFrame, start_date: date, horizon: int
) -> DataFrame:
    """Forecast ``predicted_qty`` for each store-product pair over ``horizon`` days. Unseen pairs get 0."""
    calendar = pairs.withColumn(
        "target_date", explode(lit([start_date + timedelta(i) for i in range(horizon)]))
    )
    return (
        calendar.withColumn("weekday", weekday("target_date"))
        .join(model, [*STORE_PRODUCT_KEY, "weekday"], "left")
        .selectExpr(
            *STORE_PRODUCT_DAY_KEY,
            "weekday",
            "ifnull(expected_qty, 0) AS predicted_qty",
        )
    )


def backtest(sales: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Forecast ``horizon`` days from ``cutoff`` for the store-product pairs listed in the preceding week.

    Each row includes the actual sales and a seasonal naive baseline that repeats that week.
    """
    last_week = sales.filter(
        col("target_date").between(cutoff - timedelta(7), cutoff - timedelta(1))
    )
    naive = last_week.selectExpr(
        *STORE_PRODUCT_KEY,
        "weekday(target_date) AS weekday",
        "sales_qty",
        "true AS listed",
    )
    actuals = sales.filter(col("target_date") >= cutoff).selectExpr(
        *STORE_PRODUCT_DAY_KEY, "sales_qty AS actual_qty"
    )
    return (
        predict(
            fit(sales, cutoff),
            last_week.select(*STORE_PRODUCT_KEY).distinct(),
            cutoff,
            horizon,
        )
        .join(naive, [*STORE_PRODUCT_KEY, "weekday"], "left")
        .join(actuals, STORE_PRODUCT_DAY_KEY, "left")
        .withColumn("naive_qty", expr("IF(listed, sales_qty, 0.00)"))
        .select(
            "id_product",
            "id_store",
            "target_date",
            "predicted_qty",
            "actual_qty",
            "naive_qty",
        )
    )
