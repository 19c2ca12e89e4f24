"""Predict stockout probability per store and product, using only data available by the end of the previous day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, ifnull, lit, try_divide

from dayshelf.columns import STORE_PRODUCT_KEY, STORE_PRODUCT_DAY_KEY
from dayshelf.functions.sql_text import aliased_columns
from dayshelf.storage.scratch import checkpoint, keep_table

# A stockout is a day with sales but no opening stock, so sales activity is mainly predictive
# when stock is empty. Every feature has low cardinality.
FEATURES = {
    "empty": "int(is_empty)",
    "empty_and_selling": "IF(is_empty, round(selling_share, 1), 0)",
    "empty_and_selling_this_weekday": "IF(is_empty, round(ifnull(weekday_share, selling_share), 1), 0)",
    "empty_and_sold_out_lately": "IF(is_empty, round(sold_out_share, 1), 0)",
    "stocked_and_sold_out_lately": "IF(is_empty, 0, round(ifnull(sold_out_share, 0), 1))",
}


def features(fact: DataFrame) -> DataFrame:
    """Return each fact row's key and stockout flag, with :data:`FEATURES` computed from earlier days of its series."""
    series_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("target_date")
    history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    weekly_lags = [
        F.lag("selling", 7 * weeks).over(series_window) for weeks in range(1, 5)
    ]
    daily = fact.selectExpr(
        "*", "delivery_qty - sales_qty AS net", "int(sales_qty > 0) AS selling"
    )
    history = daily.withColumns(
        {
            "is_empty": ifnull(F.sum("net").over(history_window) <= 0, lit(False)),
            "selling_share": ifnull(
                avg("selling").over(series_window.rowsBetween(-14, -1)), lit(0.0)
            ),
            "sold_out_share": avg(col("stockout").cast("int")).over(
                series_window.rowsBetween(-7, -1)
            ),
            "weekday_share": try_divide(
                sum(ifnull(lag, lit(0)) for lag in weekly_lags),
                sum(lag.isNotNull().cast("int") for lag in weekly_lags),
            ),
        }
    )
    return history.select(
        *STORE_PRODUCT_DAY_KEY, "stockout", *aliased_columns(**FEATURES)
    )


def backtest(fact: DataFrame, cutoff: date) -> DataFrame:
    """Train a logistic regression on all days before ``cutoff`` and predict a ``probability`` for the remaining days.

    Training rows with identical features and label are aggregated into one weighted row. This yields
    the same model and makes the cost of each optimiser iteration independent of the fact table's size.
    """
    feature_df = keep_table(features(fact))
    counts = (
        feature_df.filter(col("target_date") < cutoff)
        .groupBy(*FEATURES, expr("double(stockout) AS label"))
        .count()
    )
    # Sort the rows to make training deterministic.
    train_df = checkpoint(counts.orderBy(*FEATURES, "label"))
    base_rate = train_df.selectExpr(
        "ifnull(sum(label * count) / sum(count), 0)"
    ).first()[0]
    test_df = feature_df.filter(col("target_date") >= cutoff)
    if 0 < base_rate < 1:
        assemble = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform
        model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
            assemble(train_df)
        )
        scored = model.transform(assemble(test_df)).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = test_df.withColumn("probability", lit(base_rate))
    with_baseline = scored.withColumn("base_rate", lit(base_rate))
    return with_baseline.select(
        "id_product", "id_store", "target_date", "stockout", "probability", "base_rate"
    )
