"""Estimate demand on stockout days, when observed sales are only a lower bound.

Daily demand is modelled as normal, with mean ``level * factor`` and variance ``dispersion * factor``,
where ``factor`` is the store's weekly seasonality. Level and dispersion are fitted per store and product
by expectation maximisation (EM) for right-censored data: impute each stockout day with its expected
demand, conditional on demand being at least the observed sales, then refit and repeat.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, transform, weekday

from dayshelf.columns import STORE_PRODUCT_KEY, PUBLISHED_DECIMAL_TYPE
from dayshelf.functions.sql_text import to_ddl, aliased_columns
from dayshelf.models.forecast import compute_store_seasonality
from dayshelf.storage.scratch import keep_table

# Relative convergence tolerance for the level and dispersion of each store-product pair.
TOLERANCE = 1e-7
# Each pair gets a prior of uncensored pseudo-observations at its mean sales, increased as needed so that at least
# a third of its days are uncensored. Without it, the estimate for a product that is always out of stock would diverge.
PRIOR_DAYS = 3
MAX_SOLD_OUT_PER_ORDINARY_DAY = 2

ESTIMATE_COLUMNS = {
    "id_product": "bigint",
    "id_store": "bigint",
    "target_date": "date",
    "sales_qty": PUBLISHED_DECIMAL_TYPE,
    "usual_qty": "double",
    "demand_qty": "double",
    "lost_qty": "double",
    "ordinary_days": "bigint",
}


def estimate(sales: DataFrame) -> DataFrame:
    """Return one row per stockout day with the estimated ``demand_qty`` and ``lost_qty`` (demand minus sales).

    ``usual_qty`` is the expected demand before conditioning on that day's sales. ``ordinary_days``
    counts the store-product pair's days without a stockout; fewer such days mean a less certain estimate.
    """
    return _aggregate_sales_history(sales).mapInArrow(
        lambda batches: map(_fit_batch, batches), to_ddl(ESTIMATE_COLUMNS)
    )


def _fit_batch(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Run EM on a batch of store-product pairs. Converged pairs are frozen, so results don't depend on batching."""
    stockouts = pairs["sold_out"].flatten()
    pair_idx = pairs["sold_out"].value_parent_indices().to_numpy()
    sold = stockouts.field("sold").to_numpy()
    factor = stockouts.field("factor").to_numpy()
    params = np.tile(pairs["mean_sales"].to_numpy(), (2, 1))
    while True:
        level, dispersion = params
        mean = level[pair_idx] * factor
        stddev = np.sqrt(dispersion[pair_idx] * factor)
        excess = stddev * _truncated_normal_mean((sold - mean) / stddev)
        demand = np.maximum(mean + excess, sold)
        second_moment = (mean**2 + stddev**2 + excess * (sold + mean)) / factor
        total = pairs["known_sum"].to_numpy() + np.bincount(pair_idx, demand)
        sum_squares = pairs["known_squares"].to_numpy() + np.bincount(
            pair_idx, second_moment
        )
        level = total / pairs["exposure"].to_numpy()
        new_params = np.stack(
            [
                level,
                np.maximum(
                    (sum_squares - level * total) / pairs["all_days"].to_numpy(), 1e-9
                ),
            ]
        )
        # Dispersion is a difference of squared terms, so its tolerance must allow for their rounding error.
        unconverged = (
            np.abs(new_params - params)
            > TOLERANCE * params + [[0], [1e-12]] * sum_squares
        ).any(axis=0)
        if not unconverged.any():
            break
        params[:, unconverged] = new_params[:, unconverged]
    keys = [
        pairs["id_product"].take(pair_idx),
        pairs["id_store"].take(pair_idx),
        stockouts.field("target_date"),
    ]
    measures = [
        stockouts.field("sales_qty"),
        mean,
        demand,
        demand - sold,
        pairs["ordinary_days"].take(pair_idx),
    ]
    return pa.record_batch(keys + measures, names=list(ESTIMATE_COLUMNS))


def _truncated_normal_mean(lower_bound: np.ndarray) -> np.ndarray:
    """Approximate the mean of a standard normal above ``lower_bound``, following Börjesson and Sundberg (1979)."""
    tail_mean = 0.661 * np.abs(lower_bound) + 0.339 * np.sqrt(lower_bound**2 + 5.51)
    density = np.exp(-(lower_bound**2) / 2) / np.sqrt(2 * np.pi)
    return np.where(lower_bound >= 0, tail_mean, density / (1 - density / tail_mean))


def _aggregate_sales_history(sales: DataFrame) -> DataFrame:
    """Sum each store-product pair's uncensored sales and collect its stockout days (at most one per plausible date)."""
    weekday_totals = keep_table(
        sales.filter("sales_qty IS NOT NULL")
        .selectExpr("*", "greatest(double(sales_qty), 0) AS sold")
        .groupBy(*STORE_PRODUCT_KEY, weekday("target_date").alias("weekday"))
        .agg(
            expr("count(*) AS weight"),
            expr("sum(sold) AS sold"),
            expr("sum(IF(stockout, 0, sold)) AS known_sum"),
            expr("sum(IF(stockout, 0, sold * sold)) AS known_squares"),
            expr(
                "collect_list(IF(stockout, struct(target_date, sales_qty, sold), NULL)) AS sold_out"
            ),
        )
    )
    # Weekdays on which the store never has sales carry no information about demand.
    trading_days = (
        weekday_totals.join(
            compute_store_seasonality(weekday_totals), ["id_store", "weekday"], "left"
        )
        .filter("factor > 0 OR size(sold_out) > 0")
        .withColumn("factor", expr("IF(factor > 0, factor, 1)"))
        .withColumn(
            "sold_out",
            transform("sold_out", lambda day: day.withField("factor", col("factor"))),
        )
    )
    agg_exprs = aliased_columns(
        mean_sales="greatest(sum(sold) / sum(weight * factor), 1e-6)",
        ordinary_days="sum(weight - size(sold_out))",
        exposure="sum(weight * factor)",
        known_sum="sum(known_sum)",
        known_squares="sum(known_squares / factor)",
        sold_out="flatten(collect_list(sold_out))",
    )
    prior_days_expr = f"greatest({PRIOR_DAYS}, size(sold_out) / {MAX_SOLD_OUT_PER_ORDINARY_DAY} - ordinary_days)"
    return (
        trading_days.groupBy(*STORE_PRODUCT_KEY)
        .agg(*agg_exprs)
        .filter("size(sold_out) > 0")
        .withColumns(
            {
                "all_days": expr(f"ordinary_days + size(sold_out) + {prior_days_expr}"),
                "exposure": expr(f"exposure + {prior_days_expr}"),
                "known_sum": expr(f"known_sum + {prior_days_expr} * mean_sales"),
                "known_squares": expr(
                    f"known_squares + {prior_days_expr} * mean_sales * (mean_sales + 1)"
                ),
            }
        )
    )
