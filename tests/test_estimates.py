"""Validate sketches against exact counts, and models against held-out or simulated ground truth."""

import math
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from dayshelf.models import forecast, stockout_risk, store_profiles, unmet_demand
from dayshelf.operators import monitoring, reporting
from dayshelf.queries import analytics, models
from tests.support import (
    LOOKUPS,
    assert_same_rows,
    make_sale_row,
    get_reference_rows,
    values,
)

CUTOFF = models.DEFAULT_CUTOFF
QUANTITY_TYPE = pa.decimal128(10, 2)
FACT_SCHEMA = pa.schema(
    {"id_product": pa.int64(), "id_store": pa.int64(), "target_date": pa.date32()}
    | {
        "sales_qty": QUANTITY_TYPE,
        "return_qty": QUANTITY_TYPE,
        "delivery_qty": QUANTITY_TYPE,
        "stockout": pa.bool_(),
    }
)


def create_fact_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(FACT_SCHEMA.names, row, strict=True)) for row in rows],
            FACT_SCHEMA,
        )
    )


def perturb_from_date(fact_df, start_date):
    should_perturb = col("target_date") >= start_date
    overrides = {
        "sales_qty": expr("77.00"),
        "delivery_qty": expr("1.00"),
        "stockout": ~col("stockout"),
    }
    return fact_df.withColumns(
        {
            name: when(should_perturb, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


@pytest.fixture(scope="module")
def sample_rows(sample_dir):
    return get_reference_rows("fact_days", sample_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_series_is_close_to_exact_counts(spark, data_dir):
    exact = {
        row[:3]: row[3:] for row in get_reference_rows("exact_active_series", data_dir)
    }
    estimated = {
        row[:3]: row[3:]
        for row in analytics.approx_active_series(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[group] == pytest.approx(counts, rel=0.03)
        for group, counts in exact.items()
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for product, _, day, sales_qty, stockout in get_reference_rows(
        "features_ml_daily", data_dir
    ):
        if not stockout and sales_qty is not None:
            groups[product, day.isoweekday()].append(sales_qty)
    estimates = analytics.approx_sales_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.day_count for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for row in estimates:
        group = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in group
            assert sum(sales_qty <= estimate for sales_qty in group) >= (
                quantile - 0.01
            ) * len(group)
            assert sum(sales_qty < estimate for sales_qty in group) <= (
                quantile + 0.01
            ) * len(group)


def test_sketches_stay_within_error_bounds_on_large_groups(spark):
    df = spark.range(0, 600_000, numPartitions=6).selectExpr(
        "'1001' AS _customer_id",
        "string(id % 30000) AS number_store",
        "string(id div 3) AS number_product",
        "1L AS id_product",
        "DATE '2025-01-06' AS target_date",
        "CAST(id * 7919 % 600000 + 1 AS decimal(10,2)) AS sales_qty",
        "false AS stockout",
    )
    for row in monitoring.estimate_active_series(df).collect():
        assert row[3:] == pytest.approx((30_000, 200_000, 600_000), rel=0.03)
    estimates = [
        float(value) / 600_000 for value in reporting.weekday_quantiles(df).first()[3:]
    ]
    assert estimates == pytest.approx(
        [0.5, 0.9, 0.99], abs=1 / reporting.QUANTILE_ACCURACY
    )


def test_forecast_covers_series_active_last_week_with_actuals_and_naive_baseline(
    spark, data_dir
):
    sales = {
        row[:3]: row[3] for row in get_reference_rows("features_ml_daily", data_dir)
    }
    active_series = {
        (product, store)
        for product, store, day in sales
        if 1 <= (CUTOFF - day).days <= 7
    }
    expected = [
        (
            *series_key,
            day,
            sales.get((*series_key, day)),
            sales.get((*series_key, CUTOFF + timedelta(offset % 7 - 7)), 0),
        )
        for series_key in active_series
        for offset, day in enumerate(CUTOFF + timedelta(offset) for offset in range(14))
    ]
    predictions = models.forecast_daily_sales(spark, data_dir).collect()
    assert_same_rows([row[:3] + row[4:] for row in predictions], expected)
    assert all(0 <= row.predicted_qty < math.inf for row in predictions)


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_rows):
    fact_df = create_fact_df(spark, sample_rows)
    predictions = forecast.backtest(fact_df, CUTOFF, 14).collect()
    labeled_rows = [row for row in predictions if row.actual_qty is not None]
    naive_error = float(
        sum(abs(row.naive_qty - row.actual_qty) for row in labeled_rows)
    )
    assert (
        sum(abs(row.predicted_qty - float(row.actual_qty)) for row in labeled_rows)
        < 0.85 * naive_error
    )
    perturbed_predictions = forecast.backtest(
        perturb_from_date(fact_df, CUTOFF), CUTOFF, 14
    ).collect()
    assert_same_rows(
        [row[:4] for row in perturbed_predictions], [row[:4] for row in predictions]
    )


def test_stockout_risk_beats_base_rate_without_same_day_leakage(
    spark, sample_dir, sample_rows
):
    predictions = models.predict_stockout(spark, sample_dir).collect()
    assert_same_rows(
        [row[:4] for row in predictions],
        [row[:3] + row[6:] for row in sample_rows if row[2] >= CUTOFF],
    )
    assert predictions[0].base_rate == pytest.approx(
        np.mean([row[6] for row in sample_rows if row[2] < CUTOFF])
    )
    baseline_error = sum((row.base_rate - row.stockout) ** 2 for row in predictions)
    assert (
        sum((row.probability - row.stockout) ** 2 for row in predictions)
        < 0.3 * baseline_error
    )
    perturbation_start = CUTOFF + timedelta(3)
    perturbed_predictions = stockout_risk.backtest(
        perturb_from_date(create_fact_df(spark, sample_rows), perturbation_start),
        CUTOFF,
    ).collect()
    expected = {
        row[:3]: row.probability
        for row in predictions
        if row.target_date <= perturbation_start
    }
    actual = {
        row[:3]: row.probability
        for row in perturbed_predictions
        if row.target_date <= perturbation_start
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_stockout_risk_is_valid_probability_on_edge_case_feeds(spark, odd_dir):
    assert all(
        0 <= probability <= 1
        for probability in values(
            models.predict_stockout(spark, odd_dir), "probability"
        )
    )


def test_stockout_risk_without_training_rows_is_zero(spark, staged):
    risk_df = models.predict_stockout(
        spark, staged(csv_sales=[make_sale_row("1.3.2025", 1)], **LOOKUPS)
    )
    assert values(risk_df, "probability", "base_rate") == [(0, 0)]


def test_store_clusters_have_low_within_cluster_variance(
    spark, sample_dir, sample_rows
):
    sales = defaultdict(lambda: np.zeros(7))
    for _, store, day, sales_qty, *_ in sample_rows:
        sales[store][day.weekday()] += max(float(sales_qty), 0)
    rows = models.cluster_store_profiles(spark, sample_dir).collect()
    shares = np.array([row.weekday_shares for row in rows])
    cluster_ids = np.array([row.cluster_no for row in rows])
    assert shares == pytest.approx(
        np.array([sales[row.id_store] / sales[row.id_store].sum() for row in rows])
    )
    distances = np.linalg.norm(
        shares
        - [
            shares[cluster_ids == cluster_id].mean(axis=0) for cluster_id in cluster_ids
        ],
        axis=1,
    )
    assert [row.distance for row in rows] == pytest.approx(distances)
    assert set(cluster_ids) <= {0, 1, 2, 3} and len(rows) == len(sales)
    assert (distances**2).sum() < 0.2 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    same_profile_rows = [
        (1, store, date(2025, 1, 6), Decimal(store), 0, 0, False) for store in (1, 2, 3)
    ]
    profiles_df = store_profiles.weekday_shares(
        create_fact_df(spark, same_profile_rows)
    )
    assert (
        values(store_profiles.cluster_stores(profiles_df, 4), "cluster_no", "distance")
        == [(0, 0)] * 3
    )
    assert store_profiles.cluster_stores(profiles_df.limit(0), 4).isEmpty()


def test_unmet_demand_recovers_simulated_lost_sales(spark):
    # Simulate demand and supply so that the true lost sales are known.
    rng = np.random.default_rng(5)
    weekday_factors = (0.7, 0.8, 0.9, 1, 1.4, 2.2, 0)
    rows = []
    demand = {}
    for product in range(60):
        base_demand = rng.uniform(8, 60)
        for day in (date(2025, 1, 6) + timedelta(offset) for offset in range(112)):
            mean_demand = base_demand * weekday_factors[day.weekday()]
            demand_qty = int(rng.poisson(mean_demand))
            supply_qty = Decimal(f"{mean_demand * rng.uniform(0.7, 1.4):.2f}")
            demand[product, day] = demand_qty
            rows.append(
                (
                    product,
                    product % 3,
                    day,
                    min(demand_qty, supply_qty),
                    0,
                    supply_qty,
                    demand_qty > supply_qty,
                )
            )
    estimates = unmet_demand.estimate(create_fact_df(spark, rows)).collect()
    true_lost_qty = np.array(
        [
            demand[row.id_product, row.target_date] - float(row.sales_qty)
            for row in estimates
        ]
    )
    estimated_lost_qty = np.array([row.lost_qty for row in estimates])
    assert len(estimates) == sum(row[6] for row in rows)
    assert estimated_lost_qty.sum() == pytest.approx(true_lost_qty.sum(), rel=0.1)
    assert np.abs(estimated_lost_qty - true_lost_qty).sum() < 0.6 * true_lost_qty.sum()


def test_demand_is_finite_and_at_least_sales_on_every_stockout_day(spark, data_dir):
    stockout_rows = [
        row[:4]
        for row in get_reference_rows("features_ml_daily", data_dir)
        if row[4] and row[3] is not None
    ]
    estimates = models.estimate_unmet_demand(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in estimates], stockout_rows)
    assert all(
        float(row.sales_qty) <= row.demand_qty < math.inf and row.lost_qty >= 0
        for row in estimates
    )
