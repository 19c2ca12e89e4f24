"""Scalability tests: job cost must grow at most linearly with input size. All data is synthetic."""

import os
import re
import time
from datetime import date, timedelta

import pytest
from dayshelf.config import DEFAULT_CONFIG
from dayshelf.operators import lookups
from dayshelf.plans.incremental import propagate_lookup_changes
from dayshelf.plans.progress import LAYERS
from dayshelf.queries import analytics, models, open_mart, quality, start_run, streams
from dayshelf.queries.catalog import all_queries
from dayshelf.storage import tables
from dayshelf.storage.scratch import ScratchSpace
from dayshelf.storage.warehouse import Warehouse
from tests.support import (
    LOOKUPS,
    assert_matches_reference,
    list_data_files,
    make_delivery_row,
    make_mapping_rows,
    make_pack_rule,
    make_sale_row,
    session_settings,
    values,
)
from tests.work import (
    counted,
    measure_execution_memory,
    reads_only_files,
    count_shuffled_rows,
)


@pytest.fixture
def warehouse(spark, out_dir):
    return Warehouse(spark, out_dir)


@pytest.fixture
def history(staged):
    """Stage daily sales for several products and return the raw directory and sales row count."""
    days = [date(2024, 11, 1) + timedelta(offset) for offset in range(90)]
    products = range(1, 11)
    sales_rows = [
        make_sale_row(day.isoformat(), 1, product)
        for day in days
        for product in products
    ]
    product_map = make_mapping_rows(
        "product", [(product, 10010000 + product) for product in products]
    )
    return staged(csv_sales=sales_rows, **LOOKUPS | {"product_map": product_map}), len(
        sales_rows
    )


@pytest.fixture
def large_lookups(spark, monkeypatch):
    """Lower the thresholds so that no lookup is auto-broadcast and product lookups exceed the broadcast limit."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_TO_LANES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.fixture
def chain(staged, large_lookups):
    """Like ``history``, but for one product across many stores."""
    days = [date(2024, 11, 1) + timedelta(offset) for offset in range(90)]
    stores = range(1, 21)
    sales_rows = [
        make_sale_row(day.isoformat(), 1, 7, store) for day in days for store in stores
    ]
    mappings = LOOKUPS | {
        "store_map": make_mapping_rows(
            "store", [(store, 100190000 + store) for store in stores]
        )
    }
    products = [{"source_file": "1001/products/a.csv", "artnr": "7", "preis": "2"}]
    return staged(
        csv_sales=sales_rows,
        csv_products=products,
        pack_rules=[make_pack_rule(29, 7, 6)],
        **mappings,
    ), len(sales_rows)


def measure_shuffled_rows_per_line(spark, dataset, job):
    raw_dir, line_count = dataset
    return round(count_shuffled_rows(spark, lambda: job(raw_dir)) / line_count)


def create_tenant_days_df(spark, tenant_count, *days):
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    tenants_df = spark.range(1001, 1001 + tenant_count, numPartitions=1)
    return tenants_df.selectExpr(
        "string(id) AS _customer_id", f"explode(array({date_literals})) AS target_date"
    )


def test_overwrite_does_not_run_one_job_per_tenant(spark, warehouse):
    df = create_tenant_days_df(spark, 21, "2025-01-01")
    warehouse.overwrite(tables.SALES_DAILY, df)
    with counted(spark) as metrics:
        warehouse.only_tenants(map(str, range(1001, 1021))).overwrite(
            tables.SALES_DAILY, df
        )
    assert metrics.jobs <= 3
    assert warehouse.read(tables.SALES_DAILY).count() == 21


def test_tenant_overwrite_clears_stale_month_partitions(spark, warehouse):
    warehouse.overwrite(
        tables.SALES_DAILY, create_tenant_days_df(spark, 2, "2025-01-01", "2025-02-01")
    )
    warehouse.only_tenants(["1001"]).overwrite(
        tables.SALES_DAILY, create_tenant_days_df(spark, 2, "2025-02-02")
    )
    stored_df = warehouse.read(tables.SALES_DAILY).selectExpr(
        "_customer_id", "string(target_date) AS day"
    )
    expected = [("1001", "2025-02-02"), ("1002", "2025-01-01"), ("1002", "2025-02-01")]
    assert values(stored_df, "_customer_id", "day") == expected


def test_write_cleans_up_shuffle_files_and_restores_settings(spark, warehouse):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            name
            for local_dir in local_dirs
            for _, _, names in os.walk(local_dir)
            for name in names
            if name.endswith(".data")
        }

    files_before = list_shuffle_files()
    settings_before = spark.conf.getAll
    deadline = time.monotonic() + 30
    warehouse.overwrite(
        tables.SALES_DAILY, create_tenant_days_df(spark, 2, "2025-01-01")
    )
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before and spark.conf.getAll == settings_before


def test_tenant_read_prunes_other_tenant_partitions(spark, warehouse):
    warehouse.overwrite(
        tables.SALES_DAILY, create_tenant_days_df(spark, 3, "2025-01-01")
    )
    (file,) = (
        warehouse.only_tenants(["1002", "absent"]).read(tables.SALES_DAILY).inputFiles()
    )
    assert "/tenant=1002/" in file


def test_large_write_uses_more_tasks_than_session_shuffle_partitions(spark):
    df = spark.range(1_000_000).selectExpr("xxhash64(id) AS key").repartition("key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}), ScratchSpace(
        spark
    ) as scratch:
        assert len(scratch.store(df).inputFiles()) > 2


def test_stockout_stream_shuffles_once_to_write_and_once_by_series(spark, history):
    assert (
        measure_shuffled_rows_per_line(
            spark, history, lambda raw_dir: streams.stream_stockouts(spark, raw_dir)
        )
        == 2
    )


def test_sales_stream_shuffles_once_to_write_and_once_to_aggregate(spark, history):
    assert (
        measure_shuffled_rows_per_line(
            spark, history, lambda raw_dir: streams.stream_daily_sales(spark, raw_dir)
        )
        == 2
    )


def test_stockout_features_are_materialized_as_compressed_files(spark, history):
    assert reads_only_files(models.predict_stockout(spark, history[0]))


def test_forecast_history_is_materialized_as_compressed_files(spark, history):
    assert reads_only_files(models.forecast_daily_sales(spark, history[0]))


def test_rows_are_aggregated_by_day_before_next_shuffle(spark, staged):
    raw_dir = staged(
        csv_sales=[
            make_sale_row(day, quantity)
            for day in range(1, 21)
            for quantity in range(1, 11)
        ]
    )
    daily_df = open_mart(spark, raw_dir, DEFAULT_CONFIG).days
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert count_shuffled_rows(spark, daily_df.collect) <= 200 + 20


def test_fill_prices_shuffles_each_row_once(spark, history):
    assert (
        measure_shuffled_rows_per_line(
            spark,
            history,
            lambda raw_dir: analytics.fill_prices(spark, raw_dir).collect(),
        )
        == 1
    )


def test_duplicate_key_report_shuffles_each_row_once(spark, history):
    assert (
        measure_shuffled_rows_per_line(
            spark, history, lambda raw_dir: quality.duplicate_key_report(spark, raw_dir)
        )
        == 1
    )


def test_demand_histories_are_materialized_as_compressed_files(spark, history):
    assert reads_only_files(models.estimate_unmet_demand(spark, history[0]))


def test_lookup_above_row_limit_is_not_broadcast(spark, large_lookups):
    def is_broadcast(row_count):
        joined_df = spark.range(5).join(
            lookups.broadcast_if_small(spark.range(row_count)), "id", "left"
        )
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert is_broadcast(lookups.MAX_BROADCAST_ROWS) and not is_broadcast(
        lookups.MAX_BROADCAST_ROWS + 1
    )


def test_write_to_few_partitions_avoids_sort(spark, warehouse):
    df = create_tenant_days_df(spark, 3, "2025-01-01", "2025-02-01", "2025-01-02")
    assert (
        measure_execution_memory(
            spark, lambda: warehouse.overwrite(tables.SALES_DAILY.as_read(), df)
        )
        == 0
    )
    assert (
        len(list_data_files(warehouse.root)) == 6
        and warehouse.read(tables.SALES_DAILY).count() == 9
    )


def measure_query_shuffle(spark, dataset, query_name):
    return measure_shuffled_rows_per_line(
        spark, dataset, lambda raw_dir: all_queries()[query_name](spark, raw_dir)
    )


def test_writing_fact_table_directly_from_feeds_takes_three_shuffles(
    spark, chain, out_dir
):
    run, mart = start_run(spark, chain[0], DEFAULT_CONFIG, out_dir)
    assert (
        measure_shuffled_rows_per_line(
            spark, chain, lambda _: run.warehouse.overwrite(tables.FACT, mart.fact)
        )
        == 3
    )
    assert (
        values(run.warehouse.read(tables.FACT), "sales_qty", "price")
        == [(1, 2)] * chain[1]
    )


def test_training_view_lookup_joins_add_no_shuffle(spark, chain, odd_dir):
    assert measure_query_shuffle(spark, chain, "features_ml_daily") == 3
    assert_matches_reference(
        all_queries()["features_ml_daily"](spark, odd_dir), "features_ml_daily", odd_dir
    )


def find_buffering_operators(df):
    """Return the physical plan's sorts and aggregates that buffer a task's line-level or daily rows in memory."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"(Sort|\w+Aggregate)(?: |\(keys?=)\[[^]]*target_date", plan)


def test_training_view_buffers_rows_once_per_shuffle(spark, chain, out_dir):
    _, mart = start_run(spark, chain[0], DEFAULT_CONFIG, out_dir)
    assert find_buffering_operators(mart.ml_view) == ["Sort", "Sort"]
    assert find_buffering_operators(mart.fact) == ["Sort", "Sort"]


def test_training_view_deduplicates_and_flags_stockouts_before_merging_series(
    spark, staged
):
    sales = [
        make_sale_row(2, 3),
        make_sale_row(2, 3),
        make_sale_row(2, 3, file="b"),
        make_sale_row(2, 1),
        make_sale_row(2, 5, 8),
        make_sale_row(4, 2),
        make_sale_row(4, -1, 8),
    ]
    # The pack's own delivery precedes its first sale, but does not count as an earlier day in its stock history.
    raw_dir = staged(
        csv_sales=[*sales, make_sale_row(3, 1, 29)],
        csv_deliveries=[make_delivery_row(1, 1, 29, file=file) for file in "ab"],
        pack_rules=[make_pack_rule(29, 7, 6)],
        **LOOKUPS
        | {
            "product_map": make_mapping_rows(
                "product", [(7, 10010007), (8, 10010007), (29, 10010029)]
            )
        },
    )
    features_df = all_queries()["features_ml_daily"](spark, raw_dir).selectExpr(
        "*", "day(target_date) AS day"
    )
    assert values(features_df, "id_product", "day", "sales_qty", "stockout") == [
        (10010007, 1, 0, False),
        (10010007, 2, 12, False),
        (10010007, 3, 0, False),
        (10010007, 4, 1, True),
        (10010029, 1, 0, False),
        (10010029, 2, 0, False),
        (10010029, 3, 1, False),
    ]
