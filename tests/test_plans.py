"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from dayshelf.config import DEFAULT_CONFIG
from dayshelf.operators import availability, movements, packs
from dayshelf.operators.merge import union_movement_feeds
from dayshelf.queries import analytics, inventory, open_mart, quality
from dayshelf.sources.staged import StagedTables
from tests.support import make_pack_rule, session_settings, values

# Simulate a cluster workload with lookup tables too large to broadcast, scaled down to a few thousand rows.
LARGE_LOOKUP_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
SKEWED_PRODUCT_EXPR = "IF(id % 3 = 0, 7, id)"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_scans_and_parses_each_feed_once_and_shuffles_three_times(
    spark, sample_dir
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(open_mart(spark, sample_dir, DEFAULT_CONFIG).fact_days)
    assert plan.count("FileScan") == 6
    assert plan.count("$1$6-$2$5-$3$4") == 3
    assert (
        len(re.findall(r"Exchange hashpartitioning\([^)]*(target_date|id_store)", plan))
        == 3
    )
    assert (
        "vk_betrag" not in plan
        and "liefernummer:" in plan
        and "kundenbestellmenge" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.check_app_view,
        inventory.carried_stock_balance,
        inventory.shelf_life_waste,
        inventory.stockout_spells,
        analytics.fill_prices,
        analytics.lag_calendar_features,
        analytics.weekly_sales_rollup,
    ],
)
def test_plans_partition_windows_by_series_without_python_udfs_or_forced_broadcasts(
    spark, sample_dir, query
):
    with session_settings(spark, LARGE_LOOKUP_CONF):
        plan = get_executed_plan(query(spark, sample_dir))
    assert not re.search("Python|Arrow|Cartesian|Broadcast|SinglePartition", plan)
    window_specs = re.findall(r"windowspecdefinition\(([^)]*)", plan)
    assert window_specs and all(
        "_store" in spec and "_product" in spec for spec in window_specs
    )


@pytest.mark.parametrize("table", ["fact", "app_view"])
def test_no_shuffle_after_filling_date_gaps(spark, sample_dir, table):
    with session_settings(spark, LARGE_LOOKUP_CONF):
        plan = get_executed_plan(
            getattr(open_mart(spark, sample_dir, DEFAULT_CONFIG), table)
        )
    downstream_plan, explode_node, _ = plan.partition("Generate explode(sequence")
    assert explode_node and "Exchange" not in downstream_plan


def test_query_does_not_modify_session_config(spark, sample_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    original_conf = session.conf.getAll
    inventory.running_stock_balance(session, sample_dir)
    assert session.conf.getAll == original_conf


def test_pack_rule_join_splits_skewed_partitions(spark, staged):
    deliveries_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "'1001' AS _customer_id",
        "id AS number_store",
        f"{SKEWED_PRODUCT_EXPR} AS number_product",
        "1 AS delivery_qty",
    )
    rules_df = packs.get_active_rules(
        StagedTables(spark, staged(pack_rules=[make_pack_rule(7, 8, 2)])).table(
            "pack_rules"
        )
    )
    with session_settings(spark, LARGE_LOOKUP_CONF):
        total_df = movements.aggregate_daily_deliveries(
            union_movement_feeds(deliveries_df), rules_df
        ).selectExpr("sum(from_packs_qty)")
        assert total_df.collect() == [(20_002,)]
    assert "skew=true" in get_executed_plan(total_df)


def test_moq_join_splits_skewed_partitions_despite_grouping_by_product(spark):
    fact_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id_store",
        f"{SKEWED_PRODUCT_EXPR} AS id_product",
        "1.0 AS delivery_qty",
    )
    with session_settings(spark, LARGE_LOOKUP_CONF):
        shortfalls_df = availability.find_moq_shortfalls(
            fact_df, spark.range(7, 8).selectExpr("id AS id_product", "int(id) AS moq")
        )
        assert [row.short_stores for row in shortfalls_df.collect()] == [10_001]
    assert "skew=true" in get_executed_plan(shortfalls_df)
