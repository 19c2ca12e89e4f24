"""Operational reports: file arrivals, data coverage and quantity reconciliation across pipeline stages."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    endswith,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    map_from_arrays,
    trunc,
    weekday,
)

from dayshelf.columns import STORE_KEY, TENANT_COL, TOTAL_TYPE
from dayshelf.functions.quantities import total
from dayshelf.functions.sql_text import aliased_columns
from dayshelf.functions.text import extract_tenant_id
from dayshelf.operators.calendar import fill_calendar
from dayshelf.operators.frames import union_all
from dayshelf.operators.movements import HAS_BOTH_IDS

# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_BITS = 14


class SalesStages(NamedTuple):
    """The sales tables at each pipeline stage, from the feeds to the fact table, including rejected rows."""

    feed: DataFrame
    bronze: DataFrame
    rejected: DataFrame
    silver: DataFrame
    gold: DataFrame


def summarize_arrivals(
    listing: DataFrame,
    typed_feeds: Mapping[str, DataFrame],
    suffixes: Mapping[str, str],
) -> DataFrame:
    """Count files (total and empty) and rows (valid, quarantined and late) per tenant, feed and arrival date.

    ``typed_feeds`` holds each feed's rows, including quarantined ones, and ``suffixes`` holds its file suffix.
    A row is late if it is dated more than one day before its file arrived.
    """
    suffix = map_from_arrays(lit(list(suffixes)), lit(list(suffixes.values())))[
        col("feed")
    ]
    export_files = listing.filter(endswith("source_file", suffix)).selectExpr(
        f"tenant AS {TENANT_COL}",
        "feed",
        "date(arrived_at) AS run_date",
        "source_file AS _source_file",
    )
    all_rows = union_all(
        feed_df.selectExpr(
            f"'{feed}' AS feed", "_source_file", "target_date", "quarantined"
        )
        for feed, feed_df in typed_feeds.items()
    )
    row_counts = all_rows.groupBy("feed", "_source_file", "target_date").agg(
        F.expr("count_if(NOT quarantined) AS good"),
        F.expr("count_if(quarantined) AS bad"),
    )
    return (
        export_files.join(row_counts, ["feed", "_source_file"], "left")
        .groupBy(TENANT_COL, "feed", "run_date")
        .agg(
            F.expr("count(DISTINCT _source_file) AS file_count"),
            F.expr("count_if(good IS NULL) AS empty_files"),
            F.expr("ifnull(sum(good), 0) AS good_rows"),
            F.expr("ifnull(sum(bad), 0) AS bad_rows"),
            F.expr(
                "sum(IF(datediff(run_date, target_date) > 1, good, 0)) AS late_rows"
            ),
            F.expr(
                "max(IF(good > 0 AND target_date <= run_date, target_date, NULL)) AS newest_date"
            ),
        )
    )


def find_missing_sales_days(sales: DataFrame, min_selling_share: float) -> DataFrame:
    """Find days without sales where the store sells on at least ``min_selling_share`` of the same weekdays.

    Gold fills these days with zeros, although a missing export is more likely than a day without
    customers. Only days between a store's first and last sale are considered.
    """
    total_sold = F.expr(total("sales_qty")).alias("sold")
    selling_days = (
        sales.filter("sales_qty > 0").groupBy(*STORE_KEY, "target_date").agg(total_sold)
    )
    weekday_window = Window.partitionBy(*STORE_KEY, weekday("target_date"))
    calendar_days = fill_calendar(
        selling_days, STORE_KEY, {"sold": "NULL"}
    ).withColumns(
        {
            "selling_share": count("sold").over(weekday_window)
            / count("*").over(weekday_window),
            "usual_qty": avg(col("sold").cast("double")).over(weekday_window),
        }
    )
    return calendar_days.filter(
        isnull("sold") & (col("selling_share") >= min_selling_share)
    ).drop("sold")


def estimate_active_series(sales: DataFrame) -> DataFrame:
    """Estimate the distinct stores, products and store-product pairs with sales per tenant, weekly and overall.

    The overall row has a null week and merges the weekly HyperLogLog sketches to avoid rescanning the input.
    """
    distinct_exprs = {
        "stores": "number_store",
        "products": "number_product",
        "pairs": "xxhash64(number_store, number_product)",
    }
    weekly_sketches = (
        sales.filter("sales_qty > 0")
        .dropna(subset=["target_date", "number_store", "number_product"])
        .groupBy(TENANT_COL, trunc("target_date", "week").alias("week_start"))
        .agg(
            count("*").alias("line_count"),
            *(
                hll_sketch_agg(F.expr(expr), SKETCH_BITS).alias(name)
                for name, expr in distinct_exprs.items()
            ),
        )
    )
    return weekly_sketches.groupingSets(
        [[TENANT_COL, "week_start"], [TENANT_COL]], TENANT_COL, "week_start"
    ).agg(
        F.sum("line_count").alias("line_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_exprs
        ),
    )


def sales_by_stage(stages: SalesStages) -> DataFrame:
    """Sum the sales quantity at each stage (0 if none) per tenant with sales lines. Silver counts only mapped rows."""
    prepared_stages = stages._replace(
        silver=stages.silver.filter(HAS_BOTH_IDS),
        gold=stages.gold.withColumn(TENANT_COL, extract_tenant_id("id_store")),
    )
    stage_sales = union_all(
        df.selectExpr(
            TENANT_COL, f"'{name}' AS stage", f"CAST(sales_qty AS {TOTAL_TYPE}) AS sold"
        )
        for name, df in prepared_stages._asdict().items()
    )
    totals = stage_sales.groupBy(TENANT_COL, "stage").agg(
        F.sum("sold").cast(TOTAL_TYPE).alias("sold")
    )
    pivot_exprs = {
        f"{name}_qty": f"ifnull(max(IF(stage = '{name}', sold, NULL)), 0)"
        for name in stages._fields
    }
    per_tenant = totals.groupBy(TENANT_COL).agg(
        *aliased_columns(**pivot_exprs, has_feed="bool_or(stage = 'feed')")
    )
    return per_tenant.filter("has_feed").drop("has_feed")
