"""Stock levels inferred from deliveries and sales, since no feed reports them directly.

All functions take one row per series and day. Window partitions are therefore bounded by the valid
date range, regardless of how many source lines a series has.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    ifnull,
    lag,
    lead,
    lit,
    max_by,
)

from dayshelf import schemas
from dayshelf.columns import SERIES_KEY, SERIES_DAY_KEY, TOTAL_TYPE
from dayshelf.config import StockoutRule
from dayshelf.operators.calendar import month_bucket
from dayshelf.operators.frames import conform_to_schema
from dayshelf.operators.lookups import window_keys

# Quantities have four decimal places, so any positive sale meets this threshold.
ANY_SALE_RULE = StockoutRule(min_sales=Decimal("0.0001"))

# Sentinel ``next_month`` for a series' current snapshot, later than any real month.
OPEN_END_MONTH = "DATE '9999-12-01'"

_NET_QTY_SQL = "delivery_qty - sales_qty"


def flag_stockouts(
    daily: DataFrame,
    series_keys: Sequence[str] = SERIES_KEY,
    rule: StockoutRule = ANY_SALE_RULE,
) -> DataFrame:
    """Add ``stockout``, which is true when a product has sales on a day with no opening stock.

    A same-day delivery doesn't clear the flag. Rows from :func:`with_opening_balances` start from their opening balance.
    For ledger input, rows where ``moved`` is false don't count as prior days.
    """
    prior_days = _date_ordered_window(window_keys(daily, series_keys)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    opening_net = F.sum(
        expr(
            f"IF(moved, {_NET_QTY_SQL}, NULL)"
            if "moved" in daily.columns
            else _NET_QTY_SQL
        )
    ).over(prior_days)
    if "carried_net" in daily.columns:
        opening_net = coalesce(
            opening_net + col("carried_net"), opening_net, "carried_net"
        )
    return daily.withColumn("stockout", _is_stockout(opening_net, rule))


def with_opening_balances(daily: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Add each series' opening balance as ``carried_net``, from its :func:`build_monthly_snapshots` row if it has one."""
    return daily.join(
        opening_balances.selectExpr(*SERIES_KEY, "net_total AS carried_net"),
        SERIES_KEY,
        "left",
    )


def with_balance(daily: DataFrame) -> DataFrame:
    """Add the running ``net_total`` of deliveries minus sales, and the non-negative ``stock_balance``.

    Only ``stock_balance`` is clamped at zero, so overselling leaves a deficit that later deliveries must offset.
    """
    net_total = F.sum(expr(_NET_QTY_SQL)).over(_cumulative_window()).cast(TOTAL_TYPE)
    return daily.withColumn("net_total", net_total).withColumn(
        "stock_balance", expr("greatest(net_total, 0)")
    )


def running_balance(daily: DataFrame) -> DataFrame:
    """Return daily sales and deliveries with the theoretical closing stock."""
    return with_balance(daily).selectExpr(
        *SERIES_DAY_KEY, "sales_qty", "delivery_qty", "net_total", "stock_balance"
    )


def clamped_running_balance(daily: DataFrame) -> DataFrame:
    """Compute a running balance clamped at zero each day, and mark where its stockout flag differs from the default.

    The recurrence ``max(previous + net, 0)`` needs no loop: the cumulative write-off equals the
    largest deficit in the running total so far.
    """
    written_off = with_balance(daily).withColumn(
        "written_off", F.max(expr("greatest(-net_total, 0)")).over(_cumulative_window())
    )
    clamped = written_off.withColumn(
        "carried_stock", expr("net_total + written_off").cast(TOTAL_TYPE)
    )
    previous = {
        name: lag(name).over(_date_ordered_window())
        for name in ("written_off", "carried_stock", "stock_balance")
    }
    return clamped.withColumns(
        {
            "uncovered_qty": (
                col("written_off") - ifnull(previous["written_off"], lit(0))
            ).cast(TOTAL_TYPE),
            "stockout": _is_stockout(previous["carried_stock"], ANY_SALE_RULE),
            "usual_flag": _is_stockout(previous["stock_balance"], ANY_SALE_RULE),
        }
    ).selectExpr(
        *SERIES_DAY_KEY,
        "carried_stock",
        "uncovered_qty",
        "stockout",
        "stockout != usual_flag AS flag_differs",
    )


def balance_with_returns(daily: DataFrame, rule: StockoutRule) -> DataFrame:
    """Report negative sales lines as returns, and flag stockouts by applying ``rule`` to gross sales."""
    sales_type = daily.schema["sales_qty"].dataType
    gross = with_balance(daily).withColumn(
        "sales_qty", expr("sales_qty + returned_qty").cast(sales_type)
    )
    return gross.withColumn(
        "stockout",
        _is_stockout(lag("stock_balance").over(_date_ordered_window()), rule),
    ).selectExpr(
        *SERIES_DAY_KEY,
        "sales_qty",
        "returned_qty AS return_qty",
        "delivery_qty",
        "stock_balance",
        "stockout",
    )


def build_monthly_snapshots(
    flagged: DataFrame, opening_balances: DataFrame | None = None
) -> DataFrame:
    """Compute each series' closing balance and stockout history per active month, starting from ``opening_balances``.

    A snapshot is valid until ``next_month``, the series' next month with movements. Partitioning by that column puts all
    snapshots valid at the start of a month in that month's partition or a later one, however long a series was inactive.
    """
    monthly = flagged.groupBy(
        *SERIES_KEY, expr(month_bucket("target_date")).alias("own_month")
    ).agg(
        F.max("target_date").alias("last_date"),
        F.sum(expr(_NET_QTY_SQL)).alias("net_total"),
        max_by("stockout", "target_date").alias("stockout"),
        count_if("stockout").alias("stockout_days"),
        expr("max(IF(stockout, target_date, NULL))").alias("last_stockout_date"),
    )
    if opening_balances is not None:
        monthly = monthly.unionByName(
            opening_balances.drop("next_month"), allowMissingColumns=True
        )
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("last_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = {
        "net_total": F.sum("net_total").over(running_window),
        "stockout_days": F.sum("stockout_days").over(running_window),
        "last_stockout_date": F.max("last_stockout_date").over(running_window),
        "next_month": ifnull(lead("own_month").over(date_window), expr(OPEN_END_MONTH)),
    }
    return conform_to_schema(monthly.withColumns(window_cols), schemas.STANDINGS)


def current_status(latest_snapshots: DataFrame) -> DataFrame:
    """Return one row per series with its latest stock balance, stockout flag and stockout history."""
    return conform_to_schema(
        latest_snapshots.selectExpr("*", "greatest(net_total, 0) AS stock_balance"),
        schemas.SERIES_STATUS,
    )


def _date_ordered_window(series_keys: Sequence[str] = SERIES_KEY) -> WindowSpec:
    return Window.partitionBy(*series_keys).orderBy("target_date")


def _cumulative_window() -> WindowSpec:
    return _date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _is_stockout(opening_stock: Column, rule: StockoutRule) -> Column:
    """Return the stockout condition. ``opening_stock`` is null on the first day of a series."""
    return ifnull(opening_stock <= 0, lit(rule.flag_first_day)) & (
        col("sales_qty") >= rule.min_sales
    )
