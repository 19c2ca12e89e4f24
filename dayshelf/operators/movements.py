"""Aggregate movement lines to one row per series and day, and separate valid rows from rejects."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from dayshelf import schemas
from dayshelf.columns import (
    PRODUCT_KEY,
    QUANTITY_TYPE,
    SERIES_KEY,
    SERIES_DAY_KEY,
    TENANT_COL,
)
from dayshelf.config import QualityRules
from dayshelf.functions.quantities import from_fixed_point, to_fixed_point, total
from dayshelf.functions.sql_text import aliased_columns
from dayshelf.operators.calendar import fill_calendar
from dayshelf.operators.frames import (
    aggregate_sorted,
    deduplicate_and_sort,
    add_lineage_columns,
)
from dayshelf.operators.lookups import (
    keys_with_bucket,
    repartition_by_product_bucket,
    window_keys,
)
from dayshelf.operators.mappings import attach_ids
from dayshelf.operators.stock import flag_stockouts

UNMAPPED_CONDITIONS = {
    "unmapped_store": "id_store IS NULL",
    "unmapped_product": "id_product IS NULL",
}
HAS_BOTH_IDS = "id_store IS NOT NULL AND id_product IS NOT NULL"

_UNPACKED_QTY_SQL = "round(delivery_qty * factor, 4)"
_DAILY_UNIT_SUMS = {
    "sales_qty": "try_sum(ifnull(sold, 0))",
    "delivery_qty": "try_sum(coalesce(loose, unpacked, 0))",
    "from_packs_qty": "try_sum(ifnull(unpacked, 0))",
    "returned_qty": "try_sum(greatest(-sold, 0))",
    "pack_qty": "try_sum(ifnull(packs, 0))",
}
_DAILY_AGGREGATES = _DAILY_UNIT_SUMS | {
    "moved": "bool_or(coalesce(sold, loose, unpacked) IS NOT NULL)"
}


def invalid_key_conditions(rules: QualityRules) -> dict[str, str]:
    """Return SQL conditions that detect an invalid date, store or product, keyed by rejection reason."""
    return {
        "no_date": "target_date IS NULL",
        "date_out_of_range": f"target_date NOT BETWEEN DATE '{rules.first_date}' AND DATE '{rules.last_date}'",
        "no_store": "number_store IS NULL",
        "no_product": "number_product IS NULL",
    }


def filter_valid_movements(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the movements that have a store, a product and a date within the allowed range.

    The date bounds also cap the length of every series, which makes per-series windows safe.
    """
    return df.filter(f"NOT ({' OR '.join(invalid_key_conditions(rules).values())})")


def filter_invalid_movements(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the movements that :func:`filter_valid_movements` excludes."""
    return df.filter(" OR ".join(invalid_key_conditions(rules).values()))


def daily_sales(lines: DataFrame) -> DataFrame:
    """Compute net sales and the line count per series and day, including groups with null keys."""
    return lines.groupBy(*SERIES_DAY_KEY).agg(
        *aliased_columns(sales_qty=total("sales_qty"), line_count="count(*)")
    )


def convert_packs_to_units(lines: DataFrame, pack_rules: DataFrame) -> DataFrame:
    """Return the delivery lines that match a pack rule, with quantities in both packs and selling units."""
    return lines.join(pack_rules, PRODUCT_KEY).selectExpr(
        TENANT_COL,
        "number_store",
        "target_date",
        "delivery_batch",
        "number_product AS number_pack",
        "delivery_qty AS pack_qty",
        "factor",
        "content AS number_product",
        f"CAST({_UNPACKED_QTY_SQL} AS {QUANTITY_TYPE}) AS delivery_qty",
    )


def aggregate_daily_deliveries(lines: DataFrame, pack_rules: DataFrame) -> DataFrame:
    """Sum delivered selling units per series and day, along with the portion delivered in packs."""
    return aggregate_daily_movements(
        lines.withColumn("sales_qty", lit(None).cast(QUANTITY_TYPE)), pack_rules
    ).selectExpr(*SERIES_DAY_KEY, "delivery_qty", "from_packs_qty")


def build_daily_ledger(
    lines: DataFrame,
    pack_rules: DataFrame,
    sales: DataFrame | None = None,
    by_series: bool = False,
) -> DataFrame:
    """Sum sales and deliveries per series and day in a single aggregation, converting packs to selling units.

    A pack delivery is recorded twice: as selling units under the contained product, and as
    ``pack_qty`` under the pack itself. Only one rule applies to a line. ``moved`` is false for a day
    that has only ``pack_qty``; ``returned_qty`` is the amount that negative lines subtracted from
    ``sales_qty``. Lines passed as ``sales`` contribute only their sales quantity and skip the pack rule join.
    With ``by_series``, the result is partitioned by series, so per-series windows need no further shuffle.
    """
    unit_lines = _to_units(_expand_pack_lines(lines, pack_rules), sales)
    return _aggregate_daily_totals(
        unit_lines.repartition(*SERIES_KEY) if by_series else unit_lines
    )


def build_bucketed_ledger(
    lines: DataFrame, pack_rules: DataFrame, sales: DataFrame | None = None
) -> DataFrame:
    """Like :func:`build_daily_ledger`, but bucketed so stockout flags and product ids need no further shuffle."""
    return _aggregate_daily_totals(
        repartition_by_product_bucket(
            _to_units(_expand_pack_lines(lines, pack_rules), sales),
            PRODUCT_KEY,
            "number_store",
        )
    )


def build_deduplicated_ledger(lines: DataFrame, pack_rules: DataFrame) -> DataFrame:
    """Like :func:`build_bucketed_ledger`, but for lines that may still contain duplicates.

    Deduplication and daily aggregation share one shuffle and one sort, and the result is ordered for stockout flagging.
    """
    bucketed_lines = repartition_by_product_bucket(
        _expand_pack_lines(lines, pack_rules), PRODUCT_KEY, "number_store"
    )
    day_keys = [*window_keys(bucketed_lines, SERIES_KEY), "target_date"]
    return _to_quantities(
        aggregate_sorted(
            _to_units(deduplicate_and_sort(bucketed_lines, day_keys)),
            day_keys,
            _DAILY_AGGREGATES,
        )
    )


def filter_days_with_movement(ledger: DataFrame) -> DataFrame:
    """Return the ledger days on which a series sold or received selling units."""
    return ledger.filter("moved").drop("moved", "pack_qty")


def aggregate_daily_movements(
    lines: DataFrame,
    pack_rules: DataFrame,
    sales: DataFrame | None = None,
    by_series: bool = False,
) -> DataFrame:
    """Apply :func:`filter_days_with_movement` to the result of :func:`build_daily_ledger`."""
    return filter_days_with_movement(
        build_daily_ledger(lines, pack_rules, sales, by_series)
    )


def silver_daily(
    daily_df: DataFrame,
    product_ids: DataFrame,
    store_ids: DataFrame,
    run_time: datetime,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Add the stockout flag, global ids and lineage to valid daily movements, retaining any ``extra_columns``.

    No feed reports returns separately, so ``return_qty`` is 0.
    """
    flagged = attach_ids(flag_stockouts(daily_df), product_ids, store_ids).withColumn(
        "return_qty", lit(0).cast(QUANTITY_TYPE)
    )
    return add_lineage_columns(flagged, SERIES_DAY_KEY, run_time).selectExpr(
        *schemas.SALES_DAILY, *extra_columns
    )


def fill_series_gaps(daily_df: DataFrame) -> DataFrame:
    """Flag stockouts in valid daily movements and fill date gaps with zero-quantity rows marked as ``added``."""
    observed = flag_stockouts(daily_df).selectExpr(
        *SERIES_DAY_KEY, "sales_qty", "delivery_qty", "stockout", "false AS added"
    )
    fill_values = {
        "sales_qty": "0",
        "delivery_qty": "0",
        "stockout": "false",
        "added": "true",
    }
    return fill_calendar(observed, SERIES_KEY, fill_values)


def find_rejected_days(daily_df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Return the days that match any of the named SQL conditions, with the first match's name as ``reason``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    rejected = daily_df.filter(" OR ".join(conditions.values())).withColumn(
        "reason", expr(f"CASE {when_clauses} END")
    )
    return rejected.selectExpr(*schemas.REJECTS)


def _expand_pack_lines(lines: DataFrame, pack_rules: DataFrame) -> DataFrame:
    """Add each line's ``factor`` and duplicate pack deliveries under the contained product, with ``pack`` set."""
    exploded = lines.join(pack_rules, PRODUCT_KEY, "left").selectExpr(
        "*",
        "explode(IF(factor IS NULL OR delivery_qty IS NULL, array(false), array(false, true))) AS unpacking",
    )
    return exploded.selectExpr(
        *(name for name in lines.columns if name != "number_product"),
        "IF(unpacking, content, number_product) AS number_product",
        "IF(unpacking, number_product, NULL) AS pack",
        "factor",
    )


def _to_units(expanded_lines: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    unit_lines = expanded_lines.selectExpr(
        *keys_with_bucket(expanded_lines, SERIES_DAY_KEY),
        f"IF(pack IS NULL, {to_fixed_point('sales_qty')}, NULL) AS sold",
        f"IF(factor IS NULL, {to_fixed_point('delivery_qty')}, NULL) AS loose",
        f"IF(pack IS NULL, NULL, {to_fixed_point(_UNPACKED_QTY_SQL)}) AS unpacked",
        f"IF(pack IS NULL AND factor IS NOT NULL, {to_fixed_point('delivery_qty')}, NULL) AS packs",
    )
    if sales is None:
        return unit_lines
    sales_lines = sales.selectExpr(
        *SERIES_DAY_KEY, f"{to_fixed_point('sales_qty')} AS sold"
    )
    return unit_lines.unionByName(sales_lines, allowMissingColumns=True)


def _aggregate_daily_totals(unit_lines: DataFrame) -> DataFrame:
    return _to_quantities(
        unit_lines.groupBy(*keys_with_bucket(unit_lines, SERIES_DAY_KEY)).agg(
            *aliased_columns(**_DAILY_AGGREGATES)
        )
    )


def _to_quantities(daily_df: DataFrame) -> DataFrame:
    quantity_exprs = (
        f"{from_fixed_point(name)} AS {name}" for name in _DAILY_UNIT_SUMS
    )
    return daily_df.selectExpr(
        *keys_with_bucket(daily_df, SERIES_DAY_KEY), *quantity_exprs, "moved"
    )
