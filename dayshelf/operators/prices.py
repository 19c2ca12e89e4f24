"""Price history: point-in-time list prices, prices actually paid, and product versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    first,
    lag,
    last,
    lead,
    max_by,
    row_number,
    when,
)

from dayshelf import schemas
from dayshelf.columns import PRODUCT_KEY, SERIES_KEY, SERIES_DAY_KEY
from dayshelf.functions.quantities import total
from dayshelf.functions.sql_text import aliased_columns
from dayshelf.operators.calendar import fill_calendar
from dayshelf.operators.frames import keep_last_per_key, skew_join
from dayshelf.operators.merge import union_master_feeds

_VERSIONED_COLUMNS = ("product_name", "product_group", "price", "moq")


def get_price_updates(
    listing: DataFrame, product_ids: DataFrame, *feeds: DataFrame
) -> DataFrame:
    """Return the latest non-null list price for each mapped product and file arrival date."""
    priced_products = union_master_feeds(schemas.PRODUCT_VERSION, *feeds).filter(
        "price IS NOT NULL"
    )
    arrivals = listing.selectExpr("source_file", "date(arrived_at) AS price_date")
    updates = priced_products.join(
        arrivals, expr("seen_at.last_file = source_file")
    ).join(product_ids, PRODUCT_KEY)
    return updates.groupBy("id_product", "price_date").agg(
        max_by("price", "seen_at").alias("price")
    )


def price_as_of_day(date_ranges: DataFrame, price_updates: DataFrame) -> DataFrame:
    """Return the product's price as of each fact row's date, falling back to its earliest price.

    The fact table has no gaps, so ``date_ranges`` can represent it. Ranges are intersected with each price's
    validity period before being exploded to days, so no fact row is compared with multiple price updates.
    """
    window = Window.partitionBy("id_product").orderBy("price_date")
    validity_periods = price_updates.withColumns(
        {
            "valid_from": when(row_number().over(window) > 1, col("price_date")),
            "valid_to": date_sub(lead("price_date").over(window), 1),
        }
    )
    return (
        skew_join(date_ranges, validity_periods, ["id_product"], "left")
        .selectExpr(
            "*",
            "greatest(first_day, valid_from) AS starts",
            "least(last_day, valid_to) AS ends",
        )
        .filter("starts <= ends")
        .selectExpr("*", "explode(sequence(0, datediff(ends, starts))) AS step")
        .selectExpr(
            "id_product",
            "id_store",
            "date_add(starts, step) AS target_date",
            "price",
            "price_date",
        )
    )


def aggregate_daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute quantity, revenue and paid unit price per series and day from lines with a ``sales_amount`` column.

    Lines with a null amount count towards the quantity but not towards the unit price.
    """
    # Deduplication, aggregation and any downstream window share this one shuffle by series.
    lines = (
        sales.selectExpr(*SERIES_DAY_KEY, "_source_file", "sales_qty", "sales_amount")
        .repartition(*SERIES_KEY)
        .distinct()
    )
    agg_columns = aliased_columns(
        sales_qty=total("sales_qty"),
        sales_amount=total("sales_amount"),
        paid_qty=total("IF(sales_amount IS NULL, NULL, sales_qty)"),
    )
    totals = lines.groupBy(*SERIES_DAY_KEY).agg(*agg_columns)
    unit_price = (
        "IF(paid_qty > 0, double(sales_amount) / double(paid_qty), NULL) AS unit_price"
    )
    return totals.selectExpr(*SERIES_DAY_KEY, "sales_qty", "sales_amount", unit_price)


def fill_prices(revenue: DataFrame) -> DataFrame:
    """Forward-fill the paid price over every calendar day of a series, back-filling days before the first price."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("target_date")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    observed = revenue.select(
        *SERIES_DAY_KEY,
        "unit_price",
        last("unit_price", ignorenulls=True).over(running_window).alias("latest"),
        first("unit_price", ignorenulls=True).over(full_window).alias("earliest"),
    )
    return fill_calendar(observed, SERIES_KEY, {"unit_price": "NULL"}).selectExpr(
        *SERIES_DAY_KEY,
        "ifnull(latest, earliest) AS price",
        """CASE WHEN unit_price IS NOT NULL THEN 'own'
                WHEN latest IS NOT NULL THEN 'forward'
                WHEN earliest IS NOT NULL THEN 'backward'
                ELSE 'none' END AS price_source""",
    )


def build_product_history(*feeds: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from product snapshots, with each version valid from one source file to another."""
    records = union_master_feeds(schemas.PRODUCT_VERSION, *feeds).filter(
        "number_product IS NOT NULL"
    )
    records = records.selectExpr(
        *PRODUCT_KEY, f"struct({', '.join(_VERSIONED_COLUMNS)}) AS version", "seen_at.*"
    )
    window = Window.partitionBy(*PRODUCT_KEY).orderBy("last_file")
    changes = (
        keep_last_per_key(records, [*PRODUCT_KEY, "last_file"], ["last_position"])
        .withColumn("previous", lag("version").over(window))
        .filter("version IS DISTINCT FROM previous")
    )
    return changes.withColumns(
        {
            "version_no": row_number().over(window),
            "to_file": lead("last_file").over(window),
        }
    ).selectExpr(
        *PRODUCT_KEY,
        "version_no",
        "version.*",
        "last_file AS from_file",
        "to_file",
        "to_file IS NULL AS is_current",
    )
