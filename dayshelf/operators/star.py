"""The gold star schema: two dimensions, the daily fact table and the two published views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from dayshelf import schemas
from dayshelf.columns import (
    STORE_PRODUCT_KEY,
    STORE_PRODUCT_DAY_KEY,
    PRODUCT_KEY,
    PUBLISHED_DECIMAL_TYPE,
    STORE_KEY,
    Columns,
)
from dayshelf.functions.quantities import from_fixed_point, to_fixed_point, total
from dayshelf.functions.sql_text import aliased_columns
from dayshelf.operators.calendar import fill_calendar
from dayshelf.operators.frames import (
    aggregate_sorted,
    conform_to_schema,
    keep_last_per_key,
    skew_join,
)
from dayshelf.operators.lookups import (
    BUCKET_COLUMN,
    keys_with_bucket,
    broadcast_if_small,
    repartition_by_product_bucket,
    join_by_product,
    window_keys,
)
from dayshelf.operators.movements import HAS_BOTH_IDS
from dayshelf.operators.stock import flag_stockouts


def with_current_price(products: DataFrame) -> DataFrame:
    """Add ``price_current``: the price rounded to cents, or null if it overflows the published decimal type."""
    return products.withColumn(
        "price_current", expr(f"try_cast(price AS {PUBLISHED_DECIMAL_TYPE})")
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Return the latest version of each mapped product, by input order."""
    return _latest_versions(
        with_current_price(products), "id_product", schemas.DIM_PRODUCT
    )


def dim_store(stores: DataFrame) -> DataFrame:
    """Return the latest version of each mapped store, by input order."""
    return _latest_versions(stores, "id_store", schemas.DIM_STORE)


def build_pack_delivery_rows(
    deliveries: DataFrame,
    rules: DataFrame,
    product_ids: DataFrame,
    store_ids: DataFrame,
) -> DataFrame:
    """Return the delivery lines of mapped packs as fact rows, keyed by the pack's own id and without unit conversion."""
    pack_ids = broadcast_if_small(
        skew_join(product_ids, rules, PRODUCT_KEY, "left_semi"), rules
    )
    return _to_pack_rows(
        deliveries.join(pack_ids, PRODUCT_KEY).join(store_ids, STORE_KEY)
    )


def aggregate_daily_packs(pack_lines: DataFrame) -> DataFrame:
    """Sum the output of :func:`build_pack_delivery_rows` per store, pack and day."""
    return _to_pack_rows(
        pack_lines.groupBy(*STORE_PRODUCT_DAY_KEY).agg(
            *aliased_columns(delivery_qty=total("delivery_qty"))
        )
    )


def fact_days(
    silver_daily: DataFrame, pack_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the daily fact table from the mapped silver rows and the pack deliveries.

    The price is joined before gap filling, which forward-fills it, to avoid a join on the gap-filled rows.
    """
    mapped = silver_daily.filter(HAS_BOTH_IDS).selectExpr(*schemas.PAIR_MOVEMENTS)
    return _merge_and_fill_gaps(
        with_price(_repartition_pairs(mapped.unionByName(pack_lines)), products)
    )


def build_incremental_fact(
    silver_daily: DataFrame,
    pack_lines: DataFrame,
    products: DataFrame,
    watermarks: DataFrame,
) -> DataFrame:
    """Build fact rows from the movements after ``watermarks``, the last retained ``target_date`` per store and product."""
    anchors = _to_pack_rows(watermarks.withColumn("delivery_qty", lit(0)))
    fact = fact_days(silver_daily, pack_lines.unionByName(anchors), products)
    with_watermarks = fact.join(
        watermarks.withColumnRenamed("target_date", "end"), STORE_PRODUCT_KEY, "left"
    )
    return with_watermarks.filter("target_date IS DISTINCT FROM end").selectExpr(
        *schemas.FACT
    )


def fact_days_from_ledger(
    ledger: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Build the :func:`fact_days` rows directly from the valid daily ledger with ids, when silver isn't materialised.

    Each series maps to one store-product id pair, so a single shuffle by pair covers stockout flagging,
    merging series and gap filling. A ledger that is already flagged shuffles fewer columns.
    If ``products`` is given, the shuffle is by product bucket and prices are joined in the same partitions.
    """
    mapped = ledger.filter(HAS_BOTH_IDS)
    partitioned = (
        mapped.repartition(*STORE_PRODUCT_KEY)
        if products is None
        else with_price(_repartition_pairs(mapped), products)
    )
    series_keys = [*STORE_PRODUCT_KEY, "number_store", "number_product"]
    flagged = (
        partitioned
        if "stockout" in ledger.columns
        else flag_stockouts(partitioned, series_keys)
    )
    return _merge_and_fill_gaps(
        flagged.withColumns(
            {
                "return_qty": lit(0),
                "delivery_qty": expr("delivery_qty + ifnull(pack_qty, 0)"),
            }
        )
    )


def with_price(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's current price from the dimension as ``price``, regardless of the row's date."""
    prices = products.selectExpr("id_product", "price_current AS price")
    return join_by_product(df, prices, ["id_product"]).selectExpr(*df.columns, "price")


def ml_view(fact: DataFrame) -> DataFrame:
    """Build the model training view: daily sales and the stockout flag."""
    return fact.selectExpr(*schemas.ML_VIEW)


def pair_spans(daily: DataFrame) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of each mapped store-product pair."""
    bounds = aliased_columns(first_day="min(target_date)", last_day="max(target_date)")
    return daily.filter(HAS_BOTH_IDS).groupBy(*STORE_PRODUCT_KEY).agg(*bounds)


def app_view(
    fact: DataFrame, spans: DataFrame | None, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build the app view: every fact row enriched with the current price and the product and store attributes.

    The dimensions are joined to the :func:`pair_spans` first, so the fact table needs only one join, on an unskewed key.
    If ``spans`` is None they are joined directly to the fact table, which suits broadcast dimensions.
    """
    product_attrs = products.selectExpr(
        "id_product", "price_current AS price", "product_name", "number_product", "moq"
    )
    daily = fact.drop("price")
    base = daily if spans is None else spans.select(*STORE_PRODUCT_KEY)
    enriched = base.join(product_attrs, "id_product", "left").join(
        stores, "id_store", "left"
    )
    # Use a shuffle hash join to avoid sorting the gap-filled rows again.
    view = (
        enriched
        if spans is None
        else daily.join(enriched.hint("shuffle_hash"), STORE_PRODUCT_KEY, "left")
    )
    return view.selectExpr(*schemas.APP_VIEW)


def _latest_versions(versions: DataFrame, key: str, columns: Columns) -> DataFrame:
    order_cols = ["last_file", "last_position"]
    mapped = versions.filter(f"{key} IS NOT NULL").selectExpr(*columns, *order_cols)
    return keep_last_per_key(mapped, [key], order_cols).drop(*order_cols)


def _to_pack_rows(packs: DataFrame) -> DataFrame:
    df = packs.selectExpr(
        *STORE_PRODUCT_DAY_KEY,
        "delivery_qty",
        "0 AS sales_qty",
        "0 AS return_qty",
        "false AS stockout",
    )
    return conform_to_schema(df, schemas.PAIR_MOVEMENTS)


def _repartition_pairs(df: DataFrame) -> DataFrame:
    return repartition_by_product_bucket(df, ["id_product"], "id_store")


def _merge_and_fill_gaps(df: DataFrame) -> DataFrame:
    sum_aggs = {name: f"try_sum({to_fixed_point(name)})" for name in schemas.MEASURES}
    other_aggs = {"stockout": "bool_or(stockout)"} | (
        {"price": "max(price)"} if "price" in df.columns else {}
    )
    partition_keys = window_keys(df, STORE_PRODUCT_KEY)
    merged = aggregate_sorted(
        df, [*partition_keys, "target_date"], sum_aggs | other_aggs
    ).selectExpr(
        *keys_with_bucket(df, ["id_product", "id_store", "target_date"]),
        *(
            f"{from_fixed_point(name, PUBLISHED_DECIMAL_TYPE)} AS {name}"
            for name in sum_aggs
        ),
        *other_aggs,
    )
    fill_values = dict.fromkeys(schemas.MEASURES, "0.00") | {"stockout": "false"}
    return fill_calendar(merged, partition_keys, fill_values).drop(BUCKET_COLUMN)
