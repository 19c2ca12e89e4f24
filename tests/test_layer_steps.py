"""Tests for the bronze, silver and gold steps, using inputs small enough to verify by hand."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from dayshelf import schemas
from dayshelf.config import configure
from dayshelf.operators import merge, normalize
from dayshelf.operators.quality import QualityError
from dayshelf.plans.run import utc_now
from dayshelf.queries import bronze, gold, quality, silver
from dayshelf.storage import tables
from dayshelf.storage.warehouse import Warehouse
from tests.support import (
    LOOKUPS,
    STRICT_SETTINGS,
    list_data_files,
    day,
    make_delivery_row,
    make_master_document,
    make_movement_document,
    make_pack_rule,
    make_product_row,
    make_sale_row,
    values,
)

CONFLICTING_PRICES = [
    make_master_document(
        "prices",
        {"Verkaufspreise": [{"ArtikelNummer": "7", "ArtikelPreis": price}]},
        file=file,
    )
    for file, price in (("b", "2"), ("a", "1"))
]
STORES_WITHOUT_NAME = [
    make_master_document(
        "stores", {"Filialliste": [{"FilialNummer": "2", "FilialAnschrift": None}]}
    )
]
CONFLICTING_PACK_RULES = [make_pack_rule(29, 7, 10), make_pack_rule(" 029", 7, 12)]


@pytest.mark.parametrize(
    ("query", "raw", "output"),
    [
        (
            bronze.normalize_csv_sales,
            {"csv_sales": [make_sale_row("31.02.2025", 1)]},
            "bronze",
        ),
        (
            bronze.normalize_csv_deliveries,
            {"csv_deliveries": [make_delivery_row(1, "viel")]},
            "bronze",
        ),
        (
            bronze.normalize_csv_products,
            {"csv_products": [make_product_row(7, moq="1,5")]},
            "bronze",
        ),
        (
            bronze.flatten_json_movements,
            {"json_movements": [make_movement_document(1, (7, "x", 1))]},
            "bronze",
        ),
        (
            bronze.normalize_json_prices,
            {"json_masters": [make_master_document("prices", None)]},
            "bronze",
        ),
        (bronze.normalize_json_stores, {"json_masters": STORES_WITHOUT_NAME}, "bronze"),
        (bronze.enrich_product_prices, {"json_masters": CONFLICTING_PRICES}, "bronze"),
    ],
)
def test_strict_step_fails_before_writing(spark, staged, out_dir, query, raw, output):
    with pytest.raises(QualityError):
        query(spark, staged(**raw), STRICT_SETTINGS, out_dir)
    assert not list_data_files(f"{out_dir}/{output}")


@pytest.mark.parametrize(
    ("query", "documents"),
    [
        (quality.check_many_to_one, CONFLICTING_PRICES),
        (quality.check_required_fields, STORES_WITHOUT_NAME),
    ],
)
def test_strict_check_fails_only_on_violations(spark, staged, query, documents):
    assert query(spark, staged(), STRICT_SETTINGS).isEmpty()
    with pytest.raises(QualityError):
        query(spark, staged(json_masters=documents), STRICT_SETTINGS)


def test_malformed_rows_are_quarantined(spark, staged, out_dir):
    sales_rows = [
        make_sale_row(1, 173),
        make_sale_row("2025-01-02", 47, amount="x"),
        make_sale_row("gestern", " viel"),
    ]
    assert values(
        bronze.normalize_csv_sales(
            spark, staged(csv_sales=sales_rows), out_dir=out_dir
        ),
        "sales_qty",
    ) == [47, 173]
    (bad_cells,) = values(
        Warehouse(spark, out_dir).read(tables.FEEDS["sales"]).filter("quarantined"),
        "bad_cells",
    )
    assert bad_cells == [
        ("datum", "gestern", "bad_date"),
        ("vk_menge", " viel", "bad_number"),
    ]


def test_source_column_names_are_configurable(spark):
    dialect = configure(
        csv={"sales": {"date": "Day", "store": "Shop No.", "quantity": "Qty"}}
    ).csv
    raw_df = spark.sql("VALUES ('f', 1L, '1001', '3.1.2025', '02', '7', '2,5')")
    sales_df = raw_df.toDF(
        "source_file", "line_no", "tenant", "day", "shop_no.", "artikel", "qty"
    )
    normalized_df = normalize.csv_sales(sales_df, dialect)
    assert values(normalized_df, "target_date", "number_store", "sales_qty") == [
        (day(3), "2", 2.5)
    ]


def test_merge_matches_columns_by_name_and_casts_before_deduplicating(spark):
    common_columns = (
        "'72' AS number_product, '1001' AS _customer_id, 'f' AS _source_file"
    )
    feed_dfs = [
        spark.sql(
            f"SELECT '2025-08-10' AS target_date, 2 AS number_store, 5.0D AS sales_qty, {common_columns}"
        ),
        spark.sql(
            f"SELECT {common_columns}, 5 AS sales_qty, '2' AS number_store, DATE '2025-08-10' AS target_date"
        ),
        spark.range(0),
    ]
    merged_df = merge.merge_sales(*feed_dfs, run_time=utc_now())
    assert dict(merged_df.dtypes) == schemas.SALES_ALL
    assert values(merged_df, "number_store", "sales_qty", "delivery_qty") == [
        ("2", 5, None)
    ]


def test_sales_are_deduplicated_within_each_file(spark, staged):
    sales_rows = [
        make_sale_row(1, 5),
        make_sale_row(1, "5,0", product=" 007"),
        make_sale_row(1, 5, file="b"),
        make_sale_row(1, 1, tenant="1002"),
    ]
    totals_df = silver.daily_sales(spark, staged(csv_sales=sales_rows))
    assert values(totals_df, "_customer_id", "sales_qty", "line_count") == [
        ("1001", 10, 2),
        ("1002", 1, 1),
    ]


def test_reverted_price_becomes_current_price(spark, staged):
    product_rows = [
        make_product_row(7, price=price, file=file)
        for file, price in (("c", "1,005"), ("a", "1,005"), ("b", "1,2"))
    ]
    assert values(
        gold.dim_product(spark, staged(csv_products=product_rows, **LOOKUPS)),
        "price_current",
    ) == [Decimal("1.01")]


def test_quantity_is_null_on_decimal_overflow(spark, staged):
    raw_dir = staged(
        csv_sales=[make_sale_row(1, "99999999,995"), make_sale_row(3, "99999999,994")],
        **LOOKUPS,
    )
    expected = [(day(1), None), (day(2), 0), (day(3), Decimal("99999999.99"))]
    assert (
        values(gold.features_ml_daily(spark, raw_dir), "target_date", "sales_qty")
        == expected
    )
