"""Tests for reports on a small one-week dataset, with all expected values calculated by hand.

Store 2 receives a crate of 12 rolls on Monday the 6th and sells 12, 3, 2, 0 and 1 through Friday. Store 3 sells 4 rolls.
"""

from datetime import datetime

import pytest

from dayshelf.queries import analytics, gold, inventory, quality, silver
from tests.support import (
    LOOKUPS,
    day,
    make_delivery_row,
    make_file_listing_row,
    make_mapping_rows,
    make_master_document,
    make_movement_document,
    make_pack_rule,
    make_product_row,
    make_sale_row,
    stage_tables,
    values,
)

ROLL = 10010007
CRATE = 10010029
MARKET = 100190002
KIOSK = 100190003


def make_store_row(street, file):
    fields = {
        "nummer": "02",
        "filialname": "Markt",
        "strasse": street,
        "bundesland": "SN",
    }
    return {"source_file": f"1001/stores/{file}.csv"} | fields


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    roll_sales = [
        make_sale_row(6, 12),
        make_sale_row(7, 3),
        make_sale_row(7, 3),
        make_sale_row(8, 2),
        make_sale_row(10, 1),
        make_sale_row(6, 4, store=3),
    ]
    return stage_tables(
        tmp_path_factory.mktemp("week"),
        csv_sales=[
            *roll_sales,
            make_sale_row(6, 5, product=99),
            make_sale_row(6, "viel"),
        ],
        csv_deliveries=[
            make_delivery_row(6, 1, product=29, file=file) for file in "ab"
        ],
        csv_products=[
            *(
                make_product_row(7, price=price, file=file)
                for file, price in (("a", 2), ("b", 2), ("c", 3))
            ),
            make_product_row(29, name=None, price=20),
        ],
        csv_stores=[make_store_row("Weg 2", "b"), make_store_row("Weg 1", "a")],
        product_map=make_mapping_rows(
            "product", [(7, ROLL), (29, CRATE), (8, 10020008)]
        ),
        store_map=make_mapping_rows("store", [(2, MARKET), (3, KIOSK), (4, None)]),
        pack_rules=[make_pack_rule(29, 7, 12)],
        feed_files=[
            make_file_listing_row(
                "1001/products/a.csv", arrived_at=datetime(2025, 1, 7, 3)
            ),
            make_file_listing_row(
                "1001/products/c.csv", arrived_at=datetime(2025, 1, 9, 3)
            ),
            make_file_listing_row(
                "1001/sales/a.csv", arrived_at=datetime(2025, 1, 9, 3)
            ),
            make_file_listing_row(
                "1001/sales/empty.csv", arrived_at=datetime(2025, 1, 9, 4)
            ),
        ],
    )


@pytest.fixture
def timed_items(staged):
    field_names = "artikelnummer verkaufsmenge liefermenge kundenbestellmenge uhrzeiterstervk uhrzeitletztervk".split()
    items = [
        ("7", "5", "5", "8", "06:00", "11:30"),
        ("8", "1", "9", "2", "07:00", "18:00"),
        ("9", "0", "1", "0", None, "20:00"),
    ]
    entry = {
        "datum": "6.1.2025",
        "filialnummer": "2",
        "artikelhistory": [dict(zip(field_names, item)) for item in items],
    }
    return staged(
        json_movements=[{"source_file": "1003/movements/a.json", "filiale": [entry]}]
    )


def test_price_as_of_day(spark, week):
    prices_df = analytics.price_as_of_day(spark, week).filter(
        f"id_product = {ROLL} AND id_store = {MARKET}"
    )
    expected = [(day(day_num), 2, day(7)) for day_num in (6, 7, 8)] + [
        (day(day_num), 3, day(9)) for day_num in (9, 10)
    ]
    assert values(prices_df, "target_date", "price", "price_date") == expected


def test_product_version_history(spark, week):
    history_df = analytics.product_version_history(spark, week).filter(
        "number_product = '7'"
    )
    assert values(
        history_df, "version_no", "price", "from_file", "to_file", "is_current"
    ) == [
        (1, 2, "1001/products/a.csv", "1001/products/c.csv", False),
        (2, 3, "1001/products/c.csv", None, True),
    ]


def test_weekly_sales_rollup(spark, week):
    totals_df = analytics.weekly_sales_rollup(spark, week).filter("detail != 'group'")
    assert values(
        totals_df,
        "detail",
        "state",
        "week_start",
        "sales_qty",
        "sales_value",
        "stores",
        "stockout_share",
    ) == [
        ("state", None, day(6), 4, 12, 1, 0),
        ("state", "SN", day(6), 18, 54, 1, 3 / 4),
        ("tenant", None, day(6), 22, 66, 2, 3 / 5),
    ]


def test_top_products_per_store(spark, week):
    top_products_df = analytics.top_products_per_store(spark, week)
    assert values(top_products_df, *top_products_df.columns) == [
        (MARKET, 1, ROLL, "Semmel", 54, 1, 3),
        (KIOSK, 1, ROLL, "Semmel", 12, 1, 0),
    ]


def test_lag_calendar_features(spark, week):
    features_df = analytics.lag_calendar_features(spark, week).filter(
        f"id_product = {ROLL} AND id_store = {MARKET}"
    )
    assert values(
        features_df,
        "day_of_week",
        "iso_week",
        "sales_lag_1",
        "sales_mean_7",
        "stockout_days_7",
    ) == [
        (1, 2, None, None, 0),
        (2, 2, 12, 12, 0),
        (3, 2, 3, 15 / 2, 1),
        (4, 2, 2, pytest.approx(17 / 3), 2),
        (5, 2, 0, 17 / 4, 2),
    ]


def test_stockout_spells(spark, week):
    periods_df = inventory.stockout_spells(spark, week)
    assert values(
        periods_df, "start_date", "end_date", "spell_days", "sales_qty", "ongoing"
    ) == [
        (day(7), day(8), 2, 5, False),
        (day(10), day(10), 1, 1, True),
    ]


def test_early_sellout_times(spark, timed_items):
    sellouts_df = inventory.early_sellout_times(spark, timed_items)
    sellout_times = values(
        sellouts_df, "number_product", "first_sale_second", "seconds_early"
    )
    assert sellout_times == [("7", 6 * 3600, 6.5 * 3600), ("8", 7 * 3600, 0)]


def test_preorder_coverage(spark, timed_items):
    coverage_df = inventory.preorder_coverage(spark, timed_items)
    assert values(coverage_df, "number_product", "preorder_qty", "shortfall_qty") == [
        ("7", 8, 3),
        ("8", 2, 0),
    ]


def test_daily_run_report(spark, week):
    assert quality.daily_run_report(spark, week).collect() == [
        ("1001", "sales", day(9), 2, 1, 7, 1, 5, day(8))
    ]


def test_duplicate_key_report(spark, week):
    duplicates_df = quality.duplicate_key_report(spark, week)
    assert values(
        duplicates_df, "table_name", "target_date", "input_rows", "kept_rows"
    ) == [
        ("deliveries_all", day(6), 2, 1),
        ("products_all", None, 3, 2),
        ("sales_all", day(7), 2, 1),
        ("stores_all", None, 2, 2),
    ]


def test_check_app_view(spark, week):
    failed_checks_df = quality.check_app_view(spark, week).filter("failed_rows > 0")
    expected = [
        (rule, 7, 1)
        for rule in ("number_store_null", "product_name_null", "store_name_null")
    ]
    assert (
        values(failed_checks_df, "rule_name", "checked_rows", "failed_rows") == expected
    )


def test_check_id_prefixes(spark, week):
    violations = values(
        quality.check_id_prefixes(spark, week),
        "kind",
        "global_id",
        "local_number",
        "id_tenant",
    )
    assert violations == [("product", 10020008, 8, "1002"), ("store", None, 4, None)]


def test_reconcile_layer_totals(spark, week):
    assert quality.reconcile_layer_totals(spark, week).collect() == [
        ("1001", 30, 27, 5, 22, 22)
    ]


def test_dim_store(spark, week):
    assert values(
        gold.dim_store(spark, week), "id_store", "number_store", "street"
    ) == [(MARKET, "2", "Weg 2")]


def test_pack_daily_rows(spark, week):
    assert gold.pack_daily_rows(spark, week).collect() == [
        (CRATE, MARKET, day(6), 0, 0, 1, False, 20)
    ]


def test_dense_calendar(spark, week):
    series_df = silver.dense_calendar(spark, week).filter(
        "number_store = '2' AND number_product = '7'"
    )
    assert values(
        series_df, "target_date", "sales_qty", "delivery_qty", "stockout", "added"
    ) == [
        (day(6), 12, 12, False, False),
        (day(7), 3, 0, True, False),
        (day(8), 2, 0, True, False),
        (day(9), 0, 0, False, True),
        (day(10), 1, 0, True, False),
    ]


def test_convert_pack_deliveries(spark, week):
    assert silver.convert_pack_deliveries(spark, week).collect() == [
        ("1001", "2", day(6), None, "29", 1, 12, "7", 12)
    ]


def test_product_units(spark, staged):
    records = [
        {
            "ArtikelNummer": "7",
            "ArtikelMasseinheit": "Stk",
            "BestellMindestMasseinheit": "Blech",
        },
        {
            "ArtikelNummer": "07",
            "ArtikelMasseinheit": " kg ",
            "BestellMindestEinheit": "4.000",
        },
    ]
    sales = [
        make_movement_document(day_num, (7, sold, 0), file=day_num)
        for day_num, sold in ((1, "0.675"), (2, 2), (4, -1))
    ]
    raw_dir = staged(
        json_masters=[make_master_document("products", {"Artikel": records})],
        json_movements=sales,
        **LOOKUPS,
    )
    assert analytics.product_units(spark, raw_dir).collect() == [
        (10030007, "kg", 4, None, 2, 1)
    ]
