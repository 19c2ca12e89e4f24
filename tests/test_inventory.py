"""Tests for stock balances, stockout flags, waste and pack chains."""

from collections import deque
from itertools import groupby

from dayshelf.config import configure
from dayshelf.queries import analytics, inventory, silver
from tests.support import (
    assert_same_rows,
    day,
    make_delivery_row,
    make_master_document,
    make_pack_rule,
    make_sale_row,
    get_reference_rows,
    values,
)


def stage_single_series(staged, daily_rows):
    """Stage one store-product series from (day, delivered, sold) tuples."""
    return staged(
        csv_deliveries=[
            make_delivery_row(day_num, delivered)
            for day_num, delivered, _ in daily_rows
        ],
        csv_sales=[make_sale_row(day_num, sold) for day_num, _, sold in daily_rows],
    )


def test_carried_stock_is_never_negative(spark, staged):
    balance_df = inventory.carried_stock_balance(
        spark, stage_single_series(staged, [(1, 0, 5), (2, 7, 0), (3, 0, 2), (4, 0, 1)])
    )
    assert values(
        balance_df, "target_date", "carried_stock", "uncovered_qty", "flag_differs"
    ) == [
        (day(1), 0, 5, False),
        (day(2), 7, 0, False),
        (day(3), 5, 0, False),
        (day(4), 4, 0, True),
    ]


def test_stockout_threshold_and_first_day_rule_are_configurable(spark, staged):
    raw_dir = staged(
        csv_sales=[
            make_sale_row(1, 2),
            make_sale_row(2, "0,5"),
            make_sale_row(3, 1),
            make_sale_row(3, -9),
            make_sale_row(4, 1),
        ]
    )
    custom_config = configure(stockout={"min_sales": 0.5, "flag_first_day": True})
    stockouts_df = inventory.stockout_with_returns(spark, raw_dir).filter("stockout")
    assert values(stockouts_df, "target_date", "return_qty") == [(day(3), 9)]
    stockouts_df = inventory.stockout_with_returns(
        spark, raw_dir, custom_config
    ).filter("stockout")
    assert values(stockouts_df, "target_date") == [day(1), day(2), day(3)]


def test_resolves_long_pack_chains_and_detects_cycles(spark, staged):
    chain_rules = [make_pack_rule(number, number + 1, 2) for number in range(1, 41)]
    cyclic_rules = [
        make_pack_rule(100 + number, 100 + (number + 1) % 7, 1) for number in range(7)
    ]
    other_rules = [
        make_pack_rule(99, 100, 1),
        make_pack_rule(50, 51, 3),
        make_pack_rule(51, " ", None),
        make_pack_rule(41, 1, 1, tenant="1002"),
    ]
    resolved_df = inventory.resolve_pack_chains(
        spark, staged(pack_rules=chain_rules + cyclic_rules + other_rules)
    )
    assert_same_rows(
        resolved_df.filter("_customer_id = '1001'").drop("_customer_id").collect(),
        [
            (str(number), "41", 41 - number, 2.0 ** (41 - number), False)
            for number in range(1, 41)
        ]
        + [(str(number), None, None, None, True) for number in range(99, 107)]
        + [("50", "51", 2, 3.0, False), ("51", "51", 1, 1.0, False)],
    )


def simulate_fifo_inventory(daily_rows, shelf_life):
    """Yield the daily expired, uncovered and remaining quantities for one series, consuming lots in FIFO order."""
    lots = deque()
    for *series_key, target_date, sold, delivered, _, _ in daily_rows:
        expired_qty, remaining_demand = 0, max(sold, 0)
        while lots and (target_date - lots[0][0]).days >= shelf_life:
            expired_qty += lots.popleft()[1]
        lots.append([target_date, max(delivered, 0)])
        for lot in lots:
            consumed_qty = min(lot[1], remaining_demand)
            lot[1], remaining_demand = (
                lot[1] - consumed_qty,
                remaining_demand - consumed_qty,
            )
        yield *series_key, target_date, shelf_life, expired_qty, remaining_demand, sum(
            quantity for _, quantity in lots
        )


def test_waste_matches_fifo_simulation(spark, odd_dir, sample_dir):
    for data_dir in (odd_dir, sample_dir):
        shelf_lives = {
            (tenant, product): days
            for tenant, product, days in get_reference_rows("shelf_lives", data_dir)
        }
        all_series = groupby(
            sorted(get_reference_rows("running_stock_balance", data_dir)),
            lambda row: row[:3],
        )
        expected = [
            row
            for (tenant, _, product), daily_rows in all_series
            if (tenant, product) in shelf_lives
            for row in simulate_fifo_inventory(daily_rows, shelf_lives[tenant, product])
        ]
        assert any(row[5] for row in expected) and any(row[6] for row in expected)
        assert_same_rows(
            inventory.shelf_life_waste(spark, data_dir).collect(), expected
        )


def test_stock_expires_after_last_day_of_shelf_life(spark, staged):
    record = {
        "ArtikelNummer": "7",
        "ArtikelHaltbarTage": 2,
        "BestellMindestEinheit": "viel",
    }
    staged(
        json_masters=[
            make_master_document("products", {"Artikel": record}, tenant="1001")
        ]
    )
    waste_df = inventory.shelf_life_waste(
        spark, stage_single_series(staged, [(1, 10, 3), (2, 5, 4), (3, 0, 6)])
    )
    assert values(
        waste_df, "target_date", "expired_qty", "uncovered_qty", "stock_qty"
    ) == [
        (day(1), 0, 0, 7),
        (day(2), 0, 0, 8),
        (day(3), 3, 1, 0),
    ]


def test_prices_are_filled_forward_then_backward(spark, staged):
    sales_rows = [
        make_sale_row(1, 1),
        make_sale_row(2, 2, amount=4),
        make_sale_row(4, 1, amount=3),
        make_sale_row(5, 1, amount="x"),
        make_sale_row(6, 1, product=8),
    ]
    assert values(
        analytics.fill_prices(spark, staged(csv_sales=sales_rows)),
        "target_date",
        "price",
        "price_source",
    ) == [
        (day(1), 2, "backward"),
        (day(2), 2, "own"),
        (day(3), 2, "forward"),
        (day(4), 3, "own"),
        (day(5), 3, "forward"),
        (day(6), None, "none"),
    ]
