"""Tests for monitoring logs and their configuration options."""

from datetime import date

from dayshelf.config import configure
from dayshelf.queries import quality
from dayshelf.storage import tables
from tests.support import (
    day,
    make_file_listing_row,
    read_log_lines,
    make_sale_row,
    values,
)


def test_empty_file_log_is_sorted_overwritten_and_can_be_disabled(
    spark, staged, out_dir
):
    empty_files = ["1002/sales/a.csv", "1001/sales/z.csv", "1001/sales/b.csv"]
    other_files = ["1001/sales/a.csv", "1001/sales/c.csv.tmp", "1001/deliveries/b.csv"]
    raw_dir = staged(
        feed_files=[
            make_file_listing_row(name, "Datum") for name in empty_files + other_files
        ],
        csv_sales=[make_sale_row("x", "y")],
    )
    quality.empty_file_report(spark, raw_dir, out_dir=out_dir)
    assert read_log_lines(f"{out_dir}/{tables.EMPTY_SALES_LOG}") == sorted(empty_files)
    assert quality.empty_file_report(
        spark, raw_dir, configure(quality={"report_empty_sales": False}), out_dir
    ).isEmpty()
    assert read_log_lines(f"{out_dir}/{tables.EMPTY_SALES_LOG}") == []


def test_missing_product_and_store_mappings_are_logged_separately(
    spark, staged, out_dir
):
    quality.unmapped_numbers_report(
        spark,
        staged(csv_sales=[make_sale_row(1, 1, product=77, store=55)]),
        out_dir=out_dir,
    )
    for kind, local_number in (("product", "77"), ("store", "55")):
        (line,) = read_log_lines(f"{out_dir}/monitoring/missing_{kind}_mappings")
        assert f'"local_number":"{local_number}"' in line


def test_date_bounds_and_enabled_rules_are_configurable(spark, staged):
    raw_dir = staged(csv_sales=[make_sale_row(1, -1, store=None), make_sale_row(2, -1)])

    def get_failed_rules(**quality_options):
        return values(
            quality.movement_rule_violations(
                spark, raw_dir, configure(quality=quality_options)
            ),
            "failed_rules",
        )

    assert get_failed_rules() == [["negative_qty"], ["no_store", "negative_qty"]]
    assert get_failed_rules(movement_rules=[]) == []
    assert get_failed_rules(
        first_date=date(2025, 1, 2), movement_rules=["no_store", "date_out_of_range"]
    ) == [["date_out_of_range", "no_store"]]


def test_reports_missing_sales_days_except_weekly_closures(spark, staged):
    open_days = [
        day_num
        for day_num in range(1, 32)
        if day(day_num).weekday() != 6 and day_num != 15
    ]
    missing_days_df = quality.silent_store_days(
        spark, staged(csv_sales=[make_sale_row(day_num, 3) for day_num in open_days])
    )
    assert values(missing_days_df, "target_date", "selling_share", "usual_qty") == [
        (day(15), 0.8, 3)
    ]
