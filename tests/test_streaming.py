"""Tests that streaming results match batch results regardless of micro-batch boundaries or failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dayshelf import queries
from dayshelf.queries import streams
from dayshelf.storage import tables
from dayshelf.storage.warehouse import Warehouse
from dayshelf.streaming import dimensions, movements
from tests.support import (
    assert_matches_reference,
    make_failing_warehouse,
    list_data_files,
    day,
    make_delivery_row,
    make_pack_rule,
    make_sale_row,
    untouchable,
    values,
)

FEEDS = ("csv_sales", "csv_deliveries", "csv_products", "json_movements")


@pytest.mark.parametrize(
    ("job", "table", "stated_as"),
    [
        (
            streams.stream_json_movements,
            tables.FEEDS["movements"],
            "flatten_json_movements",
        ),
        (
            streams.stream_delivery_dedup,
            movements.DISTINCT_DELIVERIES,
            "distinct_csv_deliveries",
        ),
        (streams.stream_daily_sales, movements.DAILY_SALES, "daily_sales"),
        (streams.stream_stockouts, movements.SERIES_STATUS, "series_status"),
        (streams.stream_dim_product, dimensions.DIM_PRODUCT, "latest_csv_products"),
    ],
)
def test_stream_recovers_from_failure_and_reruns_idempotently(
    spark, odd_dir, staged, out_dir, monkeypatch, job, table, stated_as
):
    table_names = (*FEEDS, "pack_rules", "product_map")
    rows_by_table = {
        name: pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
    raw_dir = staged(
        **rows_by_table | {name: rows_by_table[name][::2] for name in FEEDS}
    )
    job(spark, raw_dir, out_dir=out_dir)
    staged(**{name: rows_by_table[name][1::2] for name in FEEDS})
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patcher.setattr(
            queries,
            "Warehouse",
            lambda *args: make_failing_warehouse(Warehouse(*args), table),
        )
        job(spark, raw_dir, out_dir=out_dir)
    job(spark, raw_dir, out_dir=out_dir)
    files_after_recovery = list_data_files(out_dir)
    assert_matches_reference(job(spark, raw_dir, out_dir=out_dir), stated_as, odd_dir)
    assert list_data_files(out_dir) == files_after_recovery


def test_late_arriving_pack_delivery_clears_stockout_flag(spark, staged, out_dir):
    def run_stockout_stream(**feeds):
        status_df = streams.stream_stockouts(spark, staged(**feeds), out_dir=out_dir)
        return values(
            status_df,
            "number_product",
            "stock_balance",
            "stockout",
            "last_stockout_date",
        )

    sales_rows = [
        make_sale_row(day_num, 1, product) for day_num in (2, 3) for product in (7, 8)
    ]
    staged(pack_rules=[make_pack_rule(29, 7, 12)])
    assert run_stockout_stream(csv_sales=sales_rows) == [
        ("7", 0, True, day(3)),
        ("8", 0, True, day(3)),
    ]
    assert run_stockout_stream(
        csv_deliveries=[make_delivery_row(1, 1, product=29)]
    ) == [("7", 10, False, None), ("8", 0, True, day(3))]
    assert run_stockout_stream(csv_sales=[make_sale_row(4, 3)]) == [
        ("7", 7, False, None),
        ("8", 0, True, day(3)),
    ]


@pytest.mark.parametrize(
    ("job", "stated_as"),
    [
        (streams.stream_daily_sales, "daily_sales"),
        (streams.stream_stockouts, "series_status"),
    ],
)
def test_micro_batch_accesses_only_affected_tenant_and_period_partitions(
    spark, staged, out_dir, job, stated_as
):
    history = [
        make_sale_row(sale_date, 1, tenant=tenant)
        for sale_date in ("5.11.2024", "5.12.2024", 20)
        for tenant in ("1001", "1002")
    ]
    raw_dir = staged(
        csv_sales=[*history, make_sale_row("5.11.2024", 1, product=8)],
        csv_deliveries=[make_delivery_row("4.11.2024", 3)],
    )
    job(spark, raw_dir, out_dir=out_dir)
    staged(
        csv_sales=[
            make_sale_row(21, 1, file="b"),
            make_sale_row(20, 2, product=8, file="b"),
        ]
    )
    with untouchable(
        file
        for file in list_data_files(out_dir)
        if "tenant=1002" in str(file) or "=2024-" in str(file)
    ):
        result_df = job(spark, raw_dir, out_dir=out_dir)
    assert_matches_reference(result_df, stated_as, raw_dir)


def test_deduplicates_rows_across_staged_parts_of_same_file(spark, staged, out_dir):
    for part_rows in (
        [make_sale_row(1, 5)],
        [make_sale_row(1, 5), make_sale_row(2, 1)],
    ):
        file_summary_df = streams.ingest_sales(
            spark, staged(csv_sales=part_rows), out_dir=out_dir
        )
    assert values(file_summary_df, "run_no", "row_count") == [(1, 3)]
    assert values(Warehouse(spark, out_dir).read(tables.SALES_ALL), "sales_qty") == [
        1,
        5,
    ]
