"""The bronze layer: parse and write each feed per tenant, then merge across tenants and dialects."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from dayshelf.columns import STORE_DAY_KEY, TENANT_COL
from dayshelf.operators import merge, quality
from dayshelf.operators.cells import (
    get_file_errors,
    get_parse_errors,
    filter_valid_rows,
)
from dayshelf.operators.documents import extract_master_records
from dayshelf.operators.frames import union_all, find_new_rows
from dayshelf.plans import inputs
from dayshelf.plans.feeds import (
    DELIVERY_FEEDS,
    FEEDS,
    PARSED_FEEDS,
    SALES_FEEDS,
    STORE_FEEDS,
    prune_nested_fields,
)
from dayshelf.plans.loads import FULL_LOAD, Load
from dayshelf.plans.run import Run
from dayshelf.sources.raw import RawSource
from dayshelf.storage import tables, text_logs
from dayshelf.storage.scratch import ScratchSpace
from dayshelf.storage.tables import Table


def build(run: Run, source: RawSource) -> None:
    """Rebuild the bronze layer from all exports in a source snapshot."""
    run.together(
        partial(take_exports, run, source, FULL_LOAD, FEEDS),
        partial(log_absent_feeds, run, source),
        lambda: record_ingested_files(run, source.export_files(), FULL_LOAD),
    )


def take_exports(
    run: Run, source: RawSource, load: Load, feeds: Collection[str]
) -> None:
    """Ingest the exports of the given feeds as one load, then update the merged tables and logs.

    This load's lines are appended to the merged movements. If it includes master files, their versions are re-merged
    from all loads, because the latest version is determined by input order, not arrival order.
    """
    run.together(*(partial(load_feed, run, source, feed, load) for feed in feeds))
    feed_dfs = run.together(
        *(
            partial(load.own_rows, run.warehouse, table)
            for table in tables.FEEDS.values()
        )
    )
    new_by_feed = dict(zip(tables.FEEDS, feed_dfs, strict=True))

    def read_all_valid_rows(feed: str) -> DataFrame:
        return filter_valid_rows(run.warehouse.read(tables.FEEDS[feed]))

    def update_products() -> None:
        enriched = enrich_products(
            run, read_all_valid_rows("json_products"), read_all_valid_rows("prices")
        )
        merge_products(run, read_all_valid_rows("csv_products"), enriched)

    def log_file_issues() -> None:
        file_errors = union_all(
            get_file_errors(df, FEEDS[feed].folder) for feed, df in new_by_feed.items()
        )
        load.store(run.warehouse, tables.INVALID_FILES, file_errors)
        # A staged listing can include a file whose lines were ingested by an earlier load.
        ingested_files = load.earlier_rows(run.warehouse, tables.INGESTED_FILES).filter(
            "raw_table = 'csv_sales'"
        )
        non_empty_files = (
            new_by_feed["sales"]
            .select("_source_file")
            .union(ingested_files.select("source_file"))
        )
        log_empty_sales_files(run, source, non_empty_files, load)

    def append_new_lines(
        table: Table,
        merge_fn: Callable[..., DataFrame],
        feed_names: Sequence[str],
        may_overlap: bool,
    ) -> None:
        """Append lines not present in earlier loads. Only the months covered by this load are read."""
        lines = merge.union_movement_feeds(
            *(filter_valid_rows(new_by_feed[feed]) for feed in feed_names)
        )
        existing = (
            load.earlier_rows(run.warehouse, table, near=lines)
            if may_overlap
            else lines.limit(0)
        )
        load.store(
            run.warehouse,
            table.as_read(),
            merge_fn(find_new_rows(lines, existing, STORE_DAY_KEY), run_time=run.time),
        )

    steps = {
        # Sales can be duplicated only within a file; deliveries can be duplicated across files.
        SALES_FEEDS: partial(
            append_new_lines,
            tables.SALES_ALL,
            merge.merge_sales,
            SALES_FEEDS,
            load.continues_files,
        ),
        DELIVERY_FEEDS: partial(
            append_new_lines,
            tables.DELIVERIES_ALL,
            merge.merge_deliveries,
            DELIVERY_FEEDS,
            True,
        ),
        ("csv_products", "json_products", "prices"): update_products,
        STORE_FEEDS: lambda: merge_stores(run, *map(read_all_valid_rows, STORE_FEEDS)),
        PARSED_FEEDS: lambda: log_parse_errors(
            run, {feed: new_by_feed[feed] for feed in PARSED_FEEDS}, load
        ),
    }
    run.together(
        log_file_issues,
        *(step for input_feeds, step in steps.items() if set(input_feeds) & set(feeds))
    )


def log_absent_feeds(run: Run, source: RawSource) -> None:
    """Log the feeds that are missing from the source. They are loaded as empty feeds."""
    run.warehouse.overwrite(tables.MISSING_FEEDS, inputs.absent_feeds(source))


def record_ingested_files(run: Run, export_files: DataFrame, load: Load) -> None:
    """Record the files ingested by a load so that incremental refreshes skip them."""
    load.store(
        run.warehouse,
        tables.INGESTED_FILES,
        export_files.withColumnRenamed("tenant", TENANT_COL),
    )


def load_feed(
    run: Run, source: RawSource, name: str, load: Load = FULL_LOAD
) -> DataFrame:
    """Normalise one feed, write its valid and quarantined rows per tenant, and return both."""
    feed = FEEDS[name]
    raw = prune_nested_fields(source).checked_table(feed.raw_table)

    def normalize_and_write(df: DataFrame) -> DataFrame:
        normalized = feed.typed(df, run.config)
        run.fail_if_strict(
            normalized.filter("quarantined").select("_source_file", "bad_cells"),
            "a feed is unreadable",
        )
        return load.store(run.warehouse, tables.FEEDS[name], normalized)

    def check_required_fields(records: DataFrame) -> None:
        missing = quality.required_field_coverage(
            records, feed.folder, run.config.json
        ).filter("NOT passed")
        load.store(run.warehouse, tables.MISSING_FIELDS[feed.folder], missing)
        run.fail_if_strict(missing, "a feed lacks a required field")

    if feed.raw_table != "json_masters":
        return normalize_and_write(raw)
    with ScratchSpace(run.warehouse.spark) as scratch:
        records = scratch.store(
            extract_master_records(raw, feed.folder, run.config.json)
        )
        return run.checked(
            partial(check_required_fields, records),
            partial(normalize_and_write, records),
        )


def enrich_products(run: Run, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Write the JSON products with their latest listed price. In strict mode, fail if a product has multiple prices."""
    run.fail_if_strict(
        quality.find_duplicate_lookup_keys(prices, "prices", "number_product"),
        "a product has several prices",
    )
    return run.warehouse.overwrite(
        tables.ENRICHED_PRODUCTS, merge.enrich_with_prices(products, prices)
    )


def merge_sales(run: Run, *feeds: DataFrame) -> DataFrame:
    """Deduplicate and write the sales lines from the normalised feeds, reading each feed only once."""
    return FULL_LOAD.store(
        run.warehouse, tables.SALES_ALL, merge.merge_sales(*feeds, run_time=run.time)
    )


def merge_deliveries(run: Run, *feeds: DataFrame) -> DataFrame:
    """Deduplicate and write the delivery lines from the normalised feeds, reading each feed only once."""
    return FULL_LOAD.store(
        run.warehouse,
        tables.DELIVERIES_ALL,
        merge.merge_deliveries(*feeds, run_time=run.time),
    )


def merge_products(run: Run, *feeds: DataFrame) -> DataFrame:
    """Deduplicate and write the product versions from the normalised feeds."""
    return run.warehouse.overwrite(
        tables.PRODUCTS_ALL, merge.merge_products(*feeds, run_time=run.time)
    )


def merge_stores(run: Run, *feeds: DataFrame) -> DataFrame:
    """Deduplicate and write the store versions from the normalised feeds."""
    return run.warehouse.overwrite(
        tables.STORES_ALL, merge.merge_stores(*feeds, run_time=run.time)
    )


def log_parse_errors(
    run: Run, normalized_feeds: dict[str, DataFrame], load: Load = FULL_LOAD
) -> DataFrame:
    """Write the cell-level parse errors of the given feeds to a single table."""
    errors = union_all(
        get_parse_errors(df, feed) for feed, df in normalized_feeds.items()
    )
    return load.store(run.warehouse, tables.PARSE_ERRORS, errors)


def log_empty_sales_files(
    run: Run, source: RawSource, sales: DataFrame, load: Load = FULL_LOAD
) -> DataFrame:
    """Record the sales exports with no rows in ``sales``, and overwrite the text log shared by all tenants."""
    empty_files = quality.find_empty_sales_files(
        source.listing("sales"), sales, run.config.csv.suffix, run.config.quality
    )
    stored = load.store(run.warehouse, tables.EMPTY_FILES, empty_files)
    unscoped_warehouse = run.warehouse.only_tenants(None)
    log_path = unscoped_warehouse.path(tables.EMPTY_SALES_LOG)
    text_logs.overwrite_log(
        unscoped_warehouse.read(tables.EMPTY_FILES),
        "_source_file",
        [TENANT_COL, "_source_file"],
        log_path,
    )
    return stored
