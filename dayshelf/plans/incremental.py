"""Incremental refresh of the mart from new exports and changed lookups, with the same result as a full refresh."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dayshelf.columns import STORE_PRODUCT_DAY_KEY, TENANT_COL
from dayshelf.operators.frames import diff_rows
from dayshelf.plans import bronze, gold, inputs, progress, silver
from dayshelf.plans.feeds import FEEDS, prune_nested_fields
from dayshelf.plans.loads import IncrementalLoad
from dayshelf.plans.refresh import build, refresh
from dayshelf.plans.run import Run
from dayshelf.sources.raw import RawSource
from dayshelf.storage import tables
from dayshelf.storage.scratch import ScratchSpace, keep_table

logger = logging.getLogger(__name__)

_FILE_KEY = ["raw_table", "source_file"]


def refresh_incrementally(run: Run, source: RawSource) -> list[str]:
    """Ingest pending files into the mart and return the updated tenants.

    Only new files are parsed. Silver and gold are recomputed from the month of each tenant's earliest new line,
    starting from the stored balances. Earlier months are rewritten only when affected: in both layers for changed
    lookups, and in gold for a new price or name. Rows streamed into bronze are also published. After a crash,
    calling this again resumes the refresh and rebuilds the tenants that were in progress.
    """
    if not progress.has_started(run.warehouse):
        refresh(run, source)
        return sorted(_collect_tenants(run.warehouse.read(tables.INGESTED_FILES)))
    source = prune_nested_fields(source).snapshot()
    # Materialise for size statistics, so Spark broadcasts a small file list instead of shuffling the feeds.
    new_files = keep_table(_find_pending_files(run, source.export_files()))
    source = inputs.checked_input(run, source.only_files(new_files), progress.LAYERS)
    if append_load(run, source):
        bronze.log_absent_feeds(run, source)
    return _refresh_silver_and_gold(
        run, source, _collect_tenants(silver.changed_lookups(run, source))
    )


def propagate_lookup_changes(run: Run, source: RawSource) -> DataFrame:
    """Apply new and corrected lookups to silver and gold, and return the changed fact rows.

    Reads only the lookups from the source, leaves bronze unchanged, and rebuilds only tenants whose lookups differ.
    """
    progress.require_finished(run.warehouse, progress.LAYERS)
    source = inputs.checked_input(run, source, ["silver", "gold"])
    changed_lookup_tenants = _collect_tenants(silver.changed_lookups(run, source))
    scoped_warehouse = run.warehouse.only_tenants(
        changed_lookup_tenants
        | set(progress.get_first_unprocessed_loads(run.warehouse))
    )
    with ScratchSpace(run.warehouse.spark) as scratch:
        previous_fact = scratch.store(scoped_warehouse.read(tables.FACT))
        _refresh_silver_and_gold(run, source, changed_lookup_tenants)
        return keep_table(
            diff_rows(
                previous_fact, scoped_warehouse.read(tables.FACT), STORE_PRODUCT_DAY_KEY
            )
        )


def append_load(run: Run, source: RawSource) -> set[str]:
    """Append the source's selected ``files`` to bronze as each tenant's next load, and return those tenants.

    Files are marked as ingested only after all their rows are written. Partial output from an interrupted attempt
    is replaced.
    """
    pending = progress.get_pending_steps(run.warehouse)
    if pending["bronze"]:
        raise progress.LayerNotReady(
            f"a refresh of {run.warehouse.root} was stopped; resume it first"
        )
    tenant_tables = source.files.select("tenant", "raw_table").distinct().collect()
    interrupted_tenants = pending[progress.INCREMENTAL_LOAD_STEP]
    if tenants := {row.tenant for row in tenant_tables} | interrupted_tenants:
        ingested_files = run.warehouse.read(tables.INGESTED_FILES)
        last_loads, all_files_new = run.together(
            lambda: dict(
                ingested_files.groupBy(TENANT_COL).agg(F.max("load_no")).collect()
            ),
            source.files.join(ingested_files, _FILE_KEY, "left_semi").isEmpty,
        )
        load = IncrementalLoad(
            {tenant: last_loads.get(tenant, -1) + 1 for tenant in tenants},
            continues_files=not all_files_new,
        )
        raw_tables = {row.raw_table for row in tenant_tables}
        run = run.only_tenants(tenants)
        with progress.adding_load(run.warehouse, load.numbers):
            load.clear(run.warehouse, interrupted_tenants)
            feeds = [
                name
                for name, feed in FEEDS.items()
                if interrupted_tenants or feed.raw_table in raw_tables
            ]
            bronze.take_exports(run, source, load, feeds)
            bronze.record_ingested_files(run, source.files, load)
    return tenants


def _find_pending_files(run: Run, source_files: DataFrame) -> DataFrame:
    """Return files not yet ingested, plus unreadable files whose size has since changed, e.g. after an upload."""
    ingested_files, invalid_files = (
        run.warehouse.read(table, missing_ok=True)
        for table in (tables.INGESTED_FILES, tables.INVALID_FILES)
    )
    new_files = source_files.join(ingested_files, _FILE_KEY, "left_anti")
    if "size" not in source_files.columns:
        return new_files
    unreadable_files = invalid_files.filter("reason = 'unreadable'").select(
        col("_source_file").alias("source_file")
    )
    retry_files = source_files.join(unreadable_files, "source_file", "left_semi").join(
        ingested_files, [*_FILE_KEY, "size"], "left_anti"
    )
    return new_files.unionByName(retry_files).distinct()


def _refresh_silver_and_gold(
    run: Run, source: RawSource, changed_lookup_tenants: set[str]
) -> list[str]:
    """Sync silver and gold with bronze and the lookups, updating each tenant incrementally where possible."""
    warehouse = run.warehouse
    tenants_to_rebuild = (
        progress.get_unfinished_tenants(warehouse, "silver") | changed_lookup_tenants
    )
    _rebuild(run, source, "silver", tenants_to_rebuild)
    tenants_to_rebuild |= progress.get_unfinished_tenants(warehouse, "gold")
    if pending_loads := progress.get_first_unprocessed_loads(warehouse):
        silver_run = run.only_tenants(pending_loads)
        with progress.building(silver_run.warehouse, "silver"):
            recompute_from = silver.update(silver_run, source, pending_loads)
        if progress.ALL_TENANTS not in tenants_to_rebuild:
            tenants_to_rebuild |= _collect_tenants(gold.changed_dimensions(silver_run))
            gold_run = run.only_tenants(set(pending_loads) - tenants_to_rebuild)
            with progress.building(gold_run.warehouse, "gold"):
                gold.update(gold_run, source, recompute_from)
    _rebuild(run, source, "gold", tenants_to_rebuild)
    is_full_rebuild = progress.ALL_TENANTS in tenants_to_rebuild
    tenants = sorted(
        _collect_tenants(warehouse.read(tables.INGESTED_FILES))
        if is_full_rebuild
        else tenants_to_rebuild | set(pending_loads)
    )
    logger.info("brought %d tenants up to date", len(tenants))
    return tenants


def _rebuild(run: Run, source: RawSource, layer: str, tenants: set[str]) -> None:
    if tenants:
        build(
            run.only_tenants(
                None if progress.ALL_TENANTS in tenants else sorted(tenants)
            ),
            source,
            layer,
        )


def _collect_tenants(df: DataFrame) -> set[str]:
    return {tenant for (tenant,) in df.select(TENANT_COL).distinct().collect()}
