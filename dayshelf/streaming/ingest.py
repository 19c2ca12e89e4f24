"""Ingest each new export file into bronze exactly once. The next update publishes the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from dayshelf.operators.cells import filter_valid_rows
from dayshelf.operators.lookups import broadcast_if_small
from dayshelf.plans import progress
from dayshelf.plans.feeds import prune_nested_fields
from dayshelf.plans.incremental import append_load
from dayshelf.plans.run import Run
from dayshelf.sources.raw import FILES_PER_BATCH, RawSource
from dayshelf.storage import files, tables
from dayshelf.storage.scratch import ScratchSpace
from dayshelf.storage.warehouse import Warehouse
from dayshelf.streaming.batches import process_available_batches


def ingest(
    run: Run, source: RawSource, raw_table: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Normalise a raw table's new exports into bronze and merge them, with one load per micro-batch.

    The ingested files table is shared with ``refresh`` and ``update``: whichever sees a file first ingests it.
    """
    warehouse, source = run.warehouse, prune_nested_fields(source)
    if not progress.has_started(warehouse):
        for table in (*tables.LOAD_TABLES, *tables.MERGED):
            warehouse.mark_complete(table)
    run_counter_path = warehouse.path(f"checkpoints/ingest_{raw_table}_runs")
    run_no = int(files.read_text_file(warehouse.spark, run_counter_path) or 0) + 1
    files.write_text_file(warehouse.spark, run_counter_path, str(run_no))

    def read_ingested_files() -> DataFrame:
        return warehouse.read(tables.INGESTED_FILES).filter(
            col("raw_table") == raw_table
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Don't skip files from this stream's earlier micro-batches: a staged export can span several of them.
        files_to_skip = read_ingested_files().filter(
            isnull("batch_id") | (col("batch_id") == batch_id)
        )
        with ScratchSpace(warehouse.spark) as scratch:
            # Broadcast if possible: shuffling by file would mix all tenants in every task, so each would write a file per tenant.
            new_rows = scratch.store(
                batch_df.join(
                    broadcast_if_small(files_to_skip.select("source_file")),
                    "source_file",
                    "left_anti",
                )
            )
            metadata_cols = {
                "raw_table": lit(raw_table),
                "run_no": lit(run_no),
                "batch_id": lit(batch_id),
            }
            new_files = scratch.store(
                new_rows.select("tenant", "source_file")
                .distinct()
                .withColumns(metadata_cols)
            )
            append_load(
                run, source.only_files(new_files).with_rows(raw_table, new_rows)
            )

    stream = source.stream(
        raw_table,
        warehouse.path(tables.STREAMED_FILES_PATH),
        read_ingested_files(),
        files_per_batch,
    )
    process_available_batches(warehouse, f"ingest_{raw_table}", stream, append_batch)


def summarize_sales_by_file(warehouse: Warehouse) -> DataFrame:
    """Return the valid row count, total quantity, date range and streaming run number for each sales file in bronze."""
    totals = (
        filter_valid_rows(warehouse.read(tables.FEEDS["sales"]))
        .groupBy("_source_file")
        .agg(
            count("*").alias("row_count"),
            F.sum("sales_qty").alias("sales_qty"),
            F.min("target_date").alias("first_date"),
            F.max("target_date").alias("last_date"),
        )
    )
    ingested_files = warehouse.read(tables.INGESTED_FILES).filter(
        "raw_table = 'csv_sales'"
    )
    runs = ingested_files.groupBy(col("source_file").alias("_source_file")).agg(
        F.min("run_no").alias("run_no")
    )
    return runs.join(totals, "_source_file")
