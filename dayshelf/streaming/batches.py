"""Run streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dayshelf.storage.warehouse import Warehouse


def process_available_batches(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Resume from the checkpoint ``name`` and call ``process_batch`` on each available micro-batch."""
    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    writer.start(
        checkpointLocation=warehouse.path(f"checkpoints/{name}")
    ).awaitTermination()
