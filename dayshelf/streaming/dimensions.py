"""Maintain the product dimension from a stream of master data snapshots."""

from pyspark.sql import DataFrame

from dayshelf import schemas
from dayshelf.columns import PRODUCT_KEY
from dayshelf.operators.frames import keep_last_per_key
from dayshelf.operators.star import with_current_price
from dayshelf.plans.run import Run
from dayshelf.storage import upserts
from dayshelf.storage.scratch import ScratchSpace
from dayshelf.storage.tables import BY_PRODUCT_TENANT, Table
from dayshelf.streaming.batches import process_available_batches

_SOURCE_POSITION_SCHEMA = {"_source_file": "string", "line_no": "bigint"}

DIM_PRODUCT = Table(
    "gold",
    "streamed_dim_product",
    {**schemas.DIM_PRODUCT, **_SOURCE_POSITION_SCHEMA},
    BY_PRODUCT_TENANT,
)


def upsert_products(run: Run, products: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Upsert streamed CSV product rows into the dimension and return the stored table.

    Each row stores its source file and line number, so a late-arriving older snapshot can't overwrite newer data.
    """
    warehouse = run.warehouse

    def get_latest_records(df: DataFrame) -> DataFrame:
        return keep_last_per_key(
            df.selectExpr(*DIM_PRODUCT.columns),
            ["id_product"],
            list(_SOURCE_POSITION_SCHEMA),
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            updates_df = scratch.store(
                get_latest_records(
                    with_current_price(batch_df).join(product_ids, PRODUCT_KEY)
                )
            )
            upserts.merge(
                warehouse,
                DIM_PRODUCT,
                updates_df,
                lambda existing_df: get_latest_records(
                    existing_df.unionByName(updates_df)
                ),
            )

    process_available_batches(warehouse, DIM_PRODUCT.name, products, upsert_batch)
    return warehouse.read(DIM_PRODUCT, missing_ok=True)
