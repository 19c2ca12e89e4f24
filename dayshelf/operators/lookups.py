"""Join lookup tables to movements without reshuffling the movements for each join.

Store and pack rule lookups are broadcast as long as they stay small. Product lookups are large, so they use a salted
join instead: each product's stores are hashed into buckets, and the product's row is replicated to every bucket. Each
series falls into one bucket, so its aggregations and windows share a single shuffle with the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from dayshelf.columns import TENANT_COL

# Tables with up to this many rows (about 150 MB in memory) may be broadcast.
MAX_BROADCAST_ROWS = 1_000_000
# Bucketed rows can be joined without a broadcast, so only broadcast when the cost is negligible.
MAX_BROADCAST_TO_LANES = 20_000

BUCKET_COLUMN = "lane"
# A product sold in all stores is spread across this many tasks.
NUM_BUCKETS = 32


def broadcast_if_small(
    lookup: DataFrame, size_proxy: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the lookup is small. ``size_proxy`` is counted instead and must have no fewer rows."""
    return (
        broadcast(lookup)
        if _can_broadcast(
            lookup if size_proxy is None else size_proxy, MAX_BROADCAST_ROWS
        )
        else lookup
    )


def repartition_by_product_bucket(
    df: DataFrame, product_key: Sequence[str], store: str
) -> DataFrame:
    """Hash the store into the bucket column (``lane``) and repartition by product and bucket."""
    return df.withColumn(
        BUCKET_COLUMN, expr(f"int(pmod(xxhash64({store}), {NUM_BUCKETS}))")
    ).repartition(*product_key, BUCKET_COLUMN)


def keys_with_bucket(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Append the bucket column, if present, to keys that include store and product, so grouping needs no shuffle."""
    return [*keys, BUCKET_COLUMN] if BUCKET_COLUMN in df.columns else list(keys)


def window_keys(df: DataFrame, series_key: Sequence[str]) -> list[str]:
    """Return :func:`keys_with_bucket` in a consistent order, so all windows over a series share one sort."""
    # Spark sorts fastest when the first key has high cardinality, which the tenant rarely does.
    return (
        sorted(keys_with_bucket(df, series_key), key=lambda name: name == TENANT_COL)
        if BUCKET_COLUMN in df.columns
        else list(series_key)
    )


def join_by_product(
    df: DataFrame, lookup: DataFrame, product_key: Sequence[str]
) -> DataFrame:
    """Left join on the product key without reshuffling rows from :func:`repartition_by_product_bucket`."""
    if BUCKET_COLUMN not in df.columns:
        return df.join(lookup, list(product_key), "left")
    if _can_broadcast(lookup, MAX_BROADCAST_TO_LANES):
        return df.join(broadcast(lookup), list(product_key), "left")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {NUM_BUCKETS - 1})) AS {BUCKET_COLUMN}"
    )
    return df.join(
        replicated_lookup.hint("shuffle_hash"), [*product_key, BUCKET_COLUMN], "left"
    )


def _can_broadcast(df: DataFrame, max_rows: int) -> bool:
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and df.count() <= max_rows
