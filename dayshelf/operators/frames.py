"""Generic DataFrame utilities: schema conformance, unions, joins, deduplication and lineage columns."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, count, expr, inline, lit, rank, struct

from dayshelf.columns import Columns
from dayshelf.functions.lineage import hash_keys
from dayshelf.functions.sql_text import quoted


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select exactly the declared columns, casting existing ones and adding missing ones as nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name in existing_columns else 'NULL'} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in columns.items()
        )
    )


def empty_frame(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the declared columns."""
    return conform_to_schema(spark.range(0).select(), columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed keys, wherever the join is in the plan.

    Spark won't split a join that shares its shuffle with an aggregate or window on the same keys.
    Null-safe equality hashes the keys differently, so the join always gets its own shuffles.
    """
    right_df = lookup.dropna(subset=keys).withColumnsRenamed(
        {key: f"lookup_{key}" for key in keys}
    )
    join_condition = expr(" AND ".join(f"{key} <=> lookup_{key}" for key in keys))
    return df.join(right_df, join_condition, how).drop(
        *(f"lookup_{key}" for key in keys)
    )


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no match in ``right_df`` on ``columns``, using null-safe equality.

    Broadcasting is avoided because both sides grow with the data and their file sizes understate their row counts.
    """
    join_condition = expr(
        " AND ".join(f"mine.{name} <=> theirs.{name}" for name in columns)
    )
    return left_df.alias("mine").join(
        right_df.hint("merge").alias("theirs"), join_condition, "left_anti"
    )


def find_new_rows(
    df: DataFrame, existing_df: DataFrame, range_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows that aren't in ``existing_df``, using null-safe equality and a single shuffle.

    The result is range-partitioned by ``range_columns``, so a partitioned write needs no further shuffle.
    The input is sampled to find the range boundaries, so it should be cheap to read.
    """
    known_df = existing_df.selectExpr(*map(quoted, df.columns), "true AS is_known")
    combined = (
        df.withColumn("is_known", lit(False))
        .unionByName(known_df)
        .repartitionByRange(*range_columns)
    )
    flagged = combined.groupBy(*df.columns).agg(bool_or("is_known").alias("is_known"))
    return flagged.filter("NOT is_known").drop("is_known")


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changed rows with a ``change_kind`` of ``inserted``, ``updated`` or ``deleted`` (with the old values)."""
    joined = old_df.selectExpr(*keys, "struct(*) AS old").join(
        new_df.selectExpr(*keys, "struct(*) AS new"), keys, "full"
    )
    kind = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind"
    changed = joined.filter("old IS DISTINCT FROM new").selectExpr(
        "ifnull(new, old) AS row", kind
    )
    return changed.select("row.*", "change_kind")


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst copies a projected expression into every downstream filter on it. It can't push a filter
    through the output of a generator, so the columns are produced by a single-row ``inline``.
    """
    return df.select("*", inline(array(struct(*columns.values()))).alias(*columns))


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``.

    Uses an aggregate instead of a window, so skewed keys are partially aggregated before the shuffle.
    The key columns are taken from the selected row: a downstream join on them then plans its own
    exchange, which AQE needs in order to split a skewed key on the other side.
    """
    last_row = expr(
        f"max_by(struct({', '.join(map(quoted, df.columns))}), struct({', '.join(order_by)})) AS winner"
    )
    return df.groupBy(*keys).agg(last_row).select("winner.*")


def deduplicate_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows and sort them by ``keys`` within each partition, ready for :func:`aggregate_sorted`."""
    window = Window.partitionBy(*keys).orderBy(
        *(name for name in df.columns if name not in keys)
    )
    flagged = df.withColumn(
        "is_first", F.row_number().over(window) == rank().over(window)
    )
    return flagged.filter("is_first").drop("is_first")


def aggregate_sorted(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Return one row per key with the named SQL aggregates, for input already partitioned by a subset of the keys.

    On such input, ``groupBy`` would build two hash tables of all groups in a task, and both spill when groups are small.
    A window needs one sort, which it shares with adjacent windows that sort by the same keys.
    """
    window = Window.partitionBy(*keys)
    row_number = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    agg_columns = (
        expr(aggregate).over(window).alias(name)
        for name, aggregate in aggregates.items()
    )
    return (
        df.select(*keys, *agg_columns, (row_number == 1).alias("is_first"))
        .filter("is_first")
        .drop("is_first")
    )


def add_lineage_columns(
    df: DataFrame, keys: Sequence[str], run_time: datetime
) -> DataFrame:
    """Add the run timestamp as ``_ingest_ts`` and a hash of the key columns as ``_row_hash``."""
    return df.withColumns(
        {
            "_ingest_ts": lit(run_time.isoformat()).cast("timestamp"),
            "_row_hash": hash_keys(keys),
        }
    )
