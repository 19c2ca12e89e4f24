"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from dayshelf.llm.work_tables import TempTables


def connected_components(links: DataFrame, tables: TempTables) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Component roots are omitted.

    ``links`` is a two-column undirected edge list; edges with a null endpoint are ignored. The number of iterations
    is logarithmic in the component size. High-degree nodes are safe because neighbours are only combined in ``min``
    aggregations, which Spark partially aggregates before the shuffle, and in joins, whose skewed partitions it can
    split. Every iteration is materialised.
    """
    valid_links = links.dropna().toDF("a", "b").filter(col("a") != col("b"))
    edges = tables.store(
        valid_links.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("smaller")
        )
    )
    while True:
        parents = tables.store(
            edges.groupBy("node").agg(
                F.min("smaller").alias("parent"),
                (F.min("smaller") != F.max("smaller")).alias("has_others"),
            )
        )
        internal_nodes = parents.join(
            parents.select(col("parent").alias("node")).distinct(), "node", "semi"
        )
        if parents.filter("has_others").isEmpty() and internal_nodes.isEmpty():
            return parents.select("node", col("parent").alias("component"))
        edges = tables.store(_large_star(tables.store(_small_star(edges, parents))))


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    non_parent_edges = edges.join(parents.filter("has_others"), "node").filter(
        col("smaller") != col("parent")
    )
    return (
        _edges(parents, "node", "parent")
        .union(_edges(non_parent_edges, "smaller", "parent"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    parents = edges.groupBy(col("node").alias("smaller")).agg(
        F.min("smaller").alias("parent")
    )
    return _edges(
        edges.join(parents, "smaller", "left"), "node", coalesce("parent", "smaller")
    )


def _edges(df: DataFrame, node_col: str, smaller_col: Column | str) -> DataFrame:
    return df.select(node_col, smaller_col).toDF("node", "smaller")
