"""Cluster stores by weekly sales seasonality."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, weekday

from dayshelf.session import run_in_parallel
from dayshelf.storage.scratch import checkpoint

# K-means can converge to a poor local optimum, so run it with several seeds.
NUM_INITIALISATIONS = 4

_WEEKDAYS = range(7)


def weekday_shares(sales: DataFrame) -> DataFrame:
    """Compute ``weekday_shares``: the fraction of each store's sales on each weekday, Monday to Sunday."""
    by_weekday = sales.filter("sales_qty > 0").groupBy(
        "id_store", weekday("target_date").alias("weekday")
    )
    share_exprs = (
        f"double(sum(IF(weekday = {day}, sold, 0))) / double(sum(sold))"
        for day in _WEEKDAYS
    )
    return (
        by_weekday.agg(F.sum("sales_qty").alias("sold"))
        .groupBy("id_store")
        .agg(expr(f"array({', '.join(share_exprs)}) AS weekday_shares"))
    )


def cluster_stores(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign stores to at most ``num_clusters`` clusters, adding ``cluster_no`` and ``distance`` to the centroid."""
    profiles = checkpoint(profiles)
    if len(profiles.select("weekday_shares").distinct().take(2)) < 2:
        # K-means fails with fewer than two distinct points.
        return profiles.selectExpr("*", "0 AS cluster_no", "0D AS distance")
    feature_df = profiles.withColumn("features", array_to_vector("weekday_shares"))
    estimators = (
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-6, predictionCol="cluster_no"
        )
        for seed in range(NUM_INITIALISATIONS)
    )
    models = run_in_parallel(
        profiles.sparkSession,
        *(partial(estimator.fit, feature_df) for estimator in estimators),
    )
    clustered = (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(feature_df)
        .drop("features")
    )
    centroid = array(*(expr(f"avg(weekday_shares[{day}])") for day in _WEEKDAYS))
    centroids = clustered.groupBy("cluster_no").agg(centroid.alias("mean"))
    squared_dist = " + ".join(
        f"pow(weekday_shares[{day}] - mean[{day}], 2)" for day in _WEEKDAYS
    )
    # There is one centroid per cluster, so the broadcast has at most ``num_clusters`` rows.
    return clustered.join(broadcast(centroids), "cluster_no").selectExpr(
        *clustered.columns, f"sqrt({squared_dist}) AS distance"
    )
