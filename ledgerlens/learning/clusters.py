"""Segment accounts by behavior using k-means on their ratio features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.ordering import repartition_deterministically
from ledgerlens.sources.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def fit_kmeans(
    points_df: DataFrame, num_points: int, **params: int | str
) -> KMeansModel:
    """Fit k-means deterministically on ``num_points`` rows with a ``point`` array column."""
    ordered_df = repartition_deterministically(points_df, num_points, ["point"])
    return KMeans(**params).fit(
        ordered_df.withColumn("features", array_to_vector("point"))
    )


def _add_cluster_id_and_distance(assigned_df: DataFrame) -> DataFrame:
    """Add each point's cluster ID (ranked by descending size) and distance to its centroid."""
    coords_df = assigned_df.select(
        "cluster", "weight", F.posexplode("point").alias("axis", "value")
    )
    axis_means_df = coords_df.groupBy("cluster", "axis").agg(
        F.expr("sum(value * weight) / sum(weight) AS mean"),
        F.sum("weight").alias("size"),
    )
    centroids_df = axis_means_df.groupBy("cluster", "size").agg(
        F.expr("sort_array(collect_list(struct(axis, mean))).mean AS centre")
    )
    cluster_id = F.row_number().over(Window.orderBy(F.desc("size"), "cluster")) - 1
    squared_diffs_sql = "zip_with(point, centre, (a, b) -> (a - b) * (a - b))"
    distance_sql = (
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (a, b) -> a + b)) AS distance"
    )
    joined_df = assigned_df.join(
        F.broadcast(centroids_df.withColumn("cluster_id", cluster_id)), "cluster"
    )
    return joined_df.selectExpr("point", "weight", "cluster_id", distance_sql)


def cluster_points(df: DataFrame, num_clusters: int = 8, seed: int = 42) -> DataFrame:
    """Replace each row's ``point`` with its ``cluster_id`` and ``distance`` to the centroid.

    Clusters are non-empty and numbered from 0 by descending size. Points are deduplicated before
    clustering and weighted by their count.
    """
    df = materialize(df)
    points_df, num_points = materialize_with_count(
        df.groupBy("point").agg(F.count("*").alias("weight"))
    )
    k = min(num_clusters, num_points)
    assigned_df = points_df.withColumn("cluster", F.lit(0))
    if k > 1:
        model = fit_kmeans(
            points_df, num_points, k=k, seed=seed, maxIter=50, weightCol="weight"
        )
        model.setPredictionCol("cluster")
        assigned_df = model.transform(
            points_df.withColumn("features", array_to_vector("point"))
        )
    while True:
        distances_df, metrics = materialize_with_metrics(
            _add_cluster_id_and_distance(assigned_df),
            clusters=F.expr("coalesce(max(cluster_id) + 1, 0)"),
        )
        if metrics["clusters"] == k:
            return lookup_join(df, distances_df.drop("weight"), "point").drop("point")
        # k-means left a cluster empty, so reseed it with the point farthest from its centroid.
        outlier = distances_df.orderBy(F.desc("distance"), "point").head().point
        new_cluster = F.when(F.col("point") == F.lit(outlier), metrics["clusters"])
        cluster = new_cluster.otherwise(F.col("cluster_id")).alias("cluster")
        assigned_df = distances_df.select("point", "weight", cluster)
