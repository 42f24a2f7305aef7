"""Cluster teams by playing style using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.concurrency import map_concurrently
from courtcast.schemas import AVERAGE_COLUMNS, SEED

STYLE_GROUPS = 8


def cluster_team_styles(
    styles: DataFrame,
    num_clusters: int = STYLE_GROUPS,
    starts: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Return the `style_group` and `distance` to its centroid per team in `team_style_vectors`.

    k-means can converge to a poor local optimum, so the lowest-cost model of `starts` runs is used.
    """
    if styles.isEmpty():
        return styles.selectExpr("team", "0 AS style_group", "0D AS distance")

    points = styles.withColumn("features", array_to_vector("style"))

    def fit_kmeans(run_no: int) -> KMeansModel:
        return KMeans(
            predictionCol="style_group",
            k=num_clusters,
            maxIter=50,
            tol=0.02,
            # MLlib's block solver fails when there are fewer distinct styles than clusters.
            solver="row",
            seed=seed + run_no,
        ).fit(points)

    models = map_concurrently(styles.sparkSession, fit_kmeans, range(starts))
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    dims = range(len(AVERAGE_COLUMNS))
    centroids = clustered.groupBy("style_group").agg(
        F.array(*(F.avg(F.col("style")[dim]) for dim in dims)).alias("mean_style")
    )
    distance = F.sqrt(
        sum((F.col("style")[dim] - F.col("mean_style")[dim]) ** 2 for dim in dims)
    )
    # `centroids` has one row per cluster, so it is safe to broadcast.
    return clustered.join(F.broadcast(centroids), "style_group").select(
        "team", "style_group", distance.alias("distance")
    )
