"""Cluster beers by taste using k-means on their L2-normalized embeddings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, row_number, zip_with

from maltlens.functions.vectors import length, l2_normalize
from maltlens.operators.matrix import Matrix

_SEED = 1


def cluster_beers(vectors: Matrix, num_clusters: int = 15) -> DataFrame:
    """Return each beer's k-means `cluster` and `distance` to its centroid, after L2 normalization.

    Clusters are numbered from 0 in order of their lowest beer id. Zero vectors get nulls.
    """
    beers = vectors.rows.select(
        col("id").alias("beer_id"), l2_normalize(col("values")).alias("point")
    )
    nonzero_vectors = beers.filter(length(col("point")) > 0)
    if nonzero_vectors.isEmpty():
        null_cols = {
            "cluster": lit(None).cast("int"),
            "distance": lit(None).cast("double"),
        }
        return beers.select("beer_id").withColumns(null_cols)

    points = nonzero_vectors.withColumn("features", array_to_vector(col("point")))
    model = KMeans(k=num_clusters, initSteps=3, maxIter=50, tol=1e-3, seed=_SEED).fit(
        points
    )
    assignments = model.transform(points)
    centroid = array(*(avg(col("point")[dim]) for dim in range(vectors.width)))
    centroids = assignments.groupBy("prediction").agg(
        centroid.alias("mean"), F.min("beer_id").alias("lowest")
    )
    # There is one row per cluster, so the unpartitioned window and the broadcast are both small.
    numbered_centroids = centroids.withColumn(
        "cluster", row_number().over(Window.orderBy("lowest")) - 1
    )
    members = assignments.join(broadcast(numbered_centroids), "prediction").select(
        "beer_id",
        "cluster",
        length(zip_with("point", "mean", lambda a, b: a - b)).alias("distance"),
    )
    return beers.select("beer_id").join(members, "beer_id", "left")
