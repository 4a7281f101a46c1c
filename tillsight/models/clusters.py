"""K-means customer clustering, used to cross-check the rule-based RFM segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillsight.functions.numbers import as_double, mean
from tillsight.models.scaling import standardise
from tillsight.models.splits import SEED
from tillsight.operators.rfm import MEASURES
from tillsight.sources.scratch import materialize

# Clustering has converged once at most this share of customers would still change cluster.
MAX_MISASSIGNED_SHARE = 0.005

# Tolerance and initialisation steps per attempt. The first is fast and almost always sufficient.
_KMEANS_ATTEMPTS = ((0.005, 2), (0.0, 8), (0.0, 16), (0.0, 32))


def _compute_centroids(assignments: DataFrame) -> list[Row]:
    """Return the size and centroid of each non-empty cluster, by descending mean monetary value."""
    centroids = assignments.groupBy("prediction").agg(
        F.count("*").alias("size"),
        mean("monetary").alias("worth"),
        F.array(*(F.avg(F.col("point")[axis]) for axis in range(len(MEASURES)))).alias(
            "point"
        ),
    )
    return sorted(
        centroids.collect(), key=lambda centroid: (-centroid.worth, centroid.point)
    )


def _misassigned_share(assignments: DataFrame, centroids: list[Row]) -> float:
    """Return the share of customers closer to another cluster's centroid than to their own."""
    distances = {
        centroid.prediction: sum(
            (F.col("point")[i] - x) ** 2 for i, x in enumerate(centroid.point)
        )
        for centroid in centroids
    }
    assigned_distance = F.coalesce(
        *(
            F.when(F.col("prediction") == k, distance)
            for k, distance in distances.items()
        )
    )
    n_misassigned = assignments.filter(
        F.array_min(F.array(*distances.values())) < assigned_distance
    ).count()
    return n_misassigned / sum(centroid.size for centroid in centroids)


def rfm_clusters(buyers: DataFrame, n_clusters: int = 6, seed: int = SEED) -> DataFrame:
    """Return each buyer's RFM measures and k-means ``cluster``.

    Clusters are numbered from 1 by descending mean monetary value. Features are log-transformed and
    standardised so that a few very large accounts do not dominate the clustering.
    """
    buyers = materialize(buyers.select("customer_id", *MEASURES))
    if buyers.isEmpty():
        return buyers.withColumn("cluster", F.lit(1))
    log_features = {
        name: F.log1p(F.greatest(as_double(name), F.lit(0.0))) for name in MEASURES
    }
    scaled_features, _ = standardise(buyers, log_features)
    points = buyers.withColumn("point", scaled_features).withColumn(
        "features", array_to_vector("point")
    )

    # The default solver fails on a table whose only point is the origin.
    kmeans = KMeans(k=n_clusters, solver="row", maxIter=300)
    for attempt, (tolerance, init_steps) in enumerate(_KMEANS_ATTEMPTS):
        kmeans.setParams(tol=tolerance, initSteps=init_steps, seed=seed + attempt)
        assignments = kmeans.fit(points).transform(points)
        centroids = _compute_centroids(assignments)
        has_enough_clusters = len(centroids) == n_clusters or (
            len(centroids) == points.select("point").distinct().count()
        )
        if (
            has_enough_clusters
            and _misassigned_share(assignments, centroids) <= MAX_MISASSIGNED_SHARE
        ):
            ranked_ids = F.lit([centroid.prediction for centroid in centroids])
            cluster_rank = F.array_position(ranked_ids, F.col("prediction")).cast("int")
            return assignments.select(*buyers.columns, cluster_rank.alias("cluster"))
    raise RuntimeError(
        f"k-means found no settled partition in {len(_KMEANS_ATTEMPTS)} attempts"
    )
