"""Behavioral segmentation of customers with complaints, using k-means.

Each customer is a point with three complaint shares as features. Most customers have few
complaints, so many points are identical. K-means therefore runs on the distinct points, weighted
by customer count.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, collect_set, expr

from caredesk.feeds import CALLS, SOCIAL
from caredesk.learning.store import LAYER
from caredesk.models.current import read_complaints
from caredesk.storage.scratch import checkpoint
from caredesk.storage.warehouse import Warehouse

NUM_SEGMENTS = 5
SEED = 17
SHARE_CONDITIONS = {
    "call_share": f"channel = '{CALLS.channel}'",
    "social_share": f"channel = '{SOCIAL.channel}'",
    "unresolved_share": "NOT resolved",
}

Point = tuple[float, ...]


def build_behavior_features(complaints: DataFrame) -> DataFrame:
    """Compute each customer's complaint count and call, social and unresolved shares."""
    return (
        complaints.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr("count(1) AS complaints"),
            *(
                expr(f"count_if({cond}) / count(1) AS {name}")
                for name, cond in SHARE_CONDITIONS.items()
            ),
        )
    )


def fit_cluster_centers(points: DataFrame, segments: int = NUM_SEGMENTS) -> list[Point]:
    """Fit cluster centers to distinct points weighted by `customers`, with no empty clusters."""
    sample = points.select(*SHARE_CONDITIONS).take(segments + 1)
    if len(sample) <= segments:
        return sorted(map(tuple, sample))
    vectors = points.withColumn("features", array_to_vector(array(*SHARE_CONDITIONS)))
    model = KMeans(
        k=segments, weightCol="customers", seed=SEED, maxIter=50, tol=1e-3
    ).fit(vectors)
    centers = [tuple(center.tolist()) for center in model.clusterCenters()]
    return reseed_empty_clusters(points, centers, segments)


def reseed_empty_clusters(
    points: DataFrame, centers: list[Point], segments: int
) -> list[Point]:
    """Reseed each empty cluster with the point farthest from its nearest center."""
    while True:
        centers = sorted(centers)
        used_indices = points.select(
            collect_set(nearest_center_index(centers))
        ).first()[0]
        if len(used_indices) == segments:
            return centers
        centers = [centers[index] for index in used_indices]
        farthest_first = points.orderBy(
            array_min(_squared_distances(centers)).desc(), *SHARE_CONDITIONS
        )
        centers.append(tuple(farthest_first.select(*SHARE_CONDITIONS).first()))


def nearest_center_index(centers: list[Point]) -> Column:
    """Return the zero-based index of the center nearest to each row's features."""
    distances = _squared_distances(centers)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def customer_behavior_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster customers by complaint channel mix and unresolved share, and write a summary."""
    customers = checkpoint(build_behavior_features(read_complaints(spark, data_dir)))
    points = checkpoint(
        customers.groupBy(*SHARE_CONDITIONS).agg(expr("count(1) AS customers"))
    )
    cluster_no = nearest_center_index(fit_cluster_centers(points, segments)).alias(
        "cluster_no"
    )
    summary = points.groupBy(cluster_no).agg(
        expr("sum(customers) AS customers"),
        *(
            expr(f"sum({name} * customers) / sum(customers) AS {name}")
            for name in SHARE_CONDITIONS
        ),
    )
    Warehouse.at(spark, warehouse_dir).replace(LAYER, "behavior_clusters", summary)
    return customers.select("*", cluster_no)


def _squared_distances(centers: list[Point]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(SHARE_CONDITIONS, center)
        )
        for center in centers
    )
    return expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")
