"""Cluster images into usage types by their distribution of findings."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from sectorsift.common.scratch import checkpoint, checkpoint_with_metrics

SHARES = {
    "raw_email_share": "artifact_class = 'email' AND recursion_prefix = ''",
    "nested_email_share": "artifact_class = 'email' AND recursion_prefix != ''",
    "zip_share": "artifact_class = 'zip'",
    "gzip_share": "artifact_class = 'gzip'",
}

_MICROCLUSTERS_PER_CLUSTER = 16
_PROFILES_PER_TASK = 20_000
_N_STARTS = 50
_N_STEPS = 10

Points = list[list[float]]


def cluster_images(findings: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each image's finding shares, k-means cluster and `distance` to the cluster centroid.

    A single k-means run often converges to a poor local optimum, and each run takes many passes over the data.
    Spark therefore reduces the profiles to a few dozen microclusters once, and the restarts run on their
    centroids on the driver. Clusters are numbered in order of their minimum path. No cluster is empty, so
    there are fewer than `n_clusters` only if there are fewer distinct profiles.
    """
    shares = [
        expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in SHARES.items()
    ]
    images = findings.filter("artifact_class != 'error'").groupBy("path").agg(*shares)
    images = checkpoint(images.withColumn("profile", array(*SHARES)))
    profiles = images.groupBy("profile").agg(
        count("*").alias("weight"), F.min("path").alias("path")
    )
    profiles, metrics = checkpoint_with_metrics(profiles, n_profiles=count("*"))
    if not metrics["n_profiles"]:
        return images.selectExpr("path", *SHARES, "0 AS cluster_no", "0D AS distance")

    # K-means initialization samples by row position, so reproducibility needs deterministic partitioning and order.
    partitioned = profiles.repartition(
        metrics["n_profiles"] // _PROFILES_PER_TASK + 1, "profile"
    )
    centroids, anchors = _select_best_centroids(
        _build_microclusters(partitioned.sortWithinPartitions("profile"), n_clusters),
        n_clusters,
    )
    distances = f"transform({_array_literal_sql(centroids)}, centre -> {_euclidean_distance_sql('centre')})"
    anchor_position = (
        f"nullif(array_position({_array_literal_sql(anchors)}, profile), 0)"
    )
    assigned_group = f"coalesce({anchor_position}, array_position({distances}, array_min({distances})))"
    clusters = _summarize_groups(profiles.withColumn("group", expr(assigned_group)))

    group_to_cluster = ", ".join(
        f"{cluster.group}L, {cluster_no}" for cluster_no, cluster in enumerate(clusters)
    )
    cluster_mean = (
        f"{_array_literal_sql([cluster.mean for cluster in clusters])}[cluster_no]"
    )
    clustered = images.withColumn(
        "cluster_no", expr(f"map({group_to_cluster})[{assigned_group}]")
    )
    return clustered.withColumn(
        "distance", expr(_euclidean_distance_sql(cluster_mean))
    ).drop("profile")


def _build_microclusters(profiles: DataFrame, n_clusters: int) -> list[Row]:
    n_microclusters = _MICROCLUSTERS_PER_CLUSTER * n_clusters
    # The block solver fails when there are fewer profiles than microclusters.
    kmeans = KMeans(
        k=n_microclusters,
        maxIter=3,
        solver="row",
        weightCol="weight",
        predictionCol="group",
        seed=0,
    )
    groups = _summarize_groups(
        kmeans.fit(
            profiles.withColumn("features", array_to_vector("profile"))
        ).summary.predictions
    )
    if len(groups) < n_clusters:
        # Initialization can miss profiles that are very close to others.
        singletons = _summarize_groups(
            profiles.orderBy("path").limit(n_clusters).withColumn("group", col("path"))
        )
        groups += [
            row
            for row in singletons
            if all(row.commonest != group.commonest for group in groups)
        ]
    return groups


def _summarize_groups(grouped_profiles: DataFrame) -> list[Row]:
    """Collect each group's weight, mean and most frequent profile, sorted by minimum path. Assumes few groups."""
    mean = ", ".join(
        f"sum(profile[{index}] * weight) / sum(weight)" for index in range(len(SHARES))
    )
    groups = grouped_profiles.groupBy("group").agg(
        F.min("path").alias("path"),
        F.sum("weight").alias("weight"),
        expr(f"array({mean}) AS mean"),
        expr("max(struct(weight, profile)).profile AS commonest"),
    )
    return sorted(groups.collect(), key=lambda group: group.path)


def _select_best_centroids(groups: list[Row], n_clusters: int) -> tuple[Points, Points]:
    """Return the lowest-cost restart's centroids, each with an anchor profile that keeps its cluster non-empty."""
    points = np.array([group.mean for group in groups])
    weights = np.array([group.weight for group in groups])
    rng, runs = np.random.default_rng(0), []
    for _ in range(_N_STARTS):
        centroids = rng.permutation(points)[:n_clusters]
        for _ in range(_N_STEPS):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [
                    np.average(points, 0, weights * (labels == label))
                    for label in set(labels)
                ]
            )
        nearest = [
            np.where(labels == label, sq_distances[:, label], np.inf).argmin()
            for label in set(labels)
        ]
        runs.append(
            (
                weights @ sq_distances.min(axis=1),
                centroids.tolist(),
                [groups[i].commonest for i in nearest],
            )
        )
    return min(runs)[1:]


def _euclidean_distance_sql(centroid: str) -> str:
    return f"sqrt({' + '.join(f'pow(profile[{index}] - {centroid}[{index}], 2)' for index in range(len(SHARES)))})"


def _array_literal_sql(points: Points) -> str:
    rows = (", ".join(f"{value!r}D" for value in point) for point in points)
    return f"array({', '.join(f'array({row})' for row in rows)})"
