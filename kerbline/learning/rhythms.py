"""Cluster blocks by daily occupancy profile, such as office, shopping, evening and overnight parking."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import utc_hour
from kerbline.sources.scratch import materialize

HOURS_PER_DAY = 24

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProfileClusters:
    """Each block's cluster assignment and each cluster's centroid (mean occupancy for UTC hours 0 to 23)."""

    blocks: DataFrame
    means: dict[int, list[float]]


def daily_profiles(hourly_df: DataFrame) -> DataFrame:
    """Return the hour-of-day occupancy ``profile`` of each block with observations for all 24 hours."""
    rates_df = hourly_df.groupBy("blockface", utc_hour("hour_start").alias("hour")).agg(
        (F.sum("occupied_seconds") / F.sum("observed_seconds")).alias("rate")
    )
    profile = F.array_sort(F.collect_list(F.struct("hour", "rate")))["rate"]
    return (
        rates_df.groupBy("blockface")
        .agg(profile.alias("profile"))
        .where(F.size("profile") == HOURS_PER_DAY)
    )


def cluster_daily_profiles(
    hourly_df: DataFrame, num_clusters: int = 4, seed: int = 1
) -> ProfileClusters:
    """Run k-means on the block profiles. No cluster is left empty if there are enough distinct profiles."""
    profiles_df = materialize(daily_profiles(hourly_df)).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles_df.isEmpty():
        clustered_df = profiles_df.withColumn("cluster_no", F.lit(0))
    else:
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            predictionCol="cluster_no",
            solver="row",
        )
        clustered_df = kmeans.fit(profiles_df).transform(profiles_df)

    centroids = _cluster_means(clustered_df)
    # K-means may leave a cluster empty; reseed it with the profile farthest from its assigned centroid.
    for empty_cluster in sorted(set(range(num_clusters)) - set(centroids)):
        farthest = (
            clustered_df.where(_squared_distance(centroids) > 1e-18)
            .orderBy(_squared_distance(centroids).desc())
            .first()
        )
        if farthest is None:
            break
        is_farthest = F.col("profile") == F.lit(farthest["profile"])
        clustered_df = clustered_df.withColumn(
            "cluster_no",
            F.when(is_farthest, empty_cluster).otherwise(F.col("cluster_no")),
        )
        centroids = _cluster_means(clustered_df)

    for cluster_no, centroid in sorted(centroids.items()):
        log.info(
            "cluster %d by UTC hour: %s",
            cluster_no,
            " ".join(f"{rate:.2f}" for rate in centroid),
        )
    mean_rate = _array_sum(F.col("profile")) / HOURS_PER_DAY
    distance = _squared_distance(centroids).alias("squared_distance")
    return ProfileClusters(
        clustered_df.select(
            "blockface", mean_rate.alias("mean_rate"), "cluster_no", distance
        ),
        centroids,
    )


def _cluster_means(clustered_df: DataFrame) -> dict[int, list[float]]:
    centroid = F.array(
        *[F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY)]
    )
    return dict(clustered_df.groupBy("cluster_no").agg(centroid).collect())


def _squared_distance(centroids: dict[int, list[float]]) -> Column:
    lookup = F.lit(
        [
            centroids.get(cluster_no, [0.0] * HOURS_PER_DAY)
            for cluster_no in range(max(centroids, default=0) + 1)
        ]
    )
    return _array_sum(
        F.zip_with(
            "profile",
            F.get(lookup, "cluster_no"),
            lambda rate, mean: F.pow(rate - mean, 2),
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
