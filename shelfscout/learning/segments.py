"""Cluster products by rating, volume and price, as an alternative to fixed quadrants."""

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.sources.scratch import materialize

logger = logging.getLogger(__name__)

FEATURES = ["stars", "volume", "price"]

# Initial centres come from the best of several k-means runs on a deterministic sample of this many distinct points.
INIT_SAMPLE_SIZE = 4096
INIT_RUNS = 8
# Stop iterating once at most this fraction of products would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.005
MAX_ITERATIONS = 100

# Floating-point sums depend on summation order in their last digits. Rounding keeps results reproducible.
_DECIMAL_PLACES = 7


def product_clusters(staged: DataFrame, clusters: int = 5, seed: int = 7) -> DataFrame:
    """Run k-means on the three standardised features and return (product_id, cluster_id, centre_distance).

    Each Lloyd iteration updates the centres with one aggregation over all products. The result is deterministic.
    """
    points = _standardise(materialize(_build_features(staged), "segment-features"))
    centres = _init_centroids(points, clusters, seed)
    for _ in range(MAX_ITERATIONS):
        assigned = points.withColumn("cluster_id", _nearest_centroid(centres))
        means_by_id = {
            cluster: mean
            for cluster, *mean in assigned.groupBy("cluster_id")
            .avg(*FEATURES)
            .collect()
        }
        means = np.array(
            [means_by_id.get(cluster, centre) for cluster, centre in enumerate(centres)]
        )
        centres = means.round(_DECIMAL_PLACES)
        (reassign_rate,) = assigned.agg(
            F.avg((F.col("cluster_id") != _nearest_centroid(centres)).cast("double"))
        ).first()
        if (reassign_rate or 0) <= CONVERGENCE_TOLERANCE:
            break
    else:
        logger.warning(
            "After %d passes, %.1f%% of the products have a nearer centre",
            MAX_ITERATIONS,
            100 * reassign_rate,
        )
    distance = F.sqrt(_squared_distances(means)[F.col("cluster_id")])
    return assigned.select(
        "product_id", "cluster_id", distance.alias("centre_distance")
    )


def _build_features(staged: DataFrame) -> DataFrame:
    """Build features for valid products. Counts and prices are log-scaled because they span orders of magnitude."""
    return (
        staged.filter("product_id IS NOT NULL AND rating > 0 AND rating <= 5")
        .filter("rating_count >= 0 AND discounted_price_usd >= 0")
        .select(
            "product_id",
            F.col("rating").cast("double").alias("stars"),
            F.log1p("rating_count").alias("volume"),
            F.log1p("discounted_price_usd").alias("price"),
        )
    )


def _standardise(points: DataFrame) -> DataFrame:
    """Convert each feature to a z-score. Constant features become 0."""
    stats = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    ]
    for name, (mean, stddev, has_variance) in zip(
        FEATURES, points.agg(*stats).first(), strict=True
    ):
        points = points.withColumn(
            name, (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        )
    return points


def _init_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    point_counts = points.groupBy(
        *[F.round(name, _DECIMAL_PLACES).alias(name) for name in FEATURES]
    ).count()
    shuffled = point_counts.orderBy(
        F.xxhash64(F.lit(seed), *[F.round(name, 3) for name in FEATURES]), *FEATURES
    )
    sample = np.array(
        shuffled.limit(INIT_SAMPLE_SIZE).collect() or [[0.0] * len(FEATURES) + [1]]
    )
    if len(sample) <= clusters:
        return sample[:, :-1]
    rng = np.random.default_rng(seed)
    runs = [
        _k_means(sample[:, :-1], sample[:, -1], clusters, rng) for _ in range(INIT_RUNS)
    ]
    return min(runs, key=lambda run: run[0])[1].round(_DECIMAL_PLACES)


def _k_means(
    sample: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> tuple:
    """Run weighted k-means once with k-means++ initialisation and return (cost, centres)."""

    def pairwise_sq_dists(centres: np.ndarray) -> np.ndarray:
        return ((sample[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = np.empty((0, sample.shape[1])), weights
    for _ in range(clusters):
        centres = np.vstack(
            [centres, rng.choice(sample, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * pairwise_sq_dists(centres).min(axis=1)
    cost = math.inf
    while (
        new_cost := weights @ (sq_dists := pairwise_sq_dists(centres)).min(axis=1)
    ) < cost * (1 - 1e-5):
        cost, labels = new_cost, sq_dists.argmin(axis=1)
        for cluster in np.unique(labels):
            centres[cluster] = np.average(
                sample[labels == cluster], axis=0, weights=weights[labels == cluster]
            )
    return new_cost, centres


def _nearest_centroid(centres: np.ndarray) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(centres: np.ndarray) -> Column:
    """Return an array column with the point's squared distance to each centre."""

    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (F.col(name) - value) ** 2
            for name, value in zip(FEATURES, centre, strict=True)
        )

    return F.array(*map(squared_distance, centres.tolist()))
