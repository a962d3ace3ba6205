"""Basket segmentation by k-means clustering of the basket features.

A single k-means run often converges to a poor local minimum, and restarts on the full dataset are
expensive. Baskets are therefore pre-clustered into many small clusters, the restarts run on those
centroids, and the best result is refined on the full dataset.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    nullif,
)
from pyspark.sql.types import IntegerType

from pannier.functions.arrays import to_matrix
from pannier.functions.vectors import squared_distance, vector_mean
from pannier.session import checkpoint, create_local_df
from pannier.settings import SEED

_CLUSTERS_PER_SEGMENT = 10
_RESTARTS = 100
_PARTITION_ROWS = 500_000
_MIN_PARTITIONS = 8
# Refinement stops when at most this fraction of baskets would be reassigned to a closer centroid.
_REASSIGNMENT_TOLERANCE = 0.01
MAX_REFINEMENTS = 100
_CENTROID_SCHEMA = "segment int, n_baskets bigint, centre array<double>"


def segment_baskets(
    baskets: DataFrame, n_segments: int, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return assignments `(basket_key, segment, squared_distance)` and centroids `(segment, n_baskets, centre)`."""
    baskets = checkpoint(baskets)
    segment_col, centroid_rows = lit(0), []
    if n_baskets := baskets.count():
        points, weights = _precluster(
            baskets, n_baskets, _CLUSTERS_PER_SEGMENT * n_segments, seed
        )
        segment_col, centroid_rows = _refine_centroids(
            baskets, n_baskets, _fit_centroids(points, weights, n_segments, seed)
        )

    centroids = create_local_df(baskets.sparkSession, centroid_rows, _CENTROID_SCHEMA)
    assignments = baskets.withColumn("segment", segment_col).join(
        broadcast(centroids), "segment", "left"
    )
    distance = squared_distance("features", "centre").alias("squared_distance")
    return assignments.select("basket_key", "segment", distance), centroids


def _precluster(
    baskets: DataFrame, n_baskets: int, n_clusters: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids and sizes of up to `n_clusters` approximate clusters."""
    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    points = (
        baskets.repartition(
            max(_MIN_PARTITIONS, n_baskets // _PARTITION_ROWS), "basket_key"
        )
        .sortWithinPartitions("basket_key")
        .select(array_to_vector("features").alias("features"))
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=2).fit(points)
    centroids = np.array(model.clusterCenters())
    return centroids, np.array(model.summary.clusterSizes[: len(centroids)], float)


def _fit_centroids(
    points: np.ndarray, weights: np.ndarray, n_centroids: int, seed: int
) -> np.ndarray:
    """Run weighted k-means++ with restarts on a small set of points and return the lowest-cost centroids."""
    rng = np.random.default_rng(seed)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return weights * _squared_distances(points, centroids).min(axis=1)

    def run_kmeans() -> np.ndarray:
        centroids = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centroids) < n_centroids:
            sampling_weights = (
                compute_costs(centroids) if compute_costs(centroids).any() else weights
            )
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        for _ in range(10):
            membership = weights * (
                _squared_distances(points, centroids).argmin(axis=1)
                == np.arange(n_centroids)[:, None]
            )
            cluster_sizes = membership.sum(axis=1, keepdims=True)
            np.divide(
                membership @ points,
                cluster_sizes,
                out=centroids,
                where=cluster_sizes > 0,
            )
        return centroids

    # Compare costs as float32 so floating-point noise does not change which restart is selected between runs.
    return min(
        (run_kmeans() for _ in range(_RESTARTS)),
        key=lambda centroids: np.float32(compute_costs(centroids).sum()),
    )


def _refine_centroids(
    baskets: DataFrame, n_baskets: int, centroids: np.ndarray
) -> tuple[Column, list[tuple]]:
    """Run Lloyd's algorithm and return the segment assignment column and its `_CENTROID_SCHEMA` rows."""
    prev_segment_col = lit(-1)
    prev_centroid_rows = []
    for _ in range(MAX_REFINEMENTS):
        segment_col = _nearest_centroid(centroids.copy())
        segment_stats = (
            baskets.select(
                "features",
                segment_col.alias("segment"),
                prev_segment_col.alias("previous"),
            )
            .groupBy("segment")
            .agg(
                count("*").alias("n_baskets"),
                vector_mean("features", centroids.shape[1]).alias("centre"),
                nullif(F.max("features"), F.min("features")).alias("outermost"),
                count_if(col("segment") != col("previous")).alias("n_moved"),
            )
            .collect()
        )
        empty_segments = sorted(
            set(range(len(centroids))) - {row.segment for row in segment_stats}
        )
        reseed_vectors = [
            row.outermost for row in sorted(segment_stats) if row.outermost is not None
        ]
        is_segment_count_stable = len(prev_centroid_rows) == len(
            segment_stats
        ) and not (empty_segments and reseed_vectors)
        has_converged = (
            sum(row.n_moved for row in segment_stats)
            <= _REASSIGNMENT_TOLERANCE * n_baskets
        )
        if is_segment_count_stable and has_converged:
            return prev_segment_col, prev_centroid_rows

        prev_segment_col = segment_col
        prev_centroid_rows = [row[:3] for row in segment_stats]
        for row in segment_stats:
            centroids[row.segment] = row.centre
        for index, vector in zip(empty_segments, reseed_vectors):
            centroids[index] = vector
    raise RuntimeError(f"The segments did not converge in {MAX_REFINEMENTS} steps")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    @arrow_udf(IntegerType())
    def find_nearest(features: pa.Array) -> pa.Array:
        return pa.array(
            _squared_distances(
                to_matrix(features, centroids.shape[1]), centroids
            ).argmin(axis=1),
            pa.int32(),
        )

    return find_nearest("features")


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
