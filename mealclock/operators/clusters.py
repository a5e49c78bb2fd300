"""K-means segmentation, cluster statistics, centroids and nearest-cluster assignment."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealclock.functions.splits import SEED
from mealclock.functions.vectors import with_compact_vectors
from mealclock.models.coding import spelt_out
from mealclock.models.matrix import laid_out, get_matrix_shape
from mealclock.operators.dbscan import NOISE
from mealclock.operators.lookup import Lookup
from mealclock.operators.nearest_centre import GROUP_SIZE, CentreGroups

N_SEGMENTS = 5

# K-means convergence tolerance: the maximum centroid shift, in feature standard deviations.
_SETTLED_WITHIN = 0.02
_MAX_ITERATIONS = 300


def with_segments(
    rows: DataFrame, n_segments: int = N_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Run k-means on the ``features`` array and add the zero-based cluster id as ``segment``."""
    n_rows, n_features = get_matrix_shape(rows)
    if n_rows == 0:
        return rows.withColumn("segment", F.lit(0))
    points = with_compact_vectors(rows, n_features, "_point")
    k_means = KMeans(
        featuresCol="_point",
        predictionCol="segment",
        k=n_segments,
        maxIter=_MAX_ITERATIONS,
        tol=_SETTLED_WITHIN,
        seed=seed,
    )
    model = k_means.fit(
        laid_out(points.select("order_id", "_point"), n_rows, n_features)
    )
    return model.transform(rows.withColumn("_point", array_to_vector("features"))).drop(
        "_point"
    )


def segment_sizes(segmented: DataFrame) -> DataFrame:
    """Count the rows in each segment as ``segment_size``."""
    return segmented.groupBy("segment").agg(F.count("*").alias("segment_size"))


def summarise_clusters(clustered: DataFrame) -> DataFrame:
    """Return one row with order, cluster and role counts and the RMSE of cluster-mean predictions.

    The RMSE is derived from per-cluster variances, treating all noise as a single cluster.
    """
    roles = {f"n_{role}": F.col("role") == role for role in ("core", "border", "noise")}
    cluster_stats = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("n_orders"),
        F.var_pop("duration").alias("variance"),
        *(F.count_if(has_role).alias(name) for name, has_role in roles.items()),
    )
    return cluster_stats.agg(
        F.count_if(F.col("cluster_id") != NOISE).alias("n_clusters"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_orders", *roles)
        ),
        F.sqrt(F.sum(F.col("variance") * F.col("n_orders")) / F.sum("n_orders")).alias(
            "rmse"
        ),
    )


def cluster_centroids(
    clustered: DataFrame, family_sizes: Sequence[int] = ()
) -> DataFrame:
    """Compute ``n_orders``, ``mean_duration`` and ``centroid`` per cluster, including noise.

    If ``family_sizes`` is given, category codes are one-hot encoded before averaging.
    """

    # Spark falls back to sort-based aggregation for vectors once a task sees 128 groups, so
    # pre-aggregate the wide rows within each batch.
    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster_ids, durations, features in (batch.columns for batch in batches):
            encoded_ids = cluster_ids.dictionary_encode(null_encoding="encode")
            group_indices = encoded_ids.indices.to_numpy()
            counts, sort_order = np.bincount(group_indices), group_indices.argsort(
                kind="stable"
            )
            points = spelt_out(features.take(sort_order), family_sizes)
            sums = [
                group.sum(axis=0, dtype=float)
                for group in np.split(points, counts.cumsum()[:-1])
            ]
            yield pa.record_batch(
                {
                    "cluster_id": encoded_ids.dictionary,
                    "n": counts,
                    "n_timed": np.bincount(
                        group_indices, np.asarray(durations.is_valid())
                    ),
                    "seconds": np.bincount(
                        group_indices, durations.fill_null(0).to_numpy()
                    ),
                    "mean": list(sums / counts[:, None]),
                }
            )

    rows = clustered.select("cluster_id", F.col("duration").cast("double"), "features")
    stats_schema = "n long, n_timed double, seconds double, mean array<double>"
    partials = rows.mapInArrow(
        pre_aggregate, f"cluster_id {rows.dtypes[0][1]}, {stats_schema}"
    )
    centroid = Summarizer.mean(array_to_vector("mean"), F.col("n").cast("double"))
    return partials.groupBy("cluster_id").agg(
        F.sum("n").alias("n_orders"),
        F.try_divide(F.sum("seconds"), F.sum("n_timed")).alias("mean_duration"),
        vector_to_array(centroid).alias("centroid"),
    )


def non_noise_centroids(
    clustered: DataFrame, family_sizes: Sequence[int] = ()
) -> Lookup:
    """Return a lookup of each cluster's centroid and mean duration, excluding noise."""
    members = clustered.where(F.col("cluster_id") != NOISE)
    return Lookup(cluster_centroids(members, family_sizes), ["cluster_id"])


def with_cluster_means(clustered: DataFrame) -> DataFrame:
    """Add each cluster's mean duration as ``cluster_mean``, treating all noise as one cluster."""
    means = clustered.groupBy("cluster_id").agg(F.avg("duration").alias("cluster_mean"))
    return Lookup(means, ["cluster_id"]).attach(clustered)


def with_nearest_cluster(
    rows: DataFrame,
    centroids: Lookup,
    point_col: str = "features",
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Add ``cluster_id``, ``distance`` and ``cluster_mean`` of the centroid nearest ``point_col``.

    Ties go to the lowest id. All three are NULL if there are no centroids or the point is NULL.
    """
    assigned = CentreGroups.of(centroids, "centroid", group_size).attach(
        rows, point_col
    )
    output_cols = {
        "distance": F.col("_distance"),
        "cluster_id": F.col("_centre.cluster_id"),
        "cluster_mean": F.col("_centre.mean_duration"),
    }
    return assigned.withColumns(output_cols).drop("_centre", "_distance")
