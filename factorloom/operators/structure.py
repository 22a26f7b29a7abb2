"""Latent factor analysis: singular values, low-rank compression, alignment and clustering."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, when, xxhash64, zip_with

from factorloom.functions.arrays import symmetric_from_triangle, multiply_by_matrix
from factorloom.functions.vectors import build_vector, gram_triangle, norm
from factorloom.model import DEFAULT_SEED, ENTITY_KEYS, SIDES, Model, Side
from factorloom.sources.storage import materialize, create_small_df

log = logging.getLogger(__name__)


def gram_matrices(vectors: DataFrame, rank: int) -> dict[Side, np.ndarray]:
    """Compute U^T U and V^T V from ``(side, entity_id, factors)`` rows. An empty side gives zeros."""
    triangles = dict(
        vectors.groupBy("side").agg(gram_triangle("factors", rank)).collect()
    )
    zeros = [0.0] * (rank * (rank + 1) // 2)
    return {
        side: symmetric_from_triangle(np.array(triangles.get(side.name, zeros)), rank)
        for side in SIDES
    }


def singular_values(model: Model) -> DataFrame:
    """Compute the singular values of the full prediction matrix without materializing it.

    They depend only on the Gram matrices U^T U and V^T V, each of which is one small aggregate.
    """
    rank = model.rank
    user_sqrt, item_sqrt = map(
        _matrix_sqrt, gram_matrices(model.stacked(), rank).values()
    )
    sigma = np.linalg.svd(user_sqrt.T @ item_sqrt, compute_uv=False)
    sigma[sigma <= _tolerance(rank) * sigma[0]] = 0.0
    cum_energy = np.cumsum(sigma**2)
    rows = [
        (
            k + 1,
            float(sigma[k]),
            float(cum_energy[k] / cum_energy[-1]) if cum_energy[-1] else None,
        )
        for k in range(rank)
    ]
    schema = "position int, singular_value double, cumulative_share double"
    return create_small_df(model.users.sparkSession, rows, schema)


def compress(model: Model, rank: int) -> Model:
    """Reduce the model to ``rank`` by truncated SVD, minimizing the change in all predictions."""
    if not 1 <= rank <= model.rank:
        raise ValueError(f"rank must lie between 1 and {model.rank}, not {rank}")
    user_sqrt, item_sqrt = map(
        _matrix_sqrt, gram_matrices(model.stacked(), model.rank).values()
    )
    left, sigma, right = np.linalg.svd(user_sqrt.T @ item_sqrt)
    sqrt_sigma = np.where(
        sigma > _tolerance(model.rank) * sigma[0], np.sqrt(sigma), np.inf
    )
    return Model(
        model.users.withColumn(
            "u", multiply_by_matrix("u", (item_sqrt @ right.T / sqrt_sigma)[:, :rank])
        ),
        model.items.withColumn(
            "v", multiply_by_matrix("v", (user_sqrt @ left / sqrt_sigma)[:, :rank])
        ),
        rank,
    )


def align_model(model: Model, target: Model) -> DataFrame:
    """Align the model's vectors to ``target`` with one rotation or reflection (orthogonal Procrustes).

    Predictions are unchanged. ``drift`` is the remaining distance to the target vector, or null
    for ids missing from ``target``.
    """
    rank = model.rank
    target_vectors = target.stacked().withColumnRenamed("factors", "goal")
    joined = materialize(model.stacked().join(target_vectors, ENTITY_KEYS, "left"))
    cross_products = (
        f"coalesce(sum(factors[{i}] * goal[{{k}}]), 0)" for i in range(rank)
    )
    left, _, right = np.linalg.svd(
        joined.agg(*(build_vector(row, rank) for row in cross_products)).first()
    )
    aligned = joined.withColumn("factors", multiply_by_matrix("factors", left @ right))
    drift = norm(zip_with("factors", "goal", lambda x, y: x - y))
    return aligned.select(*ENTITY_KEYS, "factors", drift.alias("drift"))


def segment_users(
    model: Model, n_segments: int, seed: int = DEFAULT_SEED, max_iter: int = 25
) -> DataFrame:
    """Cluster users with k-means, returning each user's ``segment`` and ``distance`` to its centroid."""
    points = model.users.withColumn("features", array_to_vector("u"))
    if points.isEmpty():
        return model.users.selectExpr("user_id", "0 AS segment", "0D AS distance")
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=max_iter, predictionCol="segment"
    ).fit(points)
    if kmeans.summary.numIter == max_iter:
        log.warning(
            "k-means used all its %d iterations, so segments may still be moving",
            max_iter,
        )
    assignments = materialize(kmeans.transform(points).drop("features"))
    while True:
        centroid = build_vector("avg(u[{k}])", model.rank)
        has_distinct_vectors = F.min(xxhash64("u")) != F.max(xxhash64("u"))
        segments = (
            assignments.groupBy("segment").agg(centroid, has_distinct_vectors).collect()
        )
        schema = "segment int, mean array<double>, varied boolean"
        centroids = broadcast(
            create_small_df(assignments.sparkSession, segments, schema)
        )
        distance = norm(zip_with("u", "mean", lambda x, center: x - center))
        with_distance = assignments.join(centroids, "segment").withColumn(
            "distance", distance
        )
        empty_segments = set(range(n_segments)) - {
            segment for segment, _, _ in segments
        }
        if not empty_segments or not any(
            is_splittable for _, _, is_splittable in segments
        ):
            return with_distance.select("user_id", "segment", "distance")
        # K-means can leave a segment empty; reseed it with the vector farthest from its centroid.
        outlier = with_distance.filter("varied").agg(max_by("u", "distance")).first()[0]
        new_segment = when(col("u") == lit(outlier), min(empty_segments)).otherwise(
            col("segment")
        )
        assignments = assignments.withColumn("segment", new_segment)


def _matrix_sqrt(gram: np.ndarray) -> np.ndarray:
    """Return R such that R R^T equals ``gram``, zeroing eigenvalues that are only numerical noise."""
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    eigenvalues[eigenvalues <= _tolerance(len(gram)) * eigenvalues[-1]] = 0.0
    return scale[:, None] * eigenvectors * np.sqrt(eigenvalues)


def _tolerance(rank: int) -> float:
    return 10 * rank * np.finfo(float).eps
