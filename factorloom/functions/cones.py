"""Partition a vector space into cones so that a search can prune most of it.

Candidates are centred and whitened, which preserves every query's ranking, then bucketed into bands
by norm and assigned to the nearest of a few axes within their band. A cone's maximum norm and
angle bound the inner product of any query with any of its members (Ram and Gray, 2012).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Tolerances that keep the bounds valid despite floating-point error.
ANGLE_MARGIN = 1e-6
SCORE_MARGIN = 1e-9
# Number of vectors compared against all axes at a time.
CHUNK_SIZE = 1024


class Cones(NamedTuple):
    """Cone c has direction ``axes[c]`` and is in band ``bands[c]``; band 0 has the largest norms."""

    center: np.ndarray
    whitening: np.ndarray
    band_floors: np.ndarray
    bands: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cones: int, unit_length: bool) -> Cones:
        """Fit cones of roughly equal size. Each band has twice as many as the previous one."""
        center = np.zeros(sample.shape[1])
        whitening = np.eye(sample.shape[1])
        bands = np.zeros(n_cones, int)
        if not unit_length:
            center = np.median(sample, axis=0)
            unit_vectors = _normalize_rows(sample - center)
            eigenvalues, eigenvectors = np.linalg.eigh(unit_vectors.T @ unit_vectors)
            whitening = eigenvectors / np.sqrt(
                np.maximum(eigenvalues, 1e-4 * max(eigenvalues[-1], 1.0))
            )
            bands = np.log2(np.arange(n_cones) + 1).astype(int)
        points = (sample - center) @ whitening
        points = points[np.argsort(-_row_norms(points), kind="stable")]
        counts = np.bincount(bands)
        band_groups = np.split(points, np.cumsum(counts)[:-1] * len(points) // n_cones)
        min_norms = np.array([_row_norms(group[-1:])[0] for group in band_groups[:-1]])
        axes = np.vstack(
            [
                _spherical_kmeans(_normalize_rows(group), n)
                for group, n in zip(band_groups, counts)
            ]
        )
        return cls(center, whitening, min_norms, bands, axes)

    def place(
        self, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each candidate's assigned cone, whitened norm and angle to the cone's axis."""
        points = (candidates - self.center) @ self.whitening
        norms = _row_norms(points)
        unit_vectors = _normalize_rows(points)
        bands = (norms[:, None] < self.band_floors).sum(1)
        cone_ids = np.empty(len(points), np.int32)
        for band in np.unique(bands):
            band_cones = np.flatnonzero(self.bands == band)
            cone_ids[bands == band] = band_cones[
                _assign_nearest_axis(unit_vectors[bands == band], self.axes[band_cones])
            ]
        return (
            cone_ids,
            norms,
            np.arccos(np.clip((unit_vectors * self.axes[cone_ids]).sum(1), -1, 1)),
        )

    def ceilings(
        self,
        queries: np.ndarray,
        cone_ids: np.ndarray,
        max_norms: np.ndarray,
        max_angles: np.ndarray,
        optimism: float | np.ndarray = 1.0,
    ) -> np.ndarray:
        """Return an upper bound on each query's score in each of the given cones.

        An ``optimism`` below 1 gives a tighter, approximate bound by assuming that members lie
        proportionally closer to the axis.
        """
        transformed = np.linalg.solve(self.whitening, queries.T).T
        cosines = np.clip(_normalize_rows(transformed) @ self.axes.T, -1, 1)
        bisector_dists = np.zeros_like(cosines)
        for band in np.unique(self.bands):
            # A cone's members lie beyond the bisector of its axis and the axis nearest the query.
            band_cosines = cosines[:, self.bands == band]
            axes = self.axes[self.bands == band]
            axis_dists = np.sqrt(
                np.maximum(2 - 2 * axes[band_cosines.argmax(1)] @ axes.T, ANGLE_MARGIN)
            )
            bisector_dists[:, self.bands == band] = (
                band_cosines.max(1, keepdims=True) - band_cosines
            ) / axis_dists
        axis_angles = np.arccos(cosines[:, cone_ids])
        min_angles = np.maximum(
            np.arcsin(np.minimum(bisector_dists[:, cone_ids], 1)),
            axis_angles - max_angles,
        )
        min_angles += (1 - optimism) * (axis_angles - min_angles)
        norm_products = _row_norms(transformed)[:, None] * max_norms
        center_scores = queries @ self.center + SCORE_MARGIN * np.abs(queries) @ np.abs(
            self.center
        )
        max_cosines = np.cos(np.clip(min_angles - ANGLE_MARGIN, 0, np.pi / 2))
        return center_scores[:, None] + norm_products * (max_cosines + SCORE_MARGIN)


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0.0)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_row_norms(vectors), np.finfo(float).tiny)[:, None]


def _assign_nearest_axis(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    chunks = (
        unit_vectors[start : start + CHUNK_SIZE]
        for start in range(0, len(unit_vectors), CHUNK_SIZE)
    )
    return np.concatenate([(chunk @ axes.T).argmax(1) for chunk in chunks])


def _spherical_kmeans(
    unit_vectors: np.ndarray, n_clusters: int, iterations: int = 5
) -> np.ndarray:
    """Return ``n_clusters`` unit-length centroids computed by spherical k-means."""
    centroids = _normalize_rows(
        np.random.default_rng(0).normal(size=(n_clusters, unit_vectors.shape[1]))
    )
    sums = unit_vectors[np.linspace(0, len(unit_vectors) - 1, n_clusters).astype(int)]
    for _ in range(iterations):
        centroids = np.where(
            _row_norms(sums)[:, None] > 0, _normalize_rows(sums), centroids
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, _assign_nearest_axis(unit_vectors, centroids), unit_vectors)
    return centroids
