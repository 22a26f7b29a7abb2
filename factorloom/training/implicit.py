"""Implicit-feedback ALS, which ignores rating values (Hu, Koren and Volinsky, 2008).

Observed user-item pairs have a target of 1 and a higher weight; all other pairs have a target of 0.
Unobserved pairs are never materialized: they enter each vector's least-squares problem through the
other side's Gram matrix.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from factorloom.functions.arrays import solve_ridge
from factorloom.model import DEFAULT_RANK, DEFAULT_SEED, PAIR_KEYS, SIDES, Model
from factorloom.operators.gradients import initial_vector
from factorloom.operators.structure import gram_matrices
from factorloom.training.alternating import Passes
from factorloom.training.matrix import (
    SINGLE_FOLD_SPLIT,
    RatingMatrix,
    SweepMetrics,
    assign_single_fold,
)
from factorloom.training.rules import PaddedBatch, Metrics, Sweep, compute_dot_products

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _ImplicitAlsRule:
    """Solve each vector's least-squares problem. ``others`` is the other side's full Gram matrix."""

    width: int
    confidence: float
    penalty: float
    others: np.ndarray

    split = SINGLE_FOLD_SPLIT

    def gather(self, batch: PaddedBatch) -> np.ndarray:
        observed_partners = batch.partners * batch.train[:, :, None]
        gram = observed_partners.transpose(0, 2, 1) @ batch.partners
        return np.column_stack(
            [batch.train.sum(1), observed_partners.sum(1), gram.reshape(len(gram), -1)]
        )

    def update(
        self, side: str, vectors: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, Metrics]:
        n_pairs, partner_sums, gram = np.hsplit(sums, [1, 1 + self.width])
        gram = self.others + (self.confidence - 1) * gram.reshape(
            -1, self.width, self.width
        )
        vectors = solve_ridge(gram, self.confidence * partner_sums, self.penalty)
        error_terms = vectors * (
            compute_dot_products(gram, vectors) - 2 * self.confidence * partner_sums
        )
        error = error_terms.sum() + self.confidence * n_pairs.sum()
        return vectors, {"gram": vectors.T @ vectors, "error": error}


def fit_implicit(
    pairs: DataFrame,
    rank: int = DEFAULT_RANK,
    confidence: float = 20.0,
    penalty: float = 60.0,
    passes: Passes = Passes(tolerance=0.002),
    seed: int = DEFAULT_SEED,
) -> Model:
    """Fit a model that ranks the observed ``pairs`` above unobserved ones.

    Pairs are deduplicated first. The squared error of an observed pair is weighted ``confidence``
    times as heavily as that of an unobserved pair.
    """
    interactions = assign_single_fold(
        pairs.select(*PAIR_KEYS).distinct().withColumn("rating", lit(1.0))
    )
    with RatingMatrix(
        interactions, [SINGLE_FOLD_SPLIT], [rank], sides_per_sweep=1
    ) as matrix:
        vectors = matrix.save(
            matrix.entities().withColumn("factors", initial_vector(rank, seed))
        )
        grams = gram_matrices(matrix.trained(vectors, SINGLE_FOLD_SPLIT), rank)
        objectives = []
        for pass_number in range(1, passes.at_most + 1):
            for side in SIDES:
                sweep = Sweep(
                    [_ImplicitAlsRule(rank, confidence, penalty, grams[side.other])],
                    [side],
                )
                vectors = matrix.advance(vectors, [sweep])
                metrics = SweepMetrics(vectors).of()
                grams[side] = np.resize(metrics["gram"], (rank, rank))
            objectives.append(
                metrics["error"] + penalty * sum(map(np.trace, grams.values()))
            )
            log.info("pass %d: objective %s", pass_number, objectives[-1])
            if pass_number >= passes.at_least and passes.have_settled(objectives):
                break
        else:
            log.warning("the objective has not settled after %d passes", passes.at_most)
        return Model.from_stacked(matrix.result(vectors, SINGLE_FOLD_SPLIT), rank)
