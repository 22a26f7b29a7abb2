"""User and item biases relative to the global mean rating."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from factorloom.model import ENTITY_KEYS, ITEM, USER
from factorloom.training.matrix import (
    SINGLE_FOLD_SPLIT,
    RatingMatrix,
    assign_single_fold,
)
from factorloom.training.rules import PaddedBatch, Metrics, Sweep


@dataclass(frozen=True)
class _DampedMeanRule:
    mean: float
    damping: float

    split = SINGLE_FOLD_SPLIT
    width = 1

    def gather(self, batch: PaddedBatch) -> np.ndarray:
        residuals = batch.ratings - self.mean - batch.partners[:, :, 0]
        return np.column_stack([(batch.train * residuals).sum(1), batch.train.sum(1)])

    def update(
        self, side: str, vectors: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, Metrics]:
        return sums[:, :1] / (sums[:, 1:] + self.damping), {}


def fit_biases(
    ratings_df: DataFrame, passes: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return ``(side, entity_id, bias, global_mean)`` for every user and item with ratings.

    Each pass sets the item biases and then the user biases to the mean residual after subtracting
    the global mean and the other side's bias. ``damping`` is a pseudo-count that shrinks the biases
    of ids with few ratings towards 0.
    """
    with RatingMatrix(
        assign_single_fold(ratings_df), [SINGLE_FOLD_SPLIT], [1], sides_per_sweep=1
    ) as matrix:
        global_mean = matrix.sizes[SINGLE_FOLD_SPLIT].train_mean
        pass_sweeps = [
            Sweep([_DampedMeanRule(global_mean, damping)], [side])
            for side in (ITEM, USER)
        ]
        initial_df = matrix.entities().withColumn("factors", lit([0.0]))
        biases_df = matrix.result(
            matrix.sweep(initial_df, pass_sweeps * passes), SINGLE_FOLD_SPLIT
        )
    bias = col("factors")[0].alias("bias")
    return biases_df.select(*ENTITY_KEYS, bias, lit(global_mean).alias("global_mean"))
