"""Cross-validation and full-dataset training workflows for rating DataFrames and text files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from factorloom.model import Model
from factorloom.operators.ratings import Split
from factorloom.sources import model_store, rating_text
from factorloom.sources.storage import create_small_df
from factorloom.training.descent import (
    ITERATION_SCHEMA,
    FitResult,
    Options,
    TrialRun,
    StopRule,
    Trial,
    on_convergence,
    run_trials,
    train,
)
from factorloom.training.matrix import MAX_FOLDS, assign_single_fold

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrossValidationResult:
    """Cross-validation results, with one training run per held-out fold."""

    spark: SparkSession
    runs: dict[int, TrialRun]

    @property
    def cv_rmse(self) -> float:
        """The mean final test RMSE across folds, weighted equally regardless of fold size."""
        return fmean(run.history[-1].test_rmse for run in self.runs.values())

    def summary(self) -> DataFrame:
        """Return one row per fold with its dataset sizes, final test RMSE and stop reason."""
        rows = (
            (fold, run.sizes.n_train, run.n_test, run.sizes.n_users, run.sizes.n_items)
            + (run.history[-1].test_rmse, self.cv_rmse, run.stop.reason)
            for fold, run in self.runs.items()
        )
        size_fields = "fold int, n_train long, n_test long, n_users long, n_items long"
        schema = f"{size_fields}, test_rmse double, cv_rmse double, stop_reason string"
        return create_small_df(self.spark, rows, schema)

    def history(self) -> DataFrame:
        """Return the training history, with one row per fold and iteration."""
        rows = (
            (fold, *entry, self.cv_rmse)
            for fold, run in self.runs.items()
            for entry in run.history
        )
        return create_small_df(
            self.spark, rows, f"fold int, {ITERATION_SCHEMA}, cv_rmse double"
        )


def cross_validate(
    ratings: DataFrame,
    n_folds: int,
    options: Options = Options(),
    initial_model: Model | None = None,
    stop_rule: StopRule = on_convergence,
    folds: Sequence[int] | None = None,
) -> CrossValidationResult:
    """Hold out each fold (or each of ``folds``) and train a new model on the remaining folds.

    The models are trained together in shared passes over the data. If ``n_folds`` is 1, that fold
    is used as both the training and test set.
    """
    if n_folds < 1:
        raise ValueError(f"n_folds must be at least 1, not {n_folds}")
    ratings = ratings.filter(col("fold").between(0, n_folds - 1))
    folds = list(range(n_folds) if folds is None else folds)
    runs = {}
    for offset in range(0, len(folds), MAX_FOLDS - 1):
        held_out = folds[offset : offset + MAX_FOLDS - 1]
        # Merge folds not held out in this batch into fold 0, so n_folds can exceed MAX_FOLDS.
        remapped_df = ratings.withColumn(
            "fold", array_position(lit(held_out), col("fold"))
        )
        trials = []
        for index, fold in enumerate(held_out, 1):
            split = (
                Split.holding_out(index, len(held_out) + 1)
                if n_folds > 1
                else Split((1,), (1,))
            )
            trials.append(Trial(split, options, f"fold {fold}"))
        runs.update(
            zip(held_out, run_trials(remapped_df, trials, initial_model, stop_rule))
        )
    return CrossValidationResult(ratings.sparkSession, runs)


def cross_validate_text(
    spark: SparkSession,
    folder: str,
    n_folds: int,
    options: Options = Options(),
    rejects_path: str | None = None,
    strict: bool = False,
    stop_rule: StopRule = on_convergence,
) -> CrossValidationResult:
    """Cross-validate on the text files in ``<folder>/fold0`` to ``<folder>/fold<n_folds - 1>``.

    Invalid lines are written to ``rejects_path``. They fail the job if no path is given or if
    ``strict`` is set.
    """
    read_options = {"rejects_path": rejects_path, "strict": strict, "finite_only": True}
    ratings = rating_text.read_folds(spark, folder, n_folds, **read_options)
    result = cross_validate(ratings, n_folds, options, stop_rule=stop_rule)
    log.info("mean test RMSE over %d folds: %s", n_folds, result.cv_rmse)
    return result


def fit_text(
    spark: SparkSession,
    path: str,
    prefix: str,
    options: Options = Options(),
    rejects_path: str | None = None,
    strict: bool = False,
    file_format: str = "parquet",
) -> FitResult:
    """Train on the text files at ``path`` and save the model as ``<prefix>_U`` and ``<prefix>_V``.

    The history's ``test_rmse`` is the training error. Invalid lines are handled as in
    ``cross_validate_text``. The job fails before training if the output already exists.
    """
    model_store.require_unused(spark, prefix)
    read_options = {"rejects_path": rejects_path, "strict": strict, "finite_only": True}
    ratings = assign_single_fold(rating_text.read_ratings(spark, path, **read_options))
    result = train(ratings, options, split=Split.holding_out(0, n_folds=1))
    model_store.save_model(result.model, prefix, file_format)
    return result
