"""Long-running jobs that checkpoint their progress and resume after a restart."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from factorloom.model import Model
from factorloom.sources.versions import VersionedStore
from factorloom.training.descent import (
    FitResult,
    IterationMetrics,
    Options,
    StopRule,
    on_convergence,
    train,
)
from factorloom.training.workflows import cross_validate


def train_resumably(
    ratings: DataFrame,
    state_path: str,
    options: Options = Options(),
    start: Model | None = None,
    stop_rule: StopRule = on_convergence,
    pause_after: int | None = None,
    allow_empty: bool = False,
) -> tuple[FitResult, int]:
    """Resume from the last complete checkpoint in ``state_path``; return the fit and resumed step.

    Both vector tables and the history are checkpointed every ``options.save_every`` steps. The
    result matches that of an uninterrupted run. ``pause_after`` stops this call at the given step.
    """
    checkpoints = VersionedStore(ratings.sparkSession, state_path)
    settings = _settings(options, ignoring=("max_iter", "save_every"))
    history, step = [], checkpoints.latest()
    if step is not None:
        _require_matching_settings(checkpoints, step, settings)
        history = [
            IterationMetrics(**entry) for entry in checkpoints.facts(step)["history"]
        ]
        start = Model(
            checkpoints.read("users", step),
            checkpoints.read("items", step),
            options.rank,
        )

    def save_checkpoint(fit: FitResult) -> None:
        steps = fit.run.stop.steps if fit.run.stop else len(fit.run.history)
        entries = [entry._asdict() for entry in fit.run.history[:steps]]
        tables = {"users": fit.model.users, "items": fit.model.items}
        checkpoints.commit(steps, tables, settings=settings, history=entries)

    if pause_after is not None:
        options = replace(options, max_iter=min(pause_after, options.max_iter))
    if len(history) > options.max_iter:
        raise ValueError(
            f"{state_path} is at step {step}, past the limit of {options.max_iter}"
        )
    resume_kwargs = {"history": history, "on_save": save_checkpoint}
    fit = train(
        ratings,
        options,
        start,
        stop_rule=stop_rule,
        allow_empty=allow_empty,
        **resume_kwargs,
    )
    return fit, len(history)


def cross_validate_resumably(
    ratings: DataFrame,
    n_folds: int,
    results_path: str,
    options: Options = Options(),
    start: Model | None = None,
    stop_rule: StopRule = on_convergence,
    folds_per_pass: int = 3,
    pause_after: int | None = None,
) -> DataFrame:
    """Run the folds that have no result in ``results_path`` yet, and return all results so far.

    Folds train in batches of ``folds_per_pass``, and each result is committed once. ``cv_rmse`` is
    null until every fold is complete. ``pause_after`` stops this call after that many folds.
    """
    if min(n_folds, folds_per_pass) < 1:
        raise ValueError("n_folds and folds_per_pass must be at least 1")
    results = VersionedStore(ratings.sparkSession, results_path)
    settings = {"n_folds": n_folds, **_settings(options, ignoring=("save_every",))}
    completed_folds = results.numbers()
    for fold in completed_folds:
        _require_matching_settings(results, fold, settings)
    pending_folds = [fold for fold in range(n_folds) if fold not in completed_folds][
        :pause_after
    ]
    for offset in range(0, len(pending_folds), folds_per_pass):
        folds = pending_folds[offset : offset + folds_per_pass]
        cv_result = cross_validate(ratings, n_folds, options, start, stop_rule, folds)
        summary = cv_result.summary().drop("cv_rmse")
        for fold, run in cv_result.runs.items():
            tables = {"result": summary.filter(col("fold") == fold)}
            results.commit(
                fold, tables, settings=settings, test_rmse=run.history[-1].test_rmse
            )
    fold_rmses = [results.facts(fold)["test_rmse"] for fold in results.numbers()]
    cv_rmse = sum(fold_rmses) / n_folds if len(fold_rmses) == n_folds else None
    return results.read("result").withColumn("cv_rmse", lit(cv_rmse).cast("double"))


def _settings(options: Options, ignoring: tuple[str, ...]) -> dict:
    return {
        name: value for name, value in asdict(options).items() if name not in ignoring
    }


def _require_matching_settings(
    store: VersionedStore, version: int, settings: dict
) -> None:
    saved_settings = store.facts(version)["settings"]
    if saved_settings != settings:
        raise ValueError(
            f"{store.path} was saved under other options: {saved_settings}"
        )
