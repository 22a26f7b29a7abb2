"""Jobs that train a model. Progress is logged under ``factorloom.training``."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from factorloom.model import DEFAULT_RANK, ENTITY_KEYS, Penalty
from factorloom.operators.gradients import initial_vector
from factorloom.operators.ratings import Split, in_folds
from factorloom.plans.settings import HOLD_OUT, N_FOLDS, PENALTY, resolve_output_dir
from factorloom.sources.model_store import load_model, require_unused, save_model
from factorloom.sources.rating_text import unpack_folds
from factorloom.sources.storage import create_small_df
from factorloom.sources.tables import TableCatalog
from factorloom.sources.versions import VersionedStore
from factorloom.training import alternating, backtracking, descent, resumable, workflows
from factorloom.training.biases import fit_biases
from factorloom.training.descent import ITERATION_SCHEMA, Options, Trial, on_max_iter
from factorloom.training.implicit import fit_implicit
from factorloom.training.matrix import SINGLE_FOLD_SPLIT, assign_single_fold
from factorloom.training.spectral import spectral_vectors

# Default options, with the gain capped so that a shared account cannot cause divergence.
FROM_SCRATCH_OPTIONS = Options(scaling="busiest")
# Options for warm-starting from the stored model.
WARM_START_OPTIONS = replace(FROM_SCRATCH_OPTIONS, penalty=PENALTY)
# Small step size and strong regularization, for large datasets.
REGULARIZED_OPTIONS = replace(
    FROM_SCRATCH_OPTIONS, gain=0.0001, penalty=Penalty(400.0, 400.0)
)

TRAIN_ONLY_SPLIT = Split(HOLD_OUT.train)


def cross_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Cross-validate on the per-fold rating text and return the prediction error for each fold."""
    result = _cross_validate_lines(
        spark, data_dir, out_dir, FROM_SCRATCH_OPTIONS, strict=strict
    )
    return result.summary().drop("stop_reason")


def cross_validate_regularized(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Cross-validate a strongly regularized rank-20 model; return a row per fold and iteration."""
    options = replace(REGULARIZED_OPTIONS, rank=20)
    settings = {"strict": strict, "stop_rule": on_max_iter}
    history = _cross_validate_lines(
        spark, data_dir, out_dir, options, **settings
    ).history()
    return history.select(
        "fold", "iteration", "step_size", "objective", "test_rmse", "cv_rmse"
    )


def _cross_validate_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    options: Options,
    **settings,
) -> workflows.CrossValidationResult:
    """Cross-validate and write the ``rejected`` lines, ``summary`` and ``history`` with timings."""
    out = resolve_output_dir(spark, out_dir, "cross-validation")
    unpack_folds(
        TableCatalog(spark, data_dir).read("rating_lines"), f"{out}/text", N_FOLDS
    )
    result = workflows.cross_validate_text(
        spark, f"{out}/text", N_FOLDS, options, f"{out}/rejected", **settings
    )
    result.summary().coalesce(1).write.parquet(f"{out}/summary")
    result.history().coalesce(1).write.parquet(f"{out}/history")
    return result


def cross_validate_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate from the stored model in two runs; the second skips completed folds."""
    catalog = TableCatalog(spark, data_dir)
    results_dir = resolve_output_dir(spark, out_dir, "fold-results")
    cv_args = (
        catalog.usable_ratings(),
        N_FOLDS,
        results_dir,
        replace(WARM_START_OPTIONS, max_iter=10),
        catalog.model(),
    )
    resumable.cross_validate_resumably(*cv_args, on_max_iter, pause_after=2)
    fold_results = resumable.cross_validate_resumably(*cv_args, on_max_iter)
    return fold_results.select("fold", "n_train", "n_test", "test_rmse", "cv_rmse")


def fit_full(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Train on all rating text and return the initial and final factor vectors.

    Writes ``model_U``, ``model_V``, the ``rejected`` lines and the ``history`` with timings.
    """
    out = resolve_output_dir(spark, out_dir, "full-fit")
    options = FROM_SCRATCH_OPTIONS
    TableCatalog(spark, data_dir).read("rating_lines").select("line").write.text(
        f"{out}/text"
    )
    validation_options = {"rejects_path": f"{out}/rejected", "strict": strict}
    result = workflows.fit_text(
        spark, f"{out}/text", f"{out}/model", options, **validation_options
    )
    _write_history(spark, result.run, out)
    initial_factors = initial_vector(options.rank, options.seed).alias("start")
    train_rmse = lit(result.run.history[-1].test_rmse).alias("train_rmse")
    return (
        load_model(spark, f"{out}/model")
        .stacked()
        .select(*ENTITY_KEYS, initial_factors, "factors", train_rmse)
    )


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full rating history with random initialization and the default options."""
    return descent.train(
        TableCatalog(spark, data_dir).usable_ratings(), FROM_SCRATCH_OPTIONS
    ).model.stacked()


def train_warm_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the stored model for 20 more iterations and save it as ``model_U`` and ``model_V``."""
    prefix = f"{resolve_output_dir(spark, out_dir, 'warm-start')}/model"
    require_unused(spark, prefix)
    save_model(
        _train_from_stored_model(
            spark, data_dir, WARM_START_OPTIONS, stop_rule=on_max_iter
        ).model,
        prefix,
    )
    return load_model(spark, prefix).stacked()


def training_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the objective and the held-out error for each of 20 iterations.

    The written ``history`` also includes the elapsed time at each iteration.
    """
    run = _run_trial_from_stored_model(
        spark, data_dir, Trial(HOLD_OUT, WARM_START_OPTIONS), on_max_iter
    )
    history = _write_history(
        spark, run, resolve_output_dir(spark, out_dir, "training-history")
    )
    return history.drop("elapsed_s", "n_scored", "test_error")


def train_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from the stored model until a step changes the objective by under 0.005 per rating."""

    def check_convergence(run: descent.TrialRun) -> descent.StopDecision | None:
        return descent.on_convergence(run, epsilon=run.sizes.n_train / 200)

    model, run = _train_from_stored_model(
        spark,
        data_dir,
        replace(WARM_START_OPTIONS, save_every=5),
        stop_rule=check_convergence,
    )
    stop_columns = {
        "iterations": lit(run.stop.steps),
        "stop_reason": lit(run.stop.reason),
    }
    return model.stacked().withColumns(stop_columns)


def train_divergence_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the uncapped default gain and return the history and the stop reason."""
    run = _run_trial_from_stored_model(
        spark, data_dir, Trial(SINGLE_FOLD_SPLIT, Options()), descent.on_overflow
    )
    finite_entries = (entry for entry in run.history if math.isfinite(entry.objective))
    rows = [
        (entry.iteration, entry.objective, run.stop.reason) for entry in finite_entries
    ]
    return create_small_df(
        spark, rows, "iteration int, objective double, stop_reason string"
    )


def train_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train in two runs; the second resumes from the ``state`` checkpoint saved by the first.

    If interrupted, rerunning with the same ``out_dir`` resumes from the last complete checkpoint.
    """
    catalog = TableCatalog(spark, data_dir)
    out = resolve_output_dir(spark, out_dir, "resumed-training")
    options = replace(REGULARIZED_OPTIONS, save_every=7)
    checkpoint_step = VersionedStore(spark, f"{out}/state").latest()
    if checkpoint_step != options.max_iter:
        require_unused(spark, f"{out}/model")
    train_args = catalog.usable_ratings(), f"{out}/state", options, catalog.model()
    if checkpoint_step is None:
        resumable.train_resumably(
            *train_args, on_max_iter, pause_after=7, allow_empty=True
        )
    result, resumed_after = resumable.train_resumably(
        *train_args, on_max_iter, allow_empty=True
    )
    save_model(result.model, f"{out}/model", resume=True)
    saved_model = load_model(spark, f"{out}/model")
    return saved_model.stacked().withColumn("resumed_after", lit(resumed_after))


def train_scaled_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with per-vector step sizes, so one high-volume account does not slow down the rest."""
    options = replace(WARM_START_OPTIONS, gain=0.05, scaling="own")
    return _train_from_stored_model(
        spark, data_dir, options, stop_rule=on_max_iter
    ).model.stacked()


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from the stored model for up to 20 steps, until the held-out error stops improving."""
    options = replace(
        WARM_START_OPTIONS, penalty=Penalty(100.0, 100.0), max_iter=21, save_every=7
    )
    model, run = _train_from_stored_model(
        spark, data_dir, options, HOLD_OUT, descent.on_test_error
    )
    return model.stacked().withColumn("best_step", lit(run.stop.steps))


def train_backtracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with backtracking line search, not a tuned gain; return each iteration's step size."""
    catalog = TableCatalog(spark, data_dir)
    _, steps = backtracking.train_backtracking(
        catalog.usable_ratings(), catalog.model(), PENALTY
    )
    return create_small_df(spark, steps, backtracking.STEP_SCHEMA)


def train_alternating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the stored model with five passes of exact alternating least squares (ALS)."""
    catalog = TableCatalog(spark, data_dir)
    solver = alternating.LeastSquares(SINGLE_FOLD_SPLIT, penalty=PENALTY)
    ratings = assign_single_fold(catalog.usable_ratings())
    return alternating.fit(ratings, [solver], passes=5, start=catalog.model()).vectors


def train_stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train factors from scratch with mini-batch gradient descent on the training folds."""
    solver = alternating.MiniBatches(TRAIN_ONLY_SPLIT)
    passes = alternating.Passes(12, 20)
    return alternating.fit(
        TableCatalog(spark, data_dir).usable_ratings(), [solver], passes
    ).vectors


def train_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train non-negative factors, so each component can be read as an additive preference."""
    solver = alternating.NonNegative(TRAIN_ONLY_SPLIT)
    return alternating.fit(
        TableCatalog(spark, data_dir).usable_ratings(), [solver]
    ).vectors


def train_with_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a global mean and per-user and per-item biases along with the factors."""
    solver = alternating.WithBiases(TRAIN_ONLY_SPLIT)
    result = alternating.fit(TableCatalog(spark, data_dir).usable_ratings(), [solver])
    return result.vectors.select(
        *ENTITY_KEYS,
        lit(result.train_mean).alias("global_mean"),
        col("factors")[DEFAULT_RANK].alias("bias"),
        F.slice("factors", 1, DEFAULT_RANK).alias("factors"),
    )


def train_implicit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save an implicit-feedback model that ranks the items a user is likely to rate."""
    prefix = f"{resolve_output_dir(spark, out_dir, 'implicit')}/model"
    require_unused(spark, prefix)
    ratings = TableCatalog(spark, data_dir).usable_ratings()
    save_model(fit_implicit(ratings.filter(in_folds(TRAIN_ONLY_SPLIT.train))), prefix)
    return load_model(spark, prefix).stacked()


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bias-only model, for use as a baseline or to centre ratings."""
    return fit_biases(TableCatalog(spark, data_dir).usable_ratings())


def spectral_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute initial factors from the leading singular vectors of the rating matrix."""
    return spectral_vectors(TableCatalog(spark, data_dir).usable_ratings())


def _write_history(spark: SparkSession, run: descent.TrialRun, out: str) -> DataFrame:
    history = create_small_df(spark, run.history, ITERATION_SCHEMA)
    history.coalesce(1).write.parquet(f"{out}/history")
    return history


def _train_from_stored_model(
    spark: SparkSession,
    data_dir: str,
    options: Options,
    split: Split | None = None,
    stop_rule: descent.StopRule = descent.on_convergence,
) -> descent.FitResult:
    catalog = TableCatalog(spark, data_dir)
    ratings = catalog.usable_ratings()
    model = catalog.model()
    return descent.train(ratings, options, model, split, stop_rule, allow_empty=True)


def _run_trial_from_stored_model(
    spark: SparkSession, data_dir: str, trial: Trial, stop_rule: descent.StopRule
) -> descent.TrialRun:
    catalog = TableCatalog(spark, data_dir)
    ratings = catalog.usable_ratings()
    ratings = (
        assign_single_fold(ratings) if trial.split is SINGLE_FOLD_SPLIT else ratings
    )
    return descent.run_trials(
        ratings, [trial], catalog.model(), stop_rule, allow_empty=True
    )[0]
