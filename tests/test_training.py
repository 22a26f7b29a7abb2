"""Tests for training on hand-checkable examples and on the block layouts used for large data."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from factorloom.model import ITEM, USER, Model, Penalty
from factorloom.operators import gradients, scoring
from factorloom.operators.ratings import Split
from factorloom.sources.versions import VersionedStore
from factorloom.training import descent, resumable
from factorloom.training.blocks import CELL_DTYPE
from factorloom.training.descent import Options, StopDecision, train
from factorloom.training.matrix import SINGLE_FOLD_SPLIT, RatingMatrix, SweepMetrics
from factorloom.training.rules import Sweep
from factorloom.training.workflows import cross_validate
from tests.brute_force import ReferenceDescent, squared_error
from tests.helpers import (
    assert_same_vectors,
    make_model,
    make_ratings_df,
    collect_vectors,
)

TRAIN = [(1, 10, 5), (1, 20, 3), (2, 10, 4), (2, 30, 1), (3, 20, 2), (3, 30, 5)]
# The last two rows are cold-start cases: an unknown user and an unknown item.
TEST = [(1, 30, 2, 1), (3, 10, 3, 1), (4, 10, 5, 1), (2, 40, 1, 1)]
FOLDS = [(1, 10, 5, 0), (2, 30, 1, 0), (1, 20, 3, 1), (3, 30, 5, 1), (2, 10, 4, 1)]
FOLDS += [(3, 20, 2, 2), (1, 30, 2, 2), (3, 10, 3, 2)]
OPTIONS = Options(rank=2, gain=0.01, penalty=Penalty(0.5, 0.25), max_iter=3)
SMALL_BLOCK_SETTINGS = {
    "spark.factorloom.ratings_per_block": 120,
    "spark.factorloom.min_ratings_to_spread": 1,
}


@pytest.fixture
def start(spark) -> Model:
    users = {1: [1, 0], 2: [0.5, 0.5], 3: [0, 2]}
    return make_model(spark, users, {10: [1, 1], 20: [2, -1], 30: [0, 0.5]})


@pytest.fixture
def skewed() -> pd.DataFrame:
    """Return ratings with a hot user and a hot item.

    Each appears in about half of the rows, and they appear together in about a third.
    """
    rng = np.random.default_rng(3)
    users, items = rng.integers(-20, 40, (2, 900))
    users[:450], items[:300], items[450:600] = 5, 5, 5
    columns = users, items, rng.uniform(1, 5, 900), rng.integers(0, 3, 900)
    return pd.DataFrame(dict(zip(("user_id", "item_id", "rating", "fold"), columns)))


def test_three_iterations_match_hand_computed_values(spark, start):
    model, run = train(
        make_ratings_df(spark, TRAIN + TEST), OPTIONS, start, Split((0,), (1,))
    )
    metrics = [
        (h.squared_error, h.objective, h.test_rmse, h.rmse_scored) for h in run.history
    ]
    expected = [
        (58.5625, 63.125, 1.118034, 1.581139),
        (47.366190, 52.053669, 1.061385, 1.501025),
        (39.439187, 44.364426, 0.995632, 1.408036),
    ]
    np.testing.assert_allclose(metrics, expected, atol=1e-6)
    vectors = collect_vectors(model.stacked())
    np.testing.assert_allclose(vectors["user", 1], [1.278147, 0.163515], atol=1e-6)
    np.testing.assert_allclose(vectors["item", 20], [2.043094, -0.628093], atol=1e-6)
    assert run.stop == StopDecision("max_iter", 3) and len(vectors) == 6


def test_iteration_matches_single_step_operators_and_counts_duplicates(spark, start):
    ratings = make_ratings_df(spark, TRAIN + TRAIN[:1])
    sides = (
        gradients.step_side(ratings, start, s, 0.01, OPTIONS.penalty)
        for s in (USER, ITEM)
    )
    expected = collect_vectors(Model(*sides, 2).stacked())
    np.testing.assert_allclose(expected["user", 1], [1.19, 0.14])
    model, _ = train(ratings, replace(OPTIONS, max_iter=1), start)
    assert_same_vectors(collect_vectors(model.stacked()), expected)


def test_gradient_matches_finite_difference(spark, start):
    ratings = make_ratings_df(spark, TRAIN)

    def compute_loss(delta: float) -> float:
        users = make_model(
            spark, {1: [1 + delta, 0], 2: [0.5, 0.5], 3: [0, 2]}, {}
        ).users
        return (
            scoring.squared_error(ratings, Model(users, start.items, 2))
            .first()
            .squared_error
        )

    grad = collect_vectors(gradients.compute_gradients(ratings, start), "gradient")[
        "user", 1
    ][0]
    assert grad == pytest.approx((compute_loss(1e-4) - compute_loss(-1e-4)) / 2e-4)


@pytest.mark.parametrize("save_every", [1, 10])
def test_converging_iteration_still_applies_update(spark, start, save_every):
    options = replace(OPTIONS, epsilon=12, max_iter=5, save_every=save_every)
    model, run = train(make_ratings_df(spark, TRAIN), options, start)
    assert run.stop == StopDecision("converged", 2) and len(run.history) == 2
    np.testing.assert_allclose(
        collect_vectors(model.stacked())["user", 1], [1.200414, 0.113815], 1e-5
    )


def test_early_stopping_rolls_back_first_step_when_test_error_increases(spark, start):
    ratings = make_ratings_df(spark, [*TRAIN, (1, 10, -5, 1)])
    split = Split((0,), (1,))
    model, run = train(
        ratings, replace(OPTIONS, save_every=1), start, split, descent.on_test_error
    )
    assert run.stop == StopDecision("test_error", 0)
    assert_same_vectors(
        collect_vectors(model.stacked()), collect_vectors(start.stacked()), atol=0
    )


def test_nan_rating_stops_training_immediately(spark, start):
    _, run = train(make_ratings_df(spark, [*TRAIN, (1, 30, math.nan)]), OPTIONS, start)
    assert run.stop == StopDecision("diverged", 1)


def test_cross_validation_weights_folds_equally_and_ignores_invalid_folds(spark, start):
    ratings = make_ratings_df(spark, [*FOLDS, (1, 10, 99, 3), (1, 10, 99, None)])
    result = cross_validate(ratings, 3, replace(OPTIONS, max_iter=2), start)
    rows = result.summary().select("n_train", "n_test", "test_rmse").collect()
    np.testing.assert_allclose(
        rows, [(6, 2, 2.822476), (5, 3, 2.931167), (5, 3, 2.630126)], 1e-6
    )
    assert result.cv_rmse == pytest.approx(2.794590, abs=1e-6)


def test_single_fold_is_both_train_and_test_set(spark, start):
    result = cross_validate(
        make_ratings_df(spark, TRAIN), 1, replace(OPTIONS, max_iter=1), start
    )
    assert result.cv_rmse == pytest.approx(math.sqrt(58.5625 / 6))


def test_supports_more_folds_than_bitmask_width(spark, start):
    rows = [(*TRAIN[fold % 6], fold) for fold in range(66)]
    result = cross_validate(
        make_ratings_df(spark, rows), 66, replace(OPTIONS, max_iter=1), start
    )
    assert {(run.sizes.n_train, run.n_test) for run in result.runs.values()} == {
        (65, 1)
    }
    assert result.cv_rmse == pytest.approx(np.mean([4, 1, 3, 0.75, 4, 4]))


def test_rmse_is_zero_when_all_test_rows_are_cold_start(spark, start):
    assert scoring.rmse(make_ratings_df(spark, TEST[2:]), start).first() == (
        2,
        0,
        0.0,
        None,
    )
    _, run = train(
        make_ratings_df(spark, TRAIN + TEST[2:]), OPTIONS, split=Split((0,), (1,))
    )
    assert (run.history[-1].test_rmse, run.history[-1].rmse_scored) == (0.0, None)


@pytest.mark.parametrize("bad", [{"rank": 0}, {"max_iter": 0}, {"scaling": "other"}])
def test_rejects_invalid_options(bad):
    with pytest.raises(ValueError):
        Options(**bad)


@pytest.mark.parametrize("n_folds", [0, 2])
def test_rejects_missing_folds(spark, n_folds):
    with pytest.raises(ValueError):
        cross_validate(make_ratings_df(spark, TRAIN), n_folds)


def test_rejects_initial_model_with_duplicate_ids(spark, start):
    invalid_model = Model(
        start.users, start.items.union(start.items.limit(1)), start.rank
    )
    with pytest.raises(PythonException, match="exactly one vector"):
        train(make_ratings_df(spark, TRAIN), OPTIONS, invalid_model)


def test_hot_keys_are_salted_into_balanced_blocks(spark, configure, skewed):
    configure(SMALL_BLOCK_SETTINGS)
    ratings = make_ratings_df(spark, skewed.itertuples(index=False))
    with RatingMatrix(ratings, [Split((0, 1, 2))], [4], sides_per_sweep=2) as matrix:
        sizes = (
            matrix.lists.selectExpr("block", "length(cells) AS n")
            .groupBy("block")
            .sum("n")
        )
        assert matrix.spread_sides == {"user", "item"}
        assert (
            max(n_bytes for _, n_bytes in sizes.collect()) / CELL_DTYPE.itemsize < 240
        )


def run_three_sweeps(matrix: RatingMatrix, split: Split):
    initial_df = matrix.entities().withColumn(
        "factors", gradients.initial_vector(2, seed=1)
    )
    step = descent.GradientStep(split, 2, 1e-4, Penalty(), per_rating=False)
    return matrix.sweep(
        matrix.save(initial_df), [Sweep([step], label=k) for k in range(3)]
    )


def test_sweep_shuffles_only_vectors_and_does_not_broadcast(spark):
    with RatingMatrix(
        make_ratings_df(spark, TRAIN), [SINGLE_FOLD_SPLIT], [2], sides_per_sweep=2
    ) as matrix:
        plan = (
            run_three_sweeps(matrix, SINGLE_FOLD_SPLIT)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    # Each cogroup reads directly from the cache, and the planner inserts no extra exchange.
    assert (
        plan.count("FlatMapCoGroupsInArrow") == plan.count(":- InMemoryTableScan") == 3
    )
    assert "ENSURE_REQUIREMENTS" not in plan and "Broadcast" not in plan


def test_salted_sweep_regroups_only_partial_results(spark, configure, skewed):
    configure(SMALL_BLOCK_SETTINGS)
    ratings = make_ratings_df(spark, skewed.itertuples(index=False))
    split = Split((0, 1, 2))
    with RatingMatrix(ratings, [split], [2], sides_per_sweep=2) as matrix:
        plan = (
            run_three_sweeps(matrix, split)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    unsalted_plan, salted_plan = plan.split("FlatMapGroupsInArrow")
    assert "NOT is_piece" in unsalted_plan and "Exchange" not in unsalted_plan
    assert "NOT is_piece" not in salted_plan and salted_plan.count("Exchange") == 1


def test_recomputing_evicted_blocks_gives_same_vectors_and_metrics(
    spark, configure, skewed
):
    configure(SMALL_BLOCK_SETTINGS)
    ratings = make_ratings_df(spark, skewed.itertuples(index=False))
    split = Split((0, 1, 2))
    with RatingMatrix(ratings, [split], [2], sides_per_sweep=2) as matrix:
        lazy_df = run_three_sweeps(matrix, split)
        original = matrix.save(lazy_df)
        matrix.lists.unpersist(blocking=True)
        recomputed = matrix.save(lazy_df)
        assert_same_vectors(
            *(
                collect_vectors(matrix.trained(x, split))
                for x in (original, recomputed)
            ),
            atol=0,
        )
        assert SweepMetrics(recomputed).of(2) == pytest.approx(
            SweepMetrics(original).of(2), rel=1e-14
        )


def test_training_keeps_only_final_checkpoint(spark, configure, start, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    model, _ = train(
        make_ratings_df(spark, TRAIN), replace(OPTIONS, max_iter=4, save_every=1), start
    )
    assert len(list(tmp_path.glob("*/*"))) == 1 and model.users.count() == 3


def test_salting_and_memory_limited_sweeps_match_reference_descent(
    spark, configure, skewed
):
    configure(
        {**SMALL_BLOCK_SETTINGS, "spark.factorloom.vector_bytes_per_block": 40_000}
    )
    ratings = make_ratings_df(spark, skewed.itertuples(index=False))
    options = Options(
        rank=40, penalty=Penalty(0.5, 0.25), scaling="busiest", max_iter=3
    )
    initial_vectors = collect_vectors(gradients.random_vectors(ratings, 40))
    for fold, run in cross_validate(ratings, 3, options).runs.items():
        reference = ReferenceDescent(
            skewed[skewed.fold != fold], initial_vectors, 0.5, 0.25
        )
        expected_error = squared_error(skewed[skewed.fold == fold], reference.run(2))
        assert run.history[-1].objective == pytest.approx(reference.objective(), 1e-10)
        assert run.history[-1].test_error == pytest.approx(expected_error, 1e-10)


def test_resume_skips_incomplete_checkpoint_and_rejects_changed_options(
    spark, tmp_path
):
    ratings = make_ratings_df(spark, TRAIN)
    options = replace(OPTIONS, max_iter=4, save_every=1)
    resumable.train_resumably(ratings, str(tmp_path), options, pause_after=2)
    next(tmp_path.glob("*2-*/_COMPLETE")).unlink()
    fit, resumed_after = resumable.train_resumably(ratings, str(tmp_path), options)
    uninterrupted_vectors = collect_vectors(train(ratings, options).model.stacked())
    assert resumed_after == 1 and len(fit.run.history) == 4
    assert_same_vectors(
        collect_vectors(fit.model.stacked()), uninterrupted_vectors, atol=0
    )

    rerun_fit, resumed_after = resumable.train_resumably(
        ratings, str(tmp_path), options
    )
    assert resumed_after == 4
    assert_same_vectors(
        collect_vectors(rerun_fit.model.stacked()), uninterrupted_vectors, atol=0
    )
    with pytest.raises(ValueError, match="other options"):
        resumable.train_resumably(ratings, str(tmp_path), replace(options, gain=0.02))


def test_completed_folds_are_written_once(spark, start, tmp_path):
    cv_args = (
        make_ratings_df(spark, FOLDS),
        3,
        str(tmp_path),
        replace(OPTIONS, max_iter=2),
        start,
    )
    assert (
        resumable.cross_validate_resumably(*cv_args, pause_after=1).first().cv_rmse
        is None
    )
    for _ in range(2):
        rows = resumable.cross_validate_resumably(*cv_args).collect()
        assert [row.cv_rmse for row in rows] == pytest.approx([2.794590] * 3)
    assert VersionedStore(spark, str(tmp_path)).numbers() == [0, 1, 2]
    assert len(list(tmp_path.iterdir())) == 3
