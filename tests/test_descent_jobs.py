"""Test that the gradient descent jobs numerically match a NumPy reference implementation."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from factorloom.operators.gradients import random_vectors
from factorloom.plans import training
from factorloom.sources import storage
from factorloom.sources.versions import VersionedStore
from tests.brute_force import (
    ReferenceDescent,
    entities,
    load,
    filter_scorable,
    squared_error,
    load_stored_vectors,
)
from tests.helpers import (
    assert_same_vectors,
    make_ratings_df,
    stopping,
    collect_vectors,
)


def make_warm_start_reference(
    data_dir, folds=None, user_reg=0.5, item_reg=0.25
) -> ReferenceDescent:
    rows = load(data_dir, "usable")
    rows = rows if folds is None else rows[rows.fold.isin(folds)]
    return ReferenceDescent(rows, load_stored_vectors(data_dir), user_reg, item_reg)


def others(test_fold: int) -> list[int]:
    return [k for k in range(5) if k != test_fold]


def load_valid_ratings(data_dir: str, table_name: str) -> pd.DataFrame:
    return load(data_dir, f"{table_name} WHERE problem IS NULL AND isfinite(rating)")


def make_initial_vectors(spark, rows: pd.DataFrame, rank: int = 10) -> dict:
    ratings = make_ratings_df(spark, zip(rows.user_id, rows.item_id, rows.rating))
    return collect_vectors(random_vectors(ratings, rank))


def test_cross_validate(spark, any_dir, tmp_path):
    result = (
        training.cross_validate(spark, any_dir, str(tmp_path)).orderBy("fold").collect()
    )
    rows = load_valid_ratings(any_dir, "fold_lines")
    initial_vectors = make_initial_vectors(spark, rows)
    expected = []
    for fold in range(5):
        train = rows[rows.fold != fold]
        test = rows[rows.fold == fold]
        rmse = np.sqrt(
            squared_error(test, ReferenceDescent(train, initial_vectors).run(19))
            / len(test)
        )
        sizes = len(train), len(test), train.user_id.nunique(), train.item_id.nunique()
        expected.append((fold, *sizes, rmse))
    mean_rmse = np.mean([row[-1] for row in expected])
    np.testing.assert_allclose(
        result, [(*row, mean_rmse) for row in expected], rtol=1e-9
    )
    n_rejected = len(pd.read_parquet(tmp_path / "rejected"))
    assert n_rejected == len(load(any_dir, "fold_lines")) - len(rows)
    history = pd.read_parquet(tmp_path / "history").sort_values("iteration")
    assert len(history) == 100 and history.elapsed_s.is_monotonic_increasing


def test_cross_validate_regularized(spark, sample_dir):
    history = training.cross_validate_regularized(spark, sample_dir).toPandas()
    assert sorted(zip(history.fold, history.iteration)) == list(
        product(range(5), range(1, 21))
    )
    assert history.cv_rmse[0] == pytest.approx(
        history[history.iteration == 20].test_rmse.mean()
    )
    rows = load_valid_ratings(sample_dir, "fold_lines")
    descent = ReferenceDescent(
        rows[rows.fold != 3], make_initial_vectors(spark, rows, 20), 400, 400
    )
    test = rows[rows.fold == 3]
    gain = descent.capped(0.0001)
    for entry in history[history.fold == 3].sort_values("iteration").itertuples():
        rmse = np.sqrt(squared_error(test, descent.vectors) / len(test))
        expected = gain / entry.iteration**0.2, descent.objective(), rmse
        assert (entry.step_size, entry.objective, entry.test_rmse) == pytest.approx(
            expected, 1e-9
        )
        descent.step(entry.iteration, gain)


def test_fit_full(spark, any_dir, tmp_path):
    result = training.fit_full(spark, any_dir, str(tmp_path))
    descent = ReferenceDescent(
        load_valid_ratings(any_dir, "parsed_lines"), collect_vectors(result, "start")
    )
    assert set(descent.keys) == entities(load_valid_ratings(any_dir, "parsed_lines"))
    descent.run(19)
    train_rmse = np.sqrt(descent.objective() / len(descent.rows))
    assert result.first().train_rmse == pytest.approx(train_rmse)
    descent.step(20)
    assert_same_vectors(collect_vectors(result), descent.vectors)
    assert (tmp_path / "model_U").is_dir() and (tmp_path / "model_V").is_dir()


def test_train(spark, odd_dir):
    rows = load(odd_dir, "usable")
    expected = ReferenceDescent(rows, make_initial_vectors(spark, rows)).run(20)
    assert_same_vectors(collect_vectors(training.train(spark, odd_dir)), expected)


def test_warm_start(spark, any_dir, tmp_path):
    result = training.train_warm_start(spark, any_dir, str(tmp_path))
    assert_same_vectors(
        collect_vectors(result), make_warm_start_reference(any_dir).run(20)
    )
    with pytest.raises(FileExistsError):
        training.train_warm_start(spark, any_dir, str(tmp_path))


def test_training_history(spark, any_dir):
    descent = make_warm_start_reference(any_dir, others(0))
    test = load(any_dir, "usable WHERE fold = 0")
    expected = []
    n_scored = len(filter_scorable(test, descent.vectors))
    for iteration in range(1, 21):
        test_sse = squared_error(test, descent.vectors)
        losses = (descent.deltas(descent.x) ** 2).sum(), descent.objective()
        rmses = np.sqrt(test_sse / len(test)), np.sqrt(test_sse / n_scored)
        expected.append((iteration, descent.capped() / iteration**0.2, *losses, *rmses))
        descent.step(iteration)
    result = training.training_history(spark, any_dir).orderBy("iteration").collect()
    np.testing.assert_allclose(result, expected, rtol=1e-9)


def test_train_until_converged(spark, any_dir):
    descent = make_warm_start_reference(any_dir)
    previous_objective = np.inf
    stop_reason = "max_iter"
    for iteration in range(1, 21):
        objective = descent.objective()
        descent.step(iteration)
        if abs(objective - previous_objective) <= len(descent.rows) / 200:
            stop_reason = "converged"
            break
        previous_objective = objective
    result = training.train_until_converged(spark, any_dir)
    assert result.select("iterations", "stop_reason").distinct().collect() == [
        (iteration, stop_reason)
    ]
    assert_same_vectors(collect_vectors(result), descent.vectors)


def test_training_stops_on_divergence(spark, sample_dir):
    descent = make_warm_start_reference(sample_dir, None, 0, 0)
    expected = []
    with np.errstate(all="ignore"):
        while np.isfinite(descent.objective()):
            expected.append(descent.objective())
            descent.step(len(expected), 0.001)
    result = (
        training.train_divergence_stop(spark, sample_dir)
        .orderBy("iteration")
        .toPandas()
    )
    assert set(result.stop_reason) == {"diverged"}
    np.testing.assert_allclose(result.objective, expected, rtol=1e-8)


def test_resume_after_injected_failures(spark, odd_dir, tmp_path):
    with stopping(VersionedStore, "commit", after=2):
        training.train_resume(spark, odd_dir, str(tmp_path))
    assert VersionedStore(spark, f"{tmp_path}/state").latest() == 14
    with stopping(storage, "rename", after=1):
        training.train_resume(spark, odd_dir, str(tmp_path))
    assert [model_dir.name for model_dir in tmp_path.glob("model_*")] == ["model_U"]

    result = training.train_resume(spark, odd_dir, str(tmp_path))
    descent = make_warm_start_reference(odd_dir, None, 400, 400)
    assert_same_vectors(
        collect_vectors(result), descent.run(20, descent.capped(0.0001))
    )
    assert result.first().resumed_after == 20


def test_resume_rejects_unrelated_existing_model(spark, odd_dir, tmp_path):
    (tmp_path / "model_U").mkdir()
    with pytest.raises(FileExistsError):
        training.train_resume(spark, odd_dir, str(tmp_path))


def test_cross_validate_resume(spark, any_dir):
    expected = []
    for fold in range(5):
        descent = make_warm_start_reference(any_dir, others(fold))
        test = load(any_dir, f"usable WHERE fold = {fold}")
        rmse = np.sqrt(squared_error(test, descent.run(9)) / len(test))
        expected.append((fold, len(descent.rows), len(test), rmse))
    mean_rmse = np.mean([row[-1] for row in expected])
    result = training.cross_validate_resume(spark, any_dir).orderBy("fold").collect()
    np.testing.assert_allclose(
        result, [(*row, mean_rmse) for row in expected], rtol=1e-9
    )


def test_scaled_steps(spark, any_dir):
    descent = make_warm_start_reference(any_dir)
    expected = descent.run(20, 0.05 / descent.counts)
    assert_same_vectors(
        collect_vectors(training.train_scaled_steps(spark, any_dir)), expected
    )


def test_early_stopping(spark, any_dir):
    descent = make_warm_start_reference(any_dir, others(0), 100, 100)
    test = load(any_dir, "usable WHERE fold = 0")
    best_vectors, best_step = descent.vectors, 0
    while best_step < 20:
        descent.step(best_step + 1)
        if not squared_error(test, descent.vectors) < squared_error(test, best_vectors):
            break
        best_vectors = descent.vectors
        best_step = best_step + 1
    result = training.early_stopping(spark, any_dir)
    assert result.select("best_step").distinct().collect() == [(best_step,)]
    assert_same_vectors(collect_vectors(result), best_vectors)


def test_backtracking(spark, any_dir):
    descent = make_warm_start_reference(any_dir)
    expected = []
    for iteration in range(1, 11):
        previous_objective, gradient = descent.objective(), descent.gradient()
        candidates = (
            descent.objective(descent.x - 0.001 / 2**h * gradient) for h in range(41)
        )
        halvings, objective = next(
            (h, value)
            for h, value in enumerate(candidates)
            if value < previous_objective
        )
        descent.x = descent.x - 0.001 / 2**halvings * gradient
        expected.append((iteration, halvings, 0.001 / 2**halvings, objective))
    result = training.train_backtracking(spark, any_dir).orderBy("iteration").collect()
    np.testing.assert_allclose(result, expected, rtol=1e-9)
