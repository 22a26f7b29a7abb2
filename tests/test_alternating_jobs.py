"""Test ALS, SGD and spectral jobs against exact results where possible, else on held-out RMSE."""

import numpy as np
import pandas as pd
import pytest

from factorloom.plans import training
from factorloom.plans.ingest_sql import MERGED_RATINGS
from tests.brute_force import (
    entities,
    load,
    predict_ratings,
    fit_ridge,
    rmse,
    filter_scorable,
    load_stored_vectors,
)
from tests.helpers import assert_same_vectors, collect_vectors

FROM_SCRATCH_JOBS = [
    training.train_stochastic,
    training.train_nonnegative,
    training.train_with_biases,
]


def load_hold_out_split(data_dir: str, train_folds=(1, 2, 3, 4), test_fold: int = 0):
    """Return the training rows, the scorable test rows and the test RMSE of the training mean."""
    ratings = load(data_dir, "usable")
    train = ratings[ratings.fold.isin(train_folds)]
    test = filter_scorable(ratings[ratings.fold == test_fold], entities(train))
    return train, test, rmse(train.rating.mean(), test.rating)


def test_alternating_least_squares(spark, any_dir):
    ratings = load(any_dir, "scored")
    vectors = load_stored_vectors(any_dir)
    for side, other_side, reg_param in [
        ("user", "item", 0.5),
        ("item", "user", 0.25),
    ] * 5:
        for key, group in ratings.groupby(f"{side}_id"):
            fixed_vectors = [
                vectors[other_side, other_id] for other_id in group[f"{other_side}_id"]
            ]
            vectors[side, key] = fit_ridge(fixed_vectors, group.rating, reg_param)
    expected = {key: vectors[key] for key in entities(ratings)}
    assert_same_vectors(
        collect_vectors(training.train_alternating(spark, any_dir)), expected, 1e-8
    )


def test_bias_baseline(spark, any_dir):
    ratings = load(any_dir, "usable").assign(user=0.0, item=0.0)
    for side, other_side in [("item", "user"), ("user", "item")] * 10:
        grouped_residuals = (
            ratings.rating - ratings.rating.mean() - ratings[other_side]
        ).groupby(ratings[f"{side}_id"])
        ratings[side] = grouped_residuals.transform("sum") / (
            grouped_residuals.transform("size") + 5
        )
    expected = {
        (s, key): b
        for s in ("user", "item")
        for key, b in zip(ratings[f"{s}_id"], ratings[s])
    }
    result_df = training.bias_baseline(spark, any_dir)
    assert_same_vectors(collect_vectors(result_df, "bias"), expected)
    assert result_df.first().global_mean == pytest.approx(ratings.rating.mean())


@pytest.mark.parametrize("job", FROM_SCRATCH_JOBS[:2])
def test_training_from_scratch_beats_mean_baseline(spark, sample_dir, job):
    train, test, baseline_rmse = load_hold_out_split(sample_dir)
    vectors = collect_vectors(job(spark, sample_dir))
    assert vectors.keys() == entities(train)
    assert rmse(predict_ratings(test, vectors), test.rating) <= 0.8 * baseline_rmse
    assert job is not training.train_nonnegative or np.min(list(vectors.values())) >= 0


@pytest.mark.parametrize("job", FROM_SCRATCH_JOBS)
def test_edge_cases_produce_finite_vectors(spark, odd_dir, job):
    vectors = collect_vectors(job(spark, odd_dir))
    assert vectors.keys() == entities(load_hold_out_split(odd_dir)[0])
    assert all(
        len(vector) == 10 and np.isfinite(vector).all() for vector in vectors.values()
    )


def test_biases_beat_mean_baseline_with_and_without_vectors(spark, sample_dir):
    train, test, baseline_rmse = load_hold_out_split(sample_dir)
    result_df = training.train_with_biases(spark, sample_dir)
    biases = collect_vectors(result_df, "bias")
    global_mean = result_df.first().global_mean
    offsets = [
        biases["user", u] + biases["item", i]
        for u, i in zip(test.user_id, test.item_id)
    ]
    assert global_mean == pytest.approx(train.rating.mean())
    assert rmse(global_mean + np.array(offsets), test.rating) < baseline_rmse
    predictions = (
        global_mean
        + np.array(offsets)
        + predict_ratings(test, collect_vectors(result_df))
    )
    assert rmse(predictions, test.rating) <= 0.8 * baseline_rmse


def test_spectral_initialization_approximates_truncated_svd(spark, any_dir):
    mean_ratings = load(any_dir, "usable").groupby(["user_id", "item_id"]).rating.mean()
    rating_matrix = mean_ratings.unstack(fill_value=0)
    vectors = collect_vectors(training.spectral_start(spark, any_dir))
    user_factors = np.array([vectors["user", key] for key in rating_matrix.index])
    item_factors = np.array([vectors["item", key] for key in rating_matrix.columns])
    singular_values = np.linalg.svd(rating_matrix, compute_uv=False)[:10]
    explained_sum_squares = (rating_matrix.values**2).sum() - (
        (user_factors @ item_factors.T - rating_matrix.values) ** 2
    ).sum()
    assert len(vectors) == len(user_factors) + len(item_factors)
    assert explained_sum_squares >= 0.99 * (singular_values**2).sum()
    np.testing.assert_allclose(
        [(user_factors**2).sum(0), (item_factors**2).sum(0)],
        [singular_values, singular_values],
        rtol=0.05,
    )
