"""Test non-training batch jobs that have no SQL equivalent against brute force or error bounds."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from factorloom.operators.uncertainty import prediction_intervals
from factorloom.plans import evaluation, ingest, preparation, serving, steps
from factorloom.plans.serving_sql import WITH_UNSEEN_PAIRS
from factorloom.sources.tables import TableCatalog
from tests.brute_force import entities, load, fit_ridge, load_stored_vectors
from tests.helpers import assert_same_vectors, run_sql, collect_vectors

PAIR = ["user_id", "item_id"]


def count_ratings(rows: pd.DataFrame) -> Counter:
    return Counter(zip(rows.user_id, rows.item_id, rows.rating))


def test_write_folds_preserves_ratings_and_assigns_each_pair_to_one_fold(
    spark, any_dir
):
    result = ingest.write_folds(spark, any_dir).toPandas()
    assert count_ratings(result) == count_ratings(load(any_dir, "usable"))
    pairs = result.drop_duplicates([*PAIR, "fold"])
    assert not pairs.duplicated(PAIR).any()
    assert np.abs(np.bincount(pairs.fold) - len(pairs) / 5).max() <= 2 * math.sqrt(
        len(pairs)
    )


def test_initial_vectors_are_standard_normal(spark, sample_dir):
    vectors = np.array(
        list(collect_vectors(steps.init_factors(spark, sample_dir)).values())
    )
    std_error = 1 / math.sqrt(vectors.size)
    assert len(np.unique(vectors, axis=0)) == len(vectors)
    assert (
        abs(vectors.mean()) < 5 * std_error and abs(vectors.var() - 1) < 8 * std_error
    )
    assert abs((np.abs(vectors) < 1).mean() - 0.6827) < 3 * std_error


def test_rating_core(spark, any_dir):
    rows = load(any_dir, "usable")
    previous_count = None
    while previous_count != len(rows):
        previous_count = len(rows)
        rows = rows[rows.groupby("user_id").item_id.transform("nunique") >= 10]
        rows = rows[rows.groupby("item_id").user_id.transform("nunique") >= 10]
    assert count_ratings(
        preparation.rating_core(spark, any_dir).toPandas()
    ) == count_ratings(rows)


def test_rating_components(spark, any_dir):
    rows = load(any_dir, "usable")
    components = {key: {key} for key in entities(rows)}
    for user, item in zip(rows.user_id, rows.item_id):
        smaller, larger = sorted(
            (components["user", user], components["item", item]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    expected = []
    for members in {id(members): members for members in components.values()}.values():
        users = [key for side, key in members if side == "user"]
        expected += [
            (*key, min(users), len(users), len(members) - len(users)) for key in members
        ]
    assert sorted(preparation.rating_components(spark, any_dir).collect()) == sorted(
        expected
    )


def test_approx_dataset_counts(spark, any_dir):
    rows = load(any_dir, "in_folds")
    result = preparation.approx_dataset_counts(spark, any_dir)
    assert result.count() == 5
    for fold, n_train, *estimates in result.collect():
        train = rows[rows.fold != fold]
        exact = (
            train.user_id.nunique(),
            train.item_id.nunique(),
            len(train.drop_duplicates(PAIR)),
        )
        assert n_train == len(train) and estimates == pytest.approx(
            exact, rel=0.05, abs=2
        )


def test_approx_busiest_entities(spark, any_dir):
    counts = load(any_dir, "usable_by_side").value_counts()
    total = counts.sum() // 2
    expected = [(*key, n, total) for key, n in counts.items() if n >= 0.005 * total]
    assert sorted(
        preparation.approx_busiest_entities(spark, any_dir).collect()
    ) == sorted(expected)


def test_approx_error_quantiles(spark, any_dir):
    rows = load(any_dir, "scored")
    result = evaluation.approx_error_quantiles(spark, any_dir)
    assert result.count() == 15
    for fold, pct, n, estimate in result.collect():
        errors = np.sort(rows[rows.fold == fold].delta.abs())
        low = max(math.floor((pct / 100 - 0.002) * n), 1)
        high = min(math.ceil((pct / 100 + 0.002) * n + 1), n)
        assert (
            n == len(errors)
            and errors[low - 1] - 1e-12 <= estimate <= errors[high - 1] + 1e-12
        )


def test_sampled_rmse(spark, any_dir):
    squared_errors = load(any_dir, "scored").delta ** 2
    row = evaluation.sampled_rmse(spark, any_dir).first()
    std_error = squared_errors.std() / math.sqrt(row.n_sampled)
    assert abs(row.n_sampled - len(squared_errors) / 10) <= 1.5 * math.sqrt(
        len(squared_errors)
    )
    assert abs(row.mse - squared_errors.mean()) <= 5 * std_error
    assert row.rmse == pytest.approx(math.sqrt(row.mse))
    assert std_error / 3 < row.std_error < 3 * std_error


def test_factor_spectrum(spark, any_dir):
    predictions = (
        np.stack(load(any_dir, "users").u) @ np.stack(load(any_dir, "items").v).T
    )
    values = np.linalg.svd(predictions, compute_uv=False)[:10]
    expected = np.column_stack(
        [range(1, 11), values, np.cumsum(values**2) / np.sum(values**2)]
    )
    np.testing.assert_allclose(
        evaluation.factor_spectrum(spark, any_dir).collect(), expected, 1e-9
    )


def test_fold_in_newcomers(spark, any_dir):
    rows = load(any_dir, "attempted")
    expected = {}
    counts = {}
    for side, own_col, other_col, reg in (
        ("user", "u", "v", 0.5),
        ("item", "v", "u", 0.25),
    ):
        for key, group in rows[rows[own_col].isna() & rows[other_col].notna()].groupby(
            f"{side}_id"
        ):
            expected[side, key] = fit_ridge(group[other_col], group.rating, reg)
            counts[side, key] = len(group)
    result = serving.fold_in_newcomers(spark, any_dir)
    assert_same_vectors(collect_vectors(result), expected)
    assert collect_vectors(result, "n_ratings") == counts


def test_leave_one_out_equals_refitting_without_each_rating(spark, odd_dir):
    rows = []
    for user, ratings in load(odd_dir, "usable JOIN items USING (item_id)").groupby(
        "user_id"
    ):
        full_fit, band = fit_ridge(ratings.v, ratings.rating, 0.5), 2 ** int(
            math.log2(len(ratings))
        )
        for row in ratings.itertuples():
            remaining = ratings.drop(row.Index)
            loo_fit = (
                fit_ridge(remaining.v, remaining.rating, 0.5)
                if len(remaining)
                else np.zeros(10)
            )
            rows.append(
                (
                    band,
                    user,
                    *((x @ row.v - row.rating) ** 2 for x in (full_fit, loo_fit)),
                )
            )
    bands = pd.DataFrame(rows, columns=["band", "user", "fit", "left_out"]).groupby(
        "band"
    )
    expected = [
        (
            band,
            group.user.nunique(),
            len(group),
            group.fit.mean() ** 0.5,
            group.left_out.mean() ** 0.5,
        )
        for band, group in bands
    ]
    result = evaluation.leave_one_out_error(spark, odd_dir).orderBy("band").collect()
    np.testing.assert_allclose(result, expected, rtol=1e-9)


def test_prediction_intervals_cover_90_percent_of_held_out_ratings(spark, sample_dir):
    ratings = TableCatalog(spark, sample_dir).usable_ratings()
    model = TableCatalog(spark, sample_dir).model()
    rows = prediction_intervals(
        ratings.where("fold = 0"), ratings.where("fold > 0"), model
    )
    rows = rows.toPandas()
    assert rows.rating.between(rows.low, rows.high).mean() == pytest.approx(
        0.9, abs=0.015
    )


def test_every_predicted_request_has_ordered_or_null_interval_bounds(spark, any_dir):
    rows = serving.prediction_intervals(spark, any_dir).toPandas()
    assert len(rows) == serving.predict_requests(spark, any_dir).count()
    assert ((rows.low <= rows.high) | (rows.low.isna() & rows.high.isna())).all()


def test_cluster_users(spark, any_dir):
    users = load(any_dir, "users")
    result = (
        serving.cluster_users(spark, any_dir).toPandas().merge(users, validate="1:1")
    )
    points = np.stack(result.u)
    centroids = np.array(
        [points[result.segment == segment].mean(0) for segment in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert len(result) == len(users) and set(result.segment) == set(range(8))
    np.testing.assert_allclose(
        result.distance, distances[result.index, result.segment], atol=1e-12
    )
    assert (result.distance**2).sum() <= 0.7 * ((points - points.mean(0)) ** 2).sum()
    assert (distances.argmin(1) == result.segment).mean() >= 0.95


def assert_top_ten_recall(result: pd.DataFrame, scores: pd.DataFrame) -> None:
    """Assert that ``result`` is a correctly ranked top 10 per user with at least 90% recall.

    ``scores`` holds the exact score of every eligible pair; the last column of ``result``
    must match it.
    """
    _, _, candidate_col, score_col = result.columns
    tenth_best = scores.groupby("user_id").true_score.apply(
        lambda x: x.nlargest(10).min()
    )
    joined = result.merge(scores, validate="1:1").sort_values(
        ["user_id", score_col, candidate_col], ascending=[True, False, True]
    )
    assert (
        len(joined)
        == len(result)
        == scores.groupby("user_id").size().clip(upper=10).sum()
    )
    assert list(joined.position) == list(joined.groupby("user_id").cumcount() + 1)
    np.testing.assert_allclose(joined[score_col], joined.true_score, atol=1e-12)
    assert (joined.true_score >= joined.user_id.map(tenth_best)).mean() >= 0.9


def test_approx_recommend_items(spark, any_dir):
    scores = run_sql(any_dir, f"{WITH_UNSEEN_PAIRS} FROM unseen").to_pandas()
    result = serving.approx_recommend_items(spark, any_dir).toPandas()
    assert_top_ten_recall(result, scores.rename(columns={"score": "true_score"}))


def test_approx_similar_users(spark, any_dir):
    vectors = {
        key: x
        for (side, key), x in load_stored_vectors(any_dir).items()
        if side == "user"
    }
    normalized = pd.DataFrame(
        {key: x / np.linalg.norm(x) for key, x in vectors.items() if x.any()}
    )
    cosines = (normalized.T @ normalized).rename_axis(
        index="user_id", columns="neighbor_id"
    )
    scores = (
        cosines.stack()
        .rename("true_score")
        .reset_index()
        .query("user_id != neighbor_id")
    )
    assert_top_ten_recall(
        serving.approx_similar_users(spark, any_dir).toPandas(), scores
    )
