"""Test model compression, alignment, explanations and implicit-feedback training against NumPy."""

import numpy as np
import pytest

from factorloom.operators import structure
from factorloom.plans import evaluation, ingest_sql, serving, serving_sql, training
from tests.brute_force import entities, load, rmse, filter_scorable, load_stored_vectors
from tests.helpers import assert_same_vectors, make_model, run_sql, collect_vectors


def to_factor_matrices(vectors: dict) -> list[np.ndarray]:
    keys = sorted(vectors)
    return [
        np.array([vectors[key] for key in keys if key[0] == side])
        for side in ("user", "item")
    ]


def test_low_rank_model_compresses_losslessly(spark):
    model = make_model(
        spark, {1: [1.0, 2.0, 0.0], 2: [2.0, 4.0, 0.0]}, {1: [1.0, 1.0, 5.0]}
    )
    compressed = to_factor_matrices(
        collect_vectors(structure.compress(model, 2).stacked())
    )
    np.testing.assert_allclose(np.inner(*compressed), [[3], [6]])


def test_alignment_reverses_reflection_and_reports_drift(spark):
    target = make_model(spark, {1: [2.0, 0.0]}, {1: [0.0, 3.0]})
    reflected = make_model(spark, {1: [0.0, 2.0], 2: [5.0, 7.0]}, {1: [4.0, 0.0]})
    rows = sorted(structure.align_model(reflected, target).collect())
    np.testing.assert_allclose(
        [row.factors for row in rows], [[0, 4], [2, 0], [7, 5]], atol=1e-12
    )
    assert [row.drift for row in rows] == pytest.approx([1, 0, None])


def test_imported_model_alignment_matches_orthogonal_procrustes(spark, sample_dir):
    records = (
        run_sql(sample_dir, ingest_sql.PRINTED_RECORDS)
        .to_pandas()
        .dropna(subset="factors")
    )
    sorted_records = records.sort_values(["file_no", "line_no"]).itertuples()
    imported = {
        (r.side, int(r.entity_id)): r.factors
        for r in sorted_records
        if len(r.factors) == 10
    }
    stored = load_stored_vectors(sample_dir)
    left, _, right = np.linalg.svd(
        sum(np.outer(imported[k], stored[k]) for k in imported if k in stored)
    )
    expected = {key: vector @ left @ right for key, vector in imported.items()}
    assert_same_vectors(
        collect_vectors(evaluation.align_models(spark, sample_dir)), expected
    )


def test_each_recommendation_is_explained_by_most_similar_liked_item(spark, any_dir):
    vectors = load_stored_vectors(any_dir).items()
    normalized = {
        key: v / np.linalg.norm(v)
        for (side, key), v in vectors
        if side == "item" and v.any()
    }
    liked = (
        load(any_dir, "usable WHERE rating >= 4").groupby("user_id").item_id.agg(set)
    )
    expected = {}
    for recommendation in run_sql(any_dir, serving_sql.TOP_ITEMS).to_pylist():
        user, item = recommendation["user_id"], recommendation["item_id"]
        candidates = (
            liked.get(user, set()) & normalized.keys() if item in normalized else ()
        )
        scored = [
            (-round(normalized[item] @ normalized[candidate], 12), candidate)
            for candidate in candidates
        ]
        expected[user, item] = (
            (min(scored)[1], -min(scored)[0]) if scored else (None, None)
        )
    rows = serving.explain_recommendations(spark, any_dir).collect()
    assert len(rows) == len(expected)
    assert all(row[2:] == pytest.approx(expected[row[:2]], abs=1e-9) for row in rows)


def test_implicit_model_outperforms_popularity_baseline(spark, sample_dir):
    rows = load(sample_dir, "in_folds")
    train = rows[rows.fold > 0]
    vectors = collect_vectors(training.train_implicit(spark, sample_dir))
    assert vectors.keys() == entities(train)
    ids = (np.unique(train.user_id), np.unique(train.item_id))
    scores = np.inner(*to_factor_matrices(vectors))
    seen, held_out = np.zeros((2, *scores.shape), bool)
    for mask, ratings in ((seen, train), (held_out, filter_scorable(rows, vectors))):
        mask[
            ids[0].searchsorted(ratings.user_id), ids[1].searchsorted(ratings.item_id)
        ] = True
    users, items = np.nonzero(held_out & ~seen)

    def compute_mean_rank(score_matrix: np.ndarray) -> float:
        ranked_higher = (
            np.sign(score_matrix[users] - score_matrix[users, items][:, None]) + 1
        ) / 2
        return (ranked_higher * ~seen[users]).sum(1).mean() + 0.5

    assert compute_mean_rank(scores) <= 0.9 * compute_mean_rank(
        np.broadcast_to(seen.sum(0), seen.shape)
    )
