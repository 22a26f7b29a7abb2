"""Test recommendation explanations when users span multiple blocks."""

import numpy as np
import pytest

from factorloom.operators import recommending
from tests.helpers import make_model

PAIR_SCHEMA = "user_id long, item_id long"


def test_explanations_are_exact_without_materializing_pairwise_rows(spark, monkeypatch):
    monkeypatch.setattr(recommending, "PAIRS_PER_BLOCK", 40, raising=False)
    # Each vector appears twice, creating ties. Item 60 has a zero vector and item 61 has no vector.
    vectors = np.tile(np.random.default_rng(0).normal(size=(30, 3)), (2, 1))
    model = make_model(
        spark, {0: [1.0] * 3}, dict(enumerate([*vectors.tolist(), [0.0] * 3]))
    )
    likes = {0: range(62), 1: [40, 10, 10], 2: [60, 61], 3: [], None: [5]}
    liked_df = spark.createDataFrame(
        [(user, k) for user in likes for k in likes[user]], PAIR_SCHEMA
    )
    recommendations_df = spark.createDataFrame(
        [(user, k) for user in likes for k in (3, 47, 60, 61)], PAIR_SCHEMA
    )
    explained_df = recommending.explain(recommendations_df, liked_df, model)
    assert "unit#" not in explained_df._jdf.queryExecution().executedPlan().toString()

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = explained_df.collect()
    assert len(rows) == 20
    for user, item, *actual in rows:
        expected = [None, None]
        if user in (0, 1) and item < 60:
            neg_cosine, nearest_item = min(
                (-sum(normalized[item] * normalized[k]), k)
                for k in likes[user]
                if k < 60
            )
            expected = [nearest_item, pytest.approx(-neg_cosine, abs=1e-14)]
        assert actual == expected
