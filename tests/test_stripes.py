"""Tests for gradient descent on a striped block grid, which writes less for the same results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from factorloom.model import ITEM, USER, Model, Penalty
from factorloom.operators.gradients import random_vectors
from factorloom.operators.ratings import Split
from factorloom.sources import storage
from factorloom.training.blocks import CELL_DTYPE
from factorloom.training.descent import Options, StopDecision, train
from factorloom.training.stripes import BlockGrid, StripedMatrix
from factorloom.training.workflows import cross_validate
from tests.brute_force import ReferenceDescent, squared_error
from tests.helpers import assert_same_vectors, make_ratings_df, collect_vectors

ALL_FOLDS = Split((0, 1, 2))
OPTIONS = Options(
    rank=3, penalty=Penalty(0.5, 0.25), scaling="busiest", max_iter=3, save_every=2
)


@pytest.fixture(autouse=True)
def striped(configure):
    configure({"spark.factorloom.min_ratings_to_stripe": 1})


@pytest.fixture
def skewed(configure) -> pd.DataFrame:
    """Return ratings with a hot user and item that span blocks, and two single-fold ids."""
    configure({"spark.factorloom.ratings_per_block": 150})
    configure({"spark.factorloom.min_ratings_to_spread": 1})
    rng = np.random.default_rng(3)
    users = rng.integers(-20, 40, 900)
    items = rng.integers(-10, 20, 900)
    users[:450], items[:300], items[450:600], users[-1], items[-2] = (
        5,
        5,
        5,
        2**62,
        -(2**62),
    )
    columns = users, items, rng.integers(10, 51, 900) / 10, rng.integers(0, 3, 900)
    return pd.DataFrame(dict(zip(("user_id", "item_id", "rating", "fold"), columns)))


@pytest.fixture
def ratings(spark, skewed):
    return make_ratings_df(spark, skewed.itertuples(index=False))


def test_folds_trained_in_shared_passes_match_brute_force(skewed, ratings):
    initial = collect_vectors(random_vectors(ratings, OPTIONS.rank))
    for fold, run in cross_validate(ratings, 3, OPTIONS).runs.items():
        expected = ReferenceDescent(skewed[skewed.fold != fold], initial, 0.5, 0.25)
        error = squared_error(skewed[skewed.fold == fold], expected.run(2))
        assert run.history[-1].objective == pytest.approx(expected.objective(), 1e-12)
        assert run.history[-1].test_error == pytest.approx(error, 1e-12)


def test_step_over_three_stripes_can_be_rolled_back(configure, skewed, ratings):
    def roll_back_second_step(run):
        return StopDecision("test_error", 1) if len(run.history) == 3 else None

    configure({"spark.factorloom.vector_bytes_per_block": 8 * 3 * 30})
    initial = collect_vectors(random_vectors(ratings, OPTIONS.rank))
    model, run = train(ratings, OPTIONS, stop_rule=roll_back_second_step)
    assert_same_vectors(
        collect_vectors(model.stacked()),
        ReferenceDescent(skewed, initial, 0.5, 0.25).run(1),
    )
    expected = ReferenceDescent(skewed, initial, 0.5, 0.25)
    expected.run(2)
    assert run.history[-1].objective == pytest.approx(expected.objective(), 1e-12)


def test_blocks_are_bounded_and_never_read_a_full_factor_table(configure, ratings):
    configure({"spark.factorloom.vector_bytes_per_block": 8 * 3 * 30})
    with StripedMatrix(ratings, [ALL_FOLDS], [3], sides_per_sweep=2) as matrix:
        grid = matrix.layout
        assert grid.stripes == {USER: 3, ITEM: 2} and matrix.spread_sides == {
            "user",
            "item",
        }
        sizes = (
            matrix.lists.selectExpr("block", "length(cells) AS n")
            .groupBy("block")
            .sum("n")
        )
        for block, n_bytes in sizes.collect():
            assert n_bytes / CELL_DTYPE.itemsize < 100
            assert len(grid.reads(block)[1]) <= (grid.blocks_per_side + 1) // 2


def test_grid_is_disabled_when_arrow_does_not_support_filesystem(ratings, monkeypatch):
    monkeypatch.setattr(
        storage, "qualified", lambda spark, path: f"unknown://host{path}"
    )
    with StripedMatrix(ratings, [ALL_FOLDS], [3], sides_per_sweep=2) as matrix:
        assert not isinstance(matrix.layout, BlockGrid)


def test_rejects_duplicate_vectors_for_one_id(ratings):
    initial = Model.from_stacked(random_vectors(ratings, OPTIONS.rank), OPTIONS.rank)
    with_duplicate = Model(
        initial.users,
        initial.items.union(initial.items.where("item_id = 5")),
        initial.rank,
    )
    with pytest.raises(PythonException, match="exactly one vector"):
        train(ratings, OPTIONS, with_duplicate)
