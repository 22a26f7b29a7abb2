"""Test that a gradient descent sweep shuffles about one vector per ID, regardless of block count."""

from dataclasses import replace
from pathlib import Path

import pytest

from factorloom.model import Model, Penalty
from factorloom.operators.gradients import random_vectors
from factorloom.operators.ratings import Split
from factorloom.sources.storage import ScratchSpace
from factorloom.training import descent, matrix, workflows
from factorloom.training.resumable import train_resumably
from tests.helpers import assert_same_vectors, collect_vectors

OPTIONS = descent.Options(
    rank=20, penalty=Penalty(0.5, 0.25), scaling="busiest", max_iter=2
)
N_USERS, N_ITEMS = 500, 400
MODEL_BYTES = 8 * OPTIONS.rank * (N_USERS + N_ITEMS)


@pytest.fixture
def ratings(spark, configure):
    configure({"spark.factorloom.min_ratings_to_stripe": 1})
    configure({"spark.factorloom.ratings_per_block": 4000})
    id_exprs = f"id % {N_USERS} AS user_id", f"pmod(xxhash64(id), {N_ITEMS}) AS item_id"
    df = spark.range(16_000, numPartitions=2)
    return df.selectExpr(
        *id_exprs, "double(1 + id % 5) AS rating", "int(id % 3) AS fold"
    )


@pytest.fixture
def shuffled(spark, monkeypatch) -> list[float]:
    """Record the shuffle write size of each saved pack table as a multiple of the model size."""
    monkeypatch.setitem(
        matrix.SWEEP_SETTINGS,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "false",
    )
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    shuffle_ratios = []
    original_save = ScratchSpace.save

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def save_and_record_shuffle(scratch, *args, **kwargs):
        files_before = list_shuffle_files()
        df = original_save(scratch, *args, **kwargs)
        if "pack" in df.columns:
            n_bytes = sum(
                file.stat().st_size for file in list_shuffle_files() - files_before
            )
            shuffle_ratios.append(n_bytes / MODEL_BYTES)
        return df

    monkeypatch.setattr(ScratchSpace, "save", save_and_record_shuffle)
    return shuffle_ratios


def test_folds_exceeding_block_memory_limit_use_separate_sweeps(
    ratings, configure, shuffled
):
    configure({"spark.factorloom.vector_bytes_per_block": 2 * MODEL_BYTES})
    workflows.cross_validate(ratings, 3, OPTIONS, folds=[0, 1])
    assert 0.5 < max(shuffled) < 1.5 and len(shuffled) == 2 * (1 + OPTIONS.max_iter)


def test_folds_within_block_memory_limit_share_sweeps(ratings, shuffled):
    workflows.cross_validate(ratings, 3, OPTIONS)
    assert 0.5 < max(shuffled) / 3 < 1.5 and len(shuffled) == 1 + OPTIONS.max_iter


def test_random_init_saves_each_step_once(ratings, shuffled):
    descent.train(ratings, replace(OPTIONS, save_every=1))
    assert 0.5 < max(shuffled) < 1.5 and len(shuffled) == 1 + OPTIONS.max_iter


def test_resumed_run_matches_uninterrupted_run(ratings, shuffled, tmp_path):
    train_resumably(ratings, str(tmp_path), OPTIONS, pause_after=1)
    fits = train_resumably(ratings, str(tmp_path), OPTIONS)[0], descent.train(
        ratings, OPTIONS
    )
    assert 0.5 < max(shuffled) < 1.5
    resumed, uninterrupted = (sorted(fit.model.stacked().collect()) for fit in fits)
    assert resumed == uninterrupted


def test_history_matches_between_striped_and_unstriped_layouts(
    ratings, configure, shuffled
):
    trials = [descent.Trial(Split.holding_out(0, 3), OPTIONS)]
    (striped,) = descent.run_trials(ratings, trials)
    assert 0.5 < max(shuffled) < 1.5
    configure({"spark.factorloom.min_ratings_to_stripe": 10**9})
    (unstriped,) = descent.run_trials(ratings, trials)
    for actual, expected in zip(striped.history, unstriped.history, strict=True):
        assert actual[2:] == pytest.approx(expected[2:], rel=1e-12)


def test_scaled_steps_count_ratings_across_all_stripes(ratings, configure, shuffled):
    options = replace(OPTIONS, gain=0.05, scaling="own")
    striped = collect_vectors(descent.train(ratings, options).model.stacked())
    assert 0.5 < max(shuffled) < 1.5
    configure({"spark.factorloom.min_ratings_to_stripe": 10**9})
    unstriped = collect_vectors(descent.train(ratings, options).model.stacked())
    assert_same_vectors(striped, unstriped, atol=1e-14)


def test_warm_start_shuffles_one_vector_per_id(ratings, shuffled):
    initial_model = Model.from_stacked(
        random_vectors(ratings, OPTIONS.rank), OPTIONS.rank
    )
    initial_model = replace(
        initial_model, users=initial_model.users.filter("user_id > 0")
    )
    model, _ = descent.train(ratings, OPTIONS, initial_model)
    assert 0.5 < shuffled[-1] < 1.5 and model.stacked().count() == N_USERS - 1 + N_ITEMS


def test_no_sweep_runs_after_convergence(ratings, shuffled):
    _, run = descent.train(ratings, replace(OPTIONS, max_iter=5, epsilon=1e99))
    assert run.stop == descent.StopDecision("converged", 2)
    assert 0.5 < max(shuffled) < 1.5 and len(shuffled) == 1 + run.stop.steps
