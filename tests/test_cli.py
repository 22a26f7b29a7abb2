"""End-to-end CLI tests, from input files to printed metrics and saved outputs."""

import numpy as np
import pandas as pd
import pytest

from factorloom.cli import discover_jobs, main
from factorloom.operators.gradients import random_vectors
from tests.brute_force import ReferenceDescent, squared_error
from tests.helpers import make_ratings_df, collect_vectors

ROWS = pd.DataFrame(
    [
        (1, 10, 5.0, 0),
        (2, 30, 1.0, 0),
        (1, 30, 3.0, 1),
        (2, 10, 4.0, 1),
        (3, 10, 2.0, 1),
    ],
    columns=["user_id", "item_id", "rating", "fold"],
)
FLAGS = "--rank 2 --gain 0.01 --user-penalty 0.5 --item-penalty 0.25 --max-iter 3 --seed 7".split()


@pytest.fixture
def folds(tmp_path):
    folds_dir = tmp_path / "folds"
    folds_dir.mkdir()
    for fold, rows in ROWS.groupby("fold"):
        rows.drop(columns="fold").to_csv(
            folds_dir / f"fold{fold}", header=False, index=False
        )
    return folds_dir


@pytest.fixture
def start(spark):
    return collect_vectors(
        random_vectors(make_ratings_df(spark, ROWS.itertuples(False)), rank=2, seed=7)
    )


def test_cross_validate_prints_mean_rmse(spark, folds, start, capsys):
    main(["cross-validate", str(folds), "2", *FLAGS], spark)
    fold_rmses = []
    for fold, test in ROWS.groupby("fold"):
        vectors = ReferenceDescent(ROWS[ROWS.fold != fold], start, 0.5, 0.25).run(
            2, 0.01
        )
        fold_rmses.append(np.sqrt(squared_error(test, vectors) / len(test)))
    assert str(np.mean(fold_rmses))[:10] in capsys.readouterr().out


def test_run_writes_result_and_side_outputs(spark, odd_dir, tmp_path):
    output_args = ["--out-dir", f"{tmp_path}/out", "--result", f"{tmp_path}/result"]
    main(["run", "validate_ratings", odd_dir, *output_args], spark)
    report = pd.read_parquet(tmp_path / "result")
    assert len(pd.read_parquet(tmp_path / "out/unusable")) == sum(
        report.n_rows - report.n_usable
    )
    with pytest.raises(SystemExit, match="keeps no files"):
        main(["run", "rmse", odd_dir, *output_args], spark)


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)
