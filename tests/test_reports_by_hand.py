"""Report tests on a dataset small enough to compute every expected value by hand."""

from datetime import datetime
from math import log2, nan, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.model import Penalty
from factorloom.operators import diagnostics, scoring, uncertainty
from factorloom.plans import evaluation, ingest, preparation, serving
from factorloom.sources.tables import SCHEMAS, TableCatalog
from factorloom.sources.versions import VersionedStore
from tests.helpers import make_model, make_ratings_df


def make_date(day: int) -> datetime:
    return datetime(2025, 1, day)


def vector(first_value: float) -> list[float]:
    return [first_value] + [0.0] * 9


TABLES = {
    "user_factors": [(1, vector(1)), (2, vector(2)), (4, [1.0]), (5, vector(nan))],
    "item_factors": [(10, vector(1)), (20, vector(2)), (30, vector(3)), (50, None)],
    # The first four rows are scorable: predictions 1, 2, 2 and 2, residuals -3, 0, -1 and 1.
    "ratings": [
        (1, 10, 4.0, 0, make_date(2)),
        (1, 20, 2.0, 1, make_date(1)),
        (2, 10, 3.0, 0, make_date(1)),
        (2, 10, 1.0, 1, make_date(1)),
        (3, 40, 5.0, 0, None),
        (None, 10, 1.0, 0, None),
        (1, 20, nan, 1, None),
    ],
    "user_factor_updates": [
        (7, 1, vector(2), make_date(2)),
        (8, 2, vector(3), make_date(2)),
        (9, 1, [], make_date(3)),
        (9, 1, [], make_date(3)),
    ],
    "rating_feed": [
        (1, 1, 20, 3.0, make_date(2), make_date(9)),
        *[(2, 1, 20, 3.5, make_date(4), make_date(9))] * 2,
    ],
    "score_requests": [
        (1, 2, item, make_date(1)) for item in (10, 10, 30, 40, 60, None)
    ],
    "model_lines": [
        ("model_U", 0, 1, "(1, array([ 0.5,"),
        ("model_U", 0, 2, "  2. ]))"),
        ("model_V", 0, 1, "(2, array([1., ..., 3.]))"),
        ("model_V", 0, 2, "(3, array([-1.]))"),
    ],
}

BASELINES = {
    "global_mean": (sqrt(20.75 / 3), sqrt(13 / 2)),
    "item_mean": (sqrt(25.25 / 3), sqrt(10.25 / 2)),
    "user_mean": (sqrt(20.25 / 3), sqrt(8 / 2)),
}
EXPECTED = {
    evaluation.baseline_rmse: [
        (name, fold, errors[fold], sum(errors) / 2)
        for name, errors in BASELINES.items()
        for fold in (0, 1)
    ],
    evaluation.error_by_activity: [
        ("item", 1, 1, 1, 0, 0),
        ("item", 2, 1, 3, sqrt(11 / 3), -1),
        ("user", 2, 2, 4, sqrt(11 / 4), -0.75),
    ],
    evaluation.prediction_calibration: [(2, 1, 1, 4, 3), (4, 3, 2, 2, sqrt(2 / 3))],
    evaluation.ranking_metrics: [(1, 1, 1, 0.1, 1, 1 / log2(3))],
    evaluation.recommendation_exposure: [
        (0, 1, 1, 2, 2 / 3),
        (1, 1, 1, 1, 1 / 3),
        (2, 1, 0, 0, 0),
    ],
    # Per-user MSE changes from 4.5 to 4 and from 1 to 2.
    evaluation.compare_models: [(2, 4, sqrt(11 / 4), sqrt(3), 1, -0.25, 0.75)],
    serving.rerank_requests: [
        (1, 2, 10, 2, "model", 3),
        (1, 2, 30, 6, "model", 1),
        (1, 2, 40, 5, "item_mean", 2),
        (1, 2, 60, None, "none", 4),
    ],
    serving.point_in_time_scores: [(1, None, 2, -1), (2, 7, 4, 0.5)],
    preparation.fold_overlap: [(0, 3, 1, 1, 1, 1), (1, 2, 0, 1, 1, 1)],
    preparation.validate_ratings: [
        (0, 4, 1, 0, 0, 3, 0, 3, 5, 4),
        (1, 3, 0, 0, 1, 2, 0, 1, 2, 1.5),
    ],
    preparation.validate_factors: [
        ("item", 10, 3, "ok", 1),
        ("item", 20, 1, "ok", 2),
        ("item", 30, 0, "unrated", 3),
        ("item", 40, 1, "missing", None),
        ("item", 50, 0, "null_vector", None),
        ("user", 1, 2, "ok", 1),
        ("user", 2, 2, "ok", 2),
        ("user", 3, 1, "missing", None),
        ("user", 4, 0, "wrong_length", None),
        ("user", 5, 0, "non_finite", None),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("by-hand")
    for name, rows in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.table(list(zip(*rows)), schema), path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, folder, job):
    rows = sorted(map(tuple, job(spark, folder).collect()))
    assert rows == [pytest.approx(row) for row in EXPECTED[job]]


def test_split_latest_per_user(spark, folder):
    assert sorted(preparation.split_latest_per_user(spark, folder).collect()) == [
        ("test", 1, 10, 4, make_date(2)),
        ("test", 2, 10, 3, make_date(1)),
        ("train", 1, 20, 2, make_date(1)),
        ("train", 2, 10, 1, make_date(1)),
        ("train", 3, 40, 5, None),
    ]


def test_entity_ids(spark, folder):
    rows = sorted(preparation.entity_ids(spark, folder).collect())
    assert [row[1:3] for row in rows] == [
        (10, 3),
        (20, 1),
        (40, 1),
        (1, 2),
        (2, 2),
        (3, 1),
    ]
    assert all(
        {row.dense_index for row in side} == {0, 1, 2} for side in (rows[:3], rows[3:])
    )


def test_worst_fit(spark, folder):
    catalog = TableCatalog(spark, folder)
    result = diagnostics.worst_fit(
        catalog.usable_ratings(), catalog.model(), 1, min_ratings=2
    )
    expected = ("item", 1, 10, 3, sqrt(11 / 3), 1), ("user", 1, 1, 2, sqrt(4.5), 9 / 11)
    assert sorted(map(tuple, result.collect())) == [
        pytest.approx(row) for row in expected
    ]


def test_invalid_updates_are_quarantined_and_deduplicated(spark, folder, tmp_path):
    ingest.upsert_user_factors(spark, folder, str(tmp_path))
    assert VersionedStore(spark, str(tmp_path)).read("rejected").collect() == [
        (9, 1, [], make_date(3))
    ]


def test_l2_penalty_is_zero_for_empty_factor_table(spark):
    penalties = scoring.l2_penalty(
        make_model(spark, {1: [3.0, 4.0]}, {}), Penalty(2.0, 1.0)
    )
    assert sorted(penalties.collect()) == [("item", 0, 0), ("user", 1, 50)]


def test_sparse_bin_falls_back_to_pooled_residuals(spark):
    model = make_model(spark, {1: [1.0]}, {1: [1.0], 2: [2.0], 3: [3.0]})
    ratings = make_ratings_df(spark, [(1, 1, 0.0), (1, 1, 3.0)] * 20 + [(1, 2, 2.0)])
    pairs = make_ratings_df(spark, [(1, item, 0.0) for item in (1, 2, 3)])
    intervals = uncertainty.prediction_intervals(pairs, ratings, model).select(
        "low", "high"
    )
    assert sorted(intervals.collect()) == [(0, 3), (1, 4), (2, 5)]
