"""Operator tests on edge-case inputs: skewed keys, ties, duplicates and long chains."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from factorloom.functions.arrays import solve_ridge, to_list_array
from factorloom.functions.cones import Cones
from factorloom.functions.top_scores import search_cell
from factorloom.functions.vectors import dot
from factorloom.model import SIDES, Model, Penalty
from factorloom.operators import (
    diagnostics,
    feeds,
    gradients,
    graph,
    nearest,
    structure,
)
from factorloom.operators.ordered import with_running_aggregates
from factorloom.operators.ratings import Split, label_split
from factorloom.operators.scoring import filter_scorable
from factorloom.plans import ingest
from factorloom.plans.serving import TARGET_RECALL
from factorloom.sources.tables import TableCatalog
from tests.helpers import assert_same_rows, make_model, make_ratings_df, make_vectors_df


def test_running_aggregates_match_window_when_key_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(4000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 3 > 0 THEN id % 11 END AS key",
        "if(id < 300 OR id > 3900, hash(id) % 100, NULL) AS value",
    )
    functions = {"total": F.sum, "most": F.max, "least": F.min}
    aggregates = {name: (function, "value") for name, function in functions.items()}
    result = with_running_aggregates(df, ["key"], [desc("id")], **aggregates)
    window = Window.partitionBy("key").orderBy(desc("id"))
    expected = df.withColumns(
        {name: f("value").over(window) for name, f in functions.items()}
    )
    assert_same_rows(result, expected.toArrow())


def test_single_fold_is_labelled_as_both_train_and_test(spark):
    ratings = make_ratings_df(spark, [(1, 2, 3.0, 0), (1, 2, 3.0, 1)])
    labelled_df = label_split(ratings, Split.holding_out(0, 1))
    assert sorted(labelled_df.collect()) == [
        ("test", 1, 2, 3.0, 0),
        ("train", 1, 2, 3.0, 0),
    ]


@pytest.mark.parametrize("rank", [1, 32, 100])
def test_dot_product_at_any_rank(spark, rank):
    vector = np.random.default_rng(0).normal(size=rank + 2)
    result = make_vectors_df(spark, {1: vector}).select(
        dot("vector", "vector", rank, offset=2)
    )
    assert result.first()[0] == pytest.approx(vector[2:] @ vector[2:])


def test_solve_ridge_handles_penalty_lost_to_rounding():
    features = np.full(3, 2.0**40)
    fitted = solve_ridge(
        np.outer(features, features)[None], 4.0 * features[None], penalty=0.5
    )
    np.testing.assert_allclose(fitted[0], 4.0 * features / (features @ features))


@pytest.fixture
def busy_join(spark, configure):
    """Return ratings skewed on one user and one item, and a model. Disables broadcast joins."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    ratings = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 1, id % 997) user_id",
        "if(id % 3 > 0, 1, id % 991) item_id",
        "rand(1) rating",
    )
    tables = (
        spark.range(1000).selectExpr(f"id {s.key}", f"array(1D) {s.vector}")
        for s in SIDES
    )
    return ratings, Model(*tables, rank=1)


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("side", SIDES, ids=lambda side: side.name)
def test_gradient_step_uses_skew_joins_and_no_python_udfs(busy_join, side):
    plan = get_executed_plan(gradients.step_side(*busy_join, side, 0.001, Penalty()))
    assert plan.count("skew=true") == 2 and "Python" not in plan


@pytest.mark.parametrize(
    "keys", [["user_id"], ["item_id"], ["user_id", "item_id"]], ids=str
)
def test_filter_scorable_uses_skew_joins_for_any_downstream_grouping(busy_join, keys):
    plan = get_executed_plan(filter_scorable(*busy_join).groupBy(*keys).sum("rating"))
    assert plan.count("skew=true") == 2


@pytest.mark.parametrize("unit_length", [False, True])
def test_cone_upper_bounds_hold_and_prune_most_cones(unit_length):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20_500, 5)) * [3, 1, 1, 0.1, 0] + [1, 2, 0, 0, 1]
    if unit_length:
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries, candidates = vectors[:500], vectors[500:]
    index = Cones.fit(candidates[:2000], 63, unit_length)
    cone_ids, norms, angles = index.place(candidates)
    used_ids = np.unique(cone_ids)
    scores = queries @ candidates.T
    maxima = (
        np.array([x[cone_ids == c].max() for c in used_ids]) for x in (norms, angles)
    )
    bounds = index.ceilings(queries, used_ids, *maxima)
    assert (
        bounds >= np.column_stack([scores[:, cone_ids == c].max(1) for c in used_ids])
    ).all()
    assert (bounds >= np.sort(scores)[:, -10, None]).mean() < 0.25


@pytest.fixture
def small_cells(monkeypatch):
    for name, value in {
        "CELL_SIZE": 25,
        "LEAF_SIZE": 6,
        "VISITS_PER_TASK": 200,
    }.items():
        monkeypatch.setattr(nearest, name, value)


@pytest.mark.parametrize("unit_length, share", [(False, 0.06), (True, 0.1)])
def test_pairs_scored_per_query_grow_sublinearly_with_candidates(unit_length, share):
    vectors = (
        np.random.default_rng(3).normal(size=(80_200, 8)) * np.linspace(0.5, 1.5, 8)
        + 0.3
    )
    if unit_length:
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries, avg_scored = vectors[-200:], {}
    no_exclusions = pa.array([[]] * 200, pa.list_(pa.int64()))
    for size, bound_scale in [(5000, 1.0), (80_000, 1.0), (80_000, 0.8)]:
        probes = {
            "query": to_list_array(queries),
            "bar": [-np.inf] * 200,
            "barred": no_exclusions,
        }
        probes = pa.table({**probes, "optimism": [bound_scale] * 200})
        candidates = pa.table(
            {"match_id": range(size), "vector": to_list_array(vectors[:size])}
        )
        top_k = search_cell(probes, candidates, 10, nearest.LEAF_SIZE, unit_length)
        true_ids = np.argsort(-queries @ vectors[:size].T)[:, :10]
        recall = np.mean(
            [np.isin(found, expected) for found, expected in zip(top_k.ids, true_ids)]
        )
        assert recall >= (1.0 if bound_scale == 1 else 0.9)
        avg_scored[size, bound_scale] = top_k.n_scored / len(queries)
    assert avg_scored[80_000, 1.0] < min(4 * avg_scored[5000, 1.0], share * 80_000)
    assert avg_scored[80_000, 0.8] < 0.75 * avg_scored[80_000, 1.0]


def test_approximate_top_k_prunes_candidates_and_keeps_high_recall(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_SIZE", 2000)
    rng = np.random.default_rng(8)
    queries = rng.normal(size=(1500, 10))
    candidates = rng.normal(size=(12_000, 10))
    tables = (
        make_vectors_df(spark, dict(enumerate(side))) for side in (queries, candidates)
    )
    rows = nearest.find_top_k_matches(*tables, 10, recall=TARGET_RECALL).collect()
    tenth_best = np.sort(queries @ candidates.T)[:, -10] - 1e-9
    assert len({row[::2] for row in rows}) == 15_000
    assert 0.9 <= np.mean([row.score >= tenth_best[row.query_id] for row in rows]) < 1


def test_top_k_is_exact_with_duplicates_zero_vectors_and_exclusions(spark, small_cells):
    rng = np.random.default_rng(4)
    queries, candidates = (rng.integers(-8, 16, (n, 4)) / 4 for n in (300, 900))
    queries[:40], candidates[100:400], candidates[400:420] = 0.0, [3.5, 3.5, 3, 3], 0.0
    is_excluded = rng.random((300, 900)) < 0.05
    is_excluded[[0, 50], :895], is_excluded[[1, 51]], is_excluded[[2, 52], :390] = (
        True,
        True,
        True,
    )
    excluded_df = spark.createDataFrame(
        np.argwhere(is_excluded).tolist() * 2, "query long, candidate long"
    )
    tables = (
        make_vectors_df(spark, dict(enumerate(side))) for side in (queries, candidates)
    )
    expected = []
    for query, scores in enumerate(queries @ candidates.T):
        allowed = [
            c for c in np.argsort(-scores, kind="stable") if not is_excluded[query, c]
        ]
        expected += [
            (query, rank, c, scores[c]) for rank, c in enumerate(allowed[:7], 1)
        ]
    assert (
        sorted(nearest.find_top_k_matches(*tables, 7, excluded_df).collect())
        == expected
    )


def test_exact_and_approximate_cosine_neighbors(spark, small_cells):
    vectors = np.random.default_rng(5).normal(size=(2000, 8))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_ids = np.argsort(2 * np.eye(2000) - normalized @ normalized.T)[:, :5]
    vectors[:2] *= [[1e200], [1e-200]]
    df = make_vectors_df(spark, {-1: [0.0] * 8, **dict(enumerate(vectors))})
    exact, approx = (
        sorted(nearest.find_most_similar(df, 5, recall).collect())
        for recall in (1, 0.8)
    )
    assert [row.match_id for row in exact] == true_ids.ravel().tolist() and len(
        approx
    ) == len(exact)
    assert (
        0.77 <= np.mean([row.match_id in true_ids[row.query_id] for row in approx]) < 1
    )


def test_duplicate_vectors_are_neighbors_with_ties_broken_by_lowest_id(spark):
    duplicates_df = make_vectors_df(spark, {k: [1.0, 2.0] for k in range(50)})
    rows = nearest.find_most_similar(duplicates_df, 2).collect()
    assert {row[:3] for row in rows if row.query_id in (1, 49)} == {
        (1, 1, 0),
        (1, 2, 2),
        (49, 1, 0),
        (49, 2, 1),
    }


def test_top_k_with_empty_or_single_row_input(spark):
    empty_df = make_vectors_df(spark, {})
    one_row_df = make_vectors_df(spark, {1: [2.0, 0.0]})
    assert nearest.find_top_k_matches(one_row_df, empty_df, 3).isEmpty()
    assert nearest.find_top_k_matches(empty_df, one_row_df, 3).isEmpty()
    assert nearest.find_top_k_matches(one_row_df, one_row_df, 3).collect() == [
        (1, 1, 1, 4.0)
    ]


def test_pair_order_accuracy_with_many_distinct_ratings(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(6)
    items = rng.integers(0, 40, 700)
    ratings = rng.integers(0, 300, 700) / 7
    model = make_model(spark, {1: [1.0]}, {item: [item // 2] for item in range(40)})
    ratings_df = make_ratings_df(spark, zip([1] * 700, items, ratings))
    is_higher = ratings[:, None] > ratings
    margin = items[:, None] // 2 - items // 2
    expected = (
        1,
        is_higher.sum(),
        (is_higher & (margin > 0)).sum(),
        (is_higher & (margin == 0)).sum(),
    )
    assert diagnostics.pair_order_accuracy(ratings_df, model).first()[:4] == expected


def test_long_chain_is_one_connected_component(spark):
    chain = [(k + shift, k, 1.0) for k in range(150) for shift in (0, 1)]
    result = graph.connected_components(
        make_ratings_df(spark, [*chain, (-1, 500, 1.0), (500, -1, 1.0)])
    )
    sizes = result.groupBy("component_id", "n_users", "n_items").count().collect()
    assert sorted(sizes) == [(-1, 1, 1, 2), (0, 151, 150, 301), (500, 1, 1, 2)]


def test_k_core_cascades_removals_and_is_idempotent(spark):
    core_edges = [(1, 1, 1.0), (1, 1, 2.0), (1, 2, 1.0), (2, 1, 1.0), (2, 2, 1.0)]
    tail_edges = [(3, 2, 1.0), (3, 3, 1.0), (4, 3, 1.0), (4, 4, 1.0), (4, 4, 2.0)]
    core_df = graph.find_k_core(
        make_ratings_df(spark, core_edges + tail_edges).drop("fold"), 2
    )
    assert (
        sorted(core_df.collect())
        == core_edges
        == sorted(graph.find_k_core(core_df, 2).collect())
    )


def test_singular_values_are_zero_beyond_matrix_rank(spark):
    model = make_model(
        spark, {1: [0.3, 0.4, 0.1], 2: [0.6, 0.8, 0.2]}, {1: [3, 4, 0], 2: [0, 0, 0]}
    )
    first, *rest = structure.singular_values(model).collect()
    assert first == pytest.approx((1, 2.5 * 5**0.5, 1.0)) and rest == [
        (2, 0, 1),
        (3, 0, 1),
    ]
    assert structure.singular_values(make_model(spark, {1: [1.0]}, {})).collect() == [
        (1, 0.0, None)
    ]


@pytest.mark.parametrize("n_distinct", [1, 3, 8])
def test_all_segments_are_used_given_enough_distinct_vectors(spark, n_distinct):
    users = {k: [1e-9 * min(k, n_distinct - 1), 5.0] for k in range(300)}
    result = structure.segment_users(make_model(spark, users, {}), 8)
    assert result.select("segment").distinct().count() == n_distinct


def test_merge_and_upsert_are_idempotent(spark, odd_dir, tmp_path):
    for job in (ingest.merge_rating_feed, ingest.upsert_user_factors):
        first_df, rerun_df = (
            job(spark, odd_dir, str(tmp_path / job.__name__)) for _ in range(2)
        )
        assert_same_rows(rerun_df.drop("origin"), first_df.drop("origin").toArrow())


def test_upsert_handles_out_of_order_updates(spark, odd_dir):
    users, updates = map(
        TableCatalog(spark, odd_dir).read, ("user_factors", "user_factor_updates")
    )
    newer_applied_df = feeds.upsert_user_vectors(
        users, updates.filter("day(saved_at) > 2"), 10
    )
    result = feeds.upsert_user_vectors(
        newer_applied_df, updates.filter("day(saved_at) <= 2"), 10
    )
    assert_same_rows(result, feeds.upsert_user_vectors(users, updates, 10).toArrow())
