"""Test that every job with a SQL equivalent returns the same rows as its reference query."""

import pytest

from factorloom.plans import (
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    serving,
    serving_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_rows, run_sql

CASES = [
    (ingest.read_ratings, ingest_sql.PARSED_LINES),
    (ingest.read_folds, ingest_sql.TYPED_FOLDS),
    (ingest.save_factors, ingest_sql.SAVED_VECTORS),
    (ingest.import_saved_factors, ingest_sql.PRINTED_RECORDS),
    (ingest.merge_rating_feed, ingest_sql.MERGED_RATINGS),
    (ingest.upsert_user_factors, ingest_sql.UPSERTED_USERS),
    (preparation.split_fold, preparation_sql.FOLD_SPLIT),
    (preparation.split_latest_per_user, preparation_sql.LATEST_SPLIT),
    (preparation.entity_ids, preparation_sql.INDEXED_ENTITIES),
    (preparation.dataset_counts, preparation_sql.SPLIT_SIZES),
    (preparation.validate_ratings, preparation_sql.RATING_REPORT),
    (preparation.validate_factors, preparation_sql.VECTOR_REPORT),
    (preparation.fold_overlap, preparation_sql.FOLD_OVERLAP),
    (steps.init_factors, steps_sql.INITIAL_VECTORS),
    (steps.init_user_factors, steps_sql.INITIAL_USER_VECTORS),
    (steps.init_item_factors, steps_sql.INITIAL_ITEM_VECTORS),
    (steps.join_factors, steps_sql.RATINGS_WITH_VECTORS),
    (steps.predict, steps_sql.RATING_PREDICTIONS),
    (steps.residuals, steps_sql.RESIDUALS),
    (steps.gradient_terms, steps_sql.GRADIENT_TERMS),
    (steps.user_gradient_terms, steps_sql.USER_GRADIENT_TERMS),
    (steps.item_gradient_terms, steps_sql.ITEM_GRADIENT_TERMS),
    (steps.squared_error, steps_sql.SQUARED_ERROR),
    (steps.l2_penalty, steps_sql.SIDE_PENALTIES),
    (steps.objective, steps_sql.OBJECTIVE),
    (steps.update_user_factors, steps_sql.UPDATED_USER_VECTORS),
    (steps.update_item_factors, steps_sql.UPDATED_ITEM_VECTORS),
    (steps.score_and_step, steps_sql.STEP_REPORT),
    (evaluation.rmse, evaluation_sql.HELD_OUT_ERROR),
    (evaluation.rmse_by_fold, evaluation_sql.FOLD_ERRORS),
    (evaluation.baseline_rmse, evaluation_sql.BASELINE_ERRORS),
    (evaluation.error_by_activity, evaluation_sql.ERRORS_BY_ACTIVITY),
    (evaluation.worst_fit_entities, evaluation_sql.WORST_FIT_ENTITIES),
    (evaluation.prediction_calibration, evaluation_sql.CALIBRATION),
    (evaluation.pair_order_accuracy, evaluation_sql.PAIRWISE_CONCORDANCE),
    (evaluation.ranking_metrics, evaluation_sql.RANKING_METRICS),
    (evaluation.recommendation_exposure, evaluation_sql.EXPOSURE),
    (evaluation.compare_models, evaluation_sql.PAIRED_COMPARISON),
    (serving.predict_requests, serving_sql.REQUEST_PREDICTIONS),
    (serving.rerank_requests, serving_sql.RANKED_CANDIDATES),
    (serving.recommend_items, serving_sql.TOP_ITEMS),
    (serving.item_audiences, serving_sql.TOP_USERS),
    (serving.similar_items, serving_sql.NEAREST_ITEMS),
    (serving.point_in_time_scores, serving_sql.POINT_IN_TIME_RESIDUALS),
    (streams.stream_read_folds, streams_sql.FOLD_TOTALS),
    (streams.stream_latest_ratings, streams_sql.CURRENT_RATINGS),
    (streams.stream_residuals, streams_sql.EVENT_RESIDUALS),
    (streams.stream_daily_rmse, streams_sql.DAILY_ERRORS),
    (streams.stream_cold_entities, streams_sql.COLD_START_ENTITIES),
    (streams.stream_request_outcomes, streams_sql.REQUEST_OUTCOMES),
]
parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES]
)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, sample_dir, job, sql):
    assert_same_rows(job(spark, sample_dir), run_sql(sample_dir, sql))


@parametrize_jobs
def test_matches_sql_on_edge_cases(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, sql))
