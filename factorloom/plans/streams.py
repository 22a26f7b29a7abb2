"""Streaming jobs that process all available input and return the current result.

Rerunning a job with the same ``out_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from factorloom.plans.settings import N_FOLDS, PENALTY, resolve_output_dir
from factorloom.sources import storage
from factorloom.sources.rating_text import unpack_folds
from factorloom.sources.tables import TableCatalog
from factorloom.streaming import ingest, learning, monitoring, outcomes


def stream_read_folds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the text files arriving under ``inbox``, and maintain running totals per fold."""
    output_dir = resolve_output_dir(spark, out_dir, "arriving-folds")
    if not storage.exists(spark, f"{output_dir}/inbox"):
        unpack_folds(
            TableCatalog(spark, data_dir).read("rating_lines"),
            f"{output_dir}/inbox",
            N_FOLDS,
        )
    lines_df = ingest.read_fold_line_stream(spark, f"{output_dir}/inbox", N_FOLDS)
    return ingest.ingest_folds(lines_df, output_dir).catch_up()


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating for each user-item pair, applying upserts and deletes."""
    output_dir = resolve_output_dir(spark, out_dir, "latest-ratings")
    return ingest.upsert_current_ratings(
        TableCatalog(spark, data_dir).stream("rating_feed"), output_dir
    ).catch_up()


def stream_residuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each incoming rating exactly once against the stored model."""
    catalog = TableCatalog(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "scored-events")
    return monitoring.score_events(
        catalog.stream("rating_feed"), catalog.model(), output_dir
    ).catch_up()


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the stored model's daily RMSE and coverage to help decide when to retrain."""
    catalog = TableCatalog(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "daily-error")
    return monitoring.track_daily_error(
        catalog.stream("rating_feed"), catalog.model(), output_dir
    ).catch_up()


def stream_cold_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track cold-start users and items that have ratings but no valid vector in the model."""
    catalog = TableCatalog(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "cold-entities")
    return monitoring.track_cold_start_entities(
        catalog.stream("rating_feed"), catalog.model(), output_dir
    ).catch_up()


def stream_user_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit each active user's vector as their ratings arrive."""
    catalog = TableCatalog(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "user-vectors")
    feed_df = catalog.stream("rating_feed")
    model = catalog.model()
    return learning.update_user_vectors(
        feed_df, model.items, model.rank, PENALTY.user, output_dir
    ).catch_up()


def stream_daily_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the stored model online, with one gradient step on each day's new ratings."""
    catalog = TableCatalog(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "daily-training")
    return learning.train_daily(
        catalog.stream("rating_feed"), catalog.model(), output_dir
    ).catch_up()


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each scored candidate to its first rating, if any, within 24 hours of the request."""
    catalog = TableCatalog(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "request-outcomes")
    requests_df = catalog.stream("score_requests")
    feed_df = catalog.stream("rating_feed")
    return outcomes.track_request_outcomes(requests_df, feed_df, output_dir).catch_up()
