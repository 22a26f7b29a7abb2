"""Jobs that evaluate the stored model."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.model import DEFAULT_RANK
from factorloom.operators import (
    diagnostics,
    estimates,
    recommending,
    scoring,
    structure,
    uncertainty,
)
from factorloom.operators.feeds import get_latest_user_vectors
from factorloom.operators.ratings import in_folds
from factorloom.plans.settings import FOLDS, HOLD_OUT, PENALTY
from factorloom.sources.printed_model import build_latest_model, parse_printed_model
from factorloom.sources.tables import TableCatalog


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE on the held-out fold, with and without unscorable rows."""
    tables = TableCatalog(spark, data_dir)
    return scoring.rmse(
        tables.usable_ratings().filter(in_folds(HOLD_OUT.test)), tables.model()
    )


def rmse_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE per fold, with and without unscorable rows."""
    tables = TableCatalog(spark, data_dir)
    return scoring.rmse(tables.usable_ratings(), tables.model(), "fold")


def sampled_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate RMSE and its uncertainty from a 10% random sample of the ratings."""
    tables = TableCatalog(spark, data_dir)
    return estimates.sampled_rmse(tables.usable_ratings(), tables.model(), fraction=0.1)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error per fold."""
    tables = TableCatalog(spark, data_dir)
    ratings = tables.usable_ratings().filter(in_folds(FOLDS))
    return estimates.error_quantiles(ratings, tables.model(), percents=(50, 90, 99))


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three mean-rating baselines that a trained model should outperform."""
    ratings = TableCatalog(spark, data_dir).usable_ratings()
    return diagnostics.baseline_rmse(ratings.filter(in_folds(FOLDS)))


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the error by user and item activity (rating count)."""
    tables = TableCatalog(spark, data_dir)
    return diagnostics.error_by_activity(tables.usable_ratings(), tables.model())


def leave_one_out_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out error by user activity, to show how many ratings a new user needs."""
    tables = TableCatalog(spark, data_dir)
    return uncertainty.leave_one_out_error(
        tables.usable_ratings(), tables.model(), PENALTY.user
    )


def worst_fit_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 users and 100 items with the highest prediction error."""
    tables = TableCatalog(spark, data_dir)
    return diagnostics.worst_fit(
        tables.usable_ratings(), tables.model(), 100, min_ratings=20
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and actual ratings in half-star bins."""
    tables = TableCatalog(spark, data_dir)
    return diagnostics.calibration(
        tables.usable_ratings(), tables.model(), 0.5, last_bin=10
    )


def pair_order_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise ranking accuracy: how often the model orders two items as the user did."""
    tables = TableCatalog(spark, data_dir)
    return diagnostics.pair_order_accuracy(tables.usable_ratings(), tables.model())


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's top 10 against the held-out items they rated four stars or higher."""
    tables = TableCatalog(spark, data_dir)
    ratings = tables.usable_ratings()
    model = tables.model()
    return recommending.ranking_metrics(ratings, model, HOLD_OUT, k=10, liked_from=4.0)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the catalog coverage and popularity bias of the top-10 recommendations."""
    tables = TableCatalog(spark, data_dir)
    ratings = tables.read("ratings")
    model = tables.model()
    return recommending.item_exposure(
        ratings, model, recommending.recommend(ratings, model, k=10)
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the updated user vectors predict better than the stored ones."""
    tables = TableCatalog(spark, data_dir)
    updated_vectors = get_latest_user_vectors(
        tables.read("user_factor_updates"), DEFAULT_RANK
    )
    return diagnostics.compare_user_vectors(
        tables.usable_ratings(), tables.model(), updated_vectors
    )


def align_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the model parsed from ``model_lines`` to the stored model and report per-vector drift."""
    tables = TableCatalog(spark, data_dir)
    previous_model = build_latest_model(
        parse_printed_model(tables.read("model_lines")), DEFAULT_RANK
    )
    return structure.align_model(previous_model, tables.model())


def factor_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's singular values to show its effective rank."""
    return structure.singular_values(TableCatalog(spark, data_dir).model())
