"""Jobs that serve predictions and recommendations from the stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factorloom.model import ITEM, PAIR_KEYS
from factorloom.operators import uncertainty
from factorloom.operators.feeds import point_in_time_residuals
from factorloom.operators.fold_in import fit_cold_start_entities
from factorloom.operators.nearest import find_most_similar
from factorloom.operators.recommending import explain, recommend, rerank
from factorloom.operators.scoring import predict, rmse
from factorloom.operators.structure import compress, segment_users
from factorloom.plans.settings import PENALTY, resolve_output_dir
from factorloom.sources.model_store import load_model, save_model
from factorloom.sources.tables import TableCatalog

# Fraction of the exact top-k results that an approximate search aims to return.
TARGET_RECALL = 0.95


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of every requested user-item pair that the model can score."""
    catalog = TableCatalog(spark, data_dir)
    predictions_df = predict(catalog.read("score_requests"), catalog.model())
    return predictions_df.select("request_id", *PAIR_KEYS, "prediction")


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for every requested prediction."""
    catalog = TableCatalog(spark, data_dir)
    requests_df = catalog.read("score_requests").drop("requested_at")
    return uncertainty.prediction_intervals(
        requests_df, catalog.usable_ratings(), catalog.model()
    )


def rerank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each request's candidates by prediction, falling back to the item's mean rating."""
    catalog = TableCatalog(spark, data_dir)
    return rerank(
        catalog.read("score_requests"), catalog.read("ratings"), catalog.model()
    )


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unseen items by predicted rating."""
    catalog = TableCatalog(spark, data_dir)
    return recommend(catalog.read("ratings"), catalog.model(), k=10)


def approx_recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``recommend_items``, trading some recall for a much faster search."""
    catalog = TableCatalog(spark, data_dir)
    return recommend(
        catalog.read("ratings"), catalog.model(), k=10, recall=TARGET_RECALL
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each recommendation with the most similar item that the user has rated highly."""
    catalog = TableCatalog(spark, data_dir)
    liked_df = catalog.usable_ratings().filter("rating >= 4")
    return explain(recommend_items(spark, data_dir), liked_df, catalog.model())


def item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 20 users by predicted rating, excluding those who have rated it."""
    catalog = TableCatalog(spark, data_dir)
    return recommend(catalog.read("ratings"), catalog.model(), k=20, side=ITEM)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbors by cosine similarity."""
    neighbors_df = find_most_similar(TableCatalog(spark, data_dir).model().items, k=10)
    return neighbors_df.toDF("item_id", "position", "neighbor_id", "similarity")


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 approximate nearest neighbors, aiming for ``TARGET_RECALL``."""
    neighbors_df = find_most_similar(
        TableCatalog(spark, data_dir).model().users, k=10, recall=TARGET_RECALL
    )
    return neighbors_df.toDF("user_id", "position", "neighbor_id", "similarity")


def fold_in_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vectors for cold-start users and items from their ratings, without retraining."""
    catalog = TableCatalog(spark, data_dir)
    return fit_cold_start_entities(catalog.usable_ratings(), catalog.model(), PENALTY)


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new rating with the user vector as of its event time, to avoid data leakage."""
    catalog = TableCatalog(spark, data_dir)
    feed_df = catalog.read("rating_feed")
    updates_df = catalog.read("user_factor_updates")
    return point_in_time_residuals(feed_df, catalog.model(), updates_df)


def cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the users into eight preference segments."""
    return segment_users(TableCatalog(spark, data_dir).model(), n_segments=8)


def compress_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the stored model's best rank-5 approximation and report the RMSE before and after."""
    catalog = TableCatalog(spark, data_dir)
    prefix = f"{resolve_output_dir(spark, out_dir, 'compressed')}/model"
    save_model(compress(catalog.model(), rank=5), prefix)
    models = {
        "rmse_before": catalog.model(),
        "rmse_after": load_model(spark, prefix, rank=5),
    }
    ratings_df = catalog.usable_ratings()
    rmse_values = {
        name: rmse(ratings_df, model).first().rmse_scored
        for name, model in models.items()
    }
    rmse_columns = {
        name: lit(value).cast("double") for name, value in rmse_values.items()
    }
    return models["rmse_after"].stacked().withColumns(rmse_columns)
