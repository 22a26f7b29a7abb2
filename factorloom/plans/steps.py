"""Jobs for the stages of one training iteration: initialization, scoring and gradient updates."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.model import DEFAULT_RANK, ITEM, PAIR_KEYS, USER, Model
from factorloom.operators import gradients, scoring
from factorloom.plans.settings import PENALTY
from factorloom.sources.tables import TableCatalog

LEARNING_RATE = 0.001


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Model]:
    catalog = TableCatalog(spark, data_dir)
    return catalog.usable_ratings().select(*PAIR_KEYS, "rating"), catalog.model()


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a seeded standard-normal vector for every user and item that has ratings."""
    return gradients.random_vectors(TableCatalog(spark, data_dir).usable_ratings())


def init_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial user vectors in the stored model's schema."""
    return Model.from_stacked(init_factors(spark, data_dir), DEFAULT_RANK).users


def init_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial item vectors in the stored model's schema."""
    return Model.from_stacked(init_factors(spark, data_dir), DEFAULT_RANK).items


def join_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to its stored user and item vectors, dropping ratings that lack either."""
    return scoring.attach_vectors(*_load_inputs(spark, data_dir))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the stored model's prediction to every rating, or null if it cannot be scored."""
    return scoring.predict(*_load_inputs(spark, data_dir), how="left").drop("u", "v")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating the stored model can score, with its prediction, residual and vectors."""
    scored_df = scoring.with_residuals(*_load_inputs(spark, data_dir))
    return scored_df.select(*PAIR_KEYS, "rating", "prediction", "delta", "u", "v")


def gradient_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's contribution to the gradients of its user and item vectors."""
    terms_df = gradients.gradient_terms(*_load_inputs(spark, data_dir))
    return terms_df.select(*PAIR_KEYS, "rating", "user_term", "item_term")


def user_gradient_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's contribution to the gradient of its user vector."""
    return gradient_terms(spark, data_dir).drop("item_term")


def item_gradient_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's contribution to the gradient of its item vector."""
    return gradient_terms(spark, data_dir).drop("user_term")


def squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's sum of squared errors and the number of ratings scored."""
    return scoring.squared_error(*_load_inputs(spark, data_dir))


def l2_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's user and item L2 penalties without reading any ratings."""
    return scoring.l2_penalty(TableCatalog(spark, data_dir).model(), PENALTY)


def objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's squared error, user and item L2 penalties, and their sum."""
    return scoring.objective(*_load_inputs(spark, data_dir), PENALTY)


def update_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user vectors after one gradient step, holding the item vectors fixed."""
    return gradients.step_side(
        *_load_inputs(spark, data_dir), USER, LEARNING_RATE, PENALTY
    )


def update_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item vectors after one gradient step, holding the user vectors fixed."""
    return gradients.step_side(
        *_load_inputs(spark, data_dir), ITEM, LEARNING_RATE, PENALTY
    )


def score_and_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the objective and RMSE before and after one gradient step on users and items."""
    return gradients.step_report(*_load_inputs(spark, data_dir), LEARNING_RATE, PENALTY)
