"""Data quality checks for ratings, folds and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, size, when

from factorloom.functions.numbers import sum_or_zero
from factorloom.functions.vectors import is_finite, is_valid_vector, norm
from factorloom.model import ENTITY_KEYS, PAIR_KEYS, SIDES, Model, explode_by_side
from factorloom.operators.ratings import entity_counts, has_both_ids
from factorloom.sources.storage import materialize

RATING_CLASSES = ("null_id", "null_rating", "non_finite", "usable")


def classify_rating() -> Column:
    """Return the first of ``RATING_CLASSES`` that applies to the row."""
    return (
        when(~has_both_ids(), "null_id")
        .when(isnull("rating"), "null_rating")
        .when(~is_finite("rating"), "non_finite")
        .otherwise("usable")
    )


def get_unusable_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that are invalid for training, with the reason in ``class``."""
    return ratings.withColumn("class", classify_rating()).filter(
        col("class") != "usable"
    )


def build_rating_report(ratings: DataFrame) -> DataFrame:
    """Report per fold the row count by class, exact duplicates, and min, max and mean usable rating."""
    row_counts = ratings.groupBy(*ratings.columns).agg(count("*").alias("copies"))
    is_usable = classify_rating() == "usable"
    n = col("copies")
    usable_rating = when(is_usable, col("rating"))
    return row_counts.groupBy("fold").agg(
        F.sum(n).alias("n_rows"),
        *(
            sum_or_zero(when(classify_rating() == c, n)).alias(f"n_{c}")
            for c in RATING_CLASSES
        ),
        sum_or_zero(when(is_usable, n - 1)).alias("n_repeated"),
        F.min(usable_rating).alias("min_rating"),
        F.max(usable_rating).alias("max_rating"),
        (F.sum(usable_rating * n) / F.sum(when(is_usable, n))).alias("mean_rating"),
    )


def build_vector_report(ratings: DataFrame, raw_model: Model) -> DataFrame:
    """Report the ``status`` of every id in the ratings or model, and the ``norm`` of valid vectors."""
    stored_vectors = raw_model.stacked().withColumn("stored", lit(True))
    is_valid = is_valid_vector("factors", raw_model.rank)
    status = (
        when(isnull("stored"), "missing")
        .when(isnull("factors"), "null_vector")
        .when(size("factors") != raw_model.rank, "wrong_length")
        .when(~is_valid, "non_finite")
        .when(isnull("n_ratings"), "unrated")
        .otherwise("ok")
    )
    return stored_vectors.join(entity_counts(ratings), ENTITY_KEYS, "full").select(
        *ENTITY_KEYS,
        coalesce("n_ratings", lit(0)).alias("n_ratings"),
        status.alias("status"),
        when(is_valid, norm("factors")).alias("norm"),
    )


def compute_fold_overlap(ratings: DataFrame) -> DataFrame:
    """Count cold-start rows and leaked rows (pair also in another fold) per held-out fold.

    A key that occurs in only one fold is missing from that fold's training set, so the min and
    max fold of each pair, user and item are enough to evaluate all folds at once.
    """
    fold_range = F.min("low").alias("low"), F.max("high").alias("high")
    pair_folds = ratings.selectExpr(*PAIR_KEYS, "fold AS low", "fold AS high")
    pairs = materialize(
        pair_folds.groupBy(*PAIR_KEYS).agg(*fold_range, count("*").alias("n"))
    )
    entities = (
        explode_by_side(pairs, "low", "high").groupBy(*ENTITY_KEYS).agg(*fold_range)
    )
    cold_entities = materialize(entities.filter("low = high"))
    single_fold_pairs = pairs.filter("low = high")
    for side in SIDES:
        cold_ids = cold_entities.filter(col("side") == side.name)
        cold_ids = cold_ids.selectExpr(
            f"entity_id AS {side.key}", f"true AS cold_{side.name}"
        )
        single_fold_pairs = single_fold_pairs.join(cold_ids, side.key, "left")
    flagged = ratings.selectExpr("fold", "1 AS tested").unionByName(
        single_fold_pairs.selectExpr("low AS fold", "n", "cold_user", "cold_item"),
        allowMissingColumns=True,
    )
    n = col("n")
    cold_user = col("cold_user")
    cold_item = col("cold_item")
    return flagged.groupBy("fold").agg(
        count("tested").alias("n_test"),
        sum_or_zero(when(cold_user, n)).alias("n_cold_user"),
        sum_or_zero(when(cold_item, n)).alias("n_cold_item"),
        sum_or_zero(when(cold_user | cold_item, n)).alias("n_cold"),
        (count("tested") - sum_or_zero(n)).alias("n_leaked"),
    )
