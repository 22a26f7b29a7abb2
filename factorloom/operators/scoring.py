"""Model predictions, residuals and losses.

Vector tables grow with the data, so joins against them have no broadcast hint. Spark broadcasts a
table only while it is under the session's size threshold; beyond that it shuffles, and adaptive
query execution splits the skewed partitions of hot users and items.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, broadcast, col, count, expr, lit, when

from factorloom.functions.numbers import root_mean, sum_or_zero
from factorloom.functions.vectors import dot
from factorloom.model import (
    ENTITY_KEYS,
    SIDES,
    USER,
    Model,
    Penalty,
    Side,
    explode_by_side,
    choose_by_side,
)
from factorloom.operators.ratings import has_both_ids
from factorloom.sources.storage import ScratchSpace, create_small_df

MAX_BROADCAST_IDS = 2**20


def attach_vectors(
    df: DataFrame, model: Model, how: str = "inner", first: Side = USER
) -> DataFrame:
    """Join vectors ``u`` and ``v``. Rows missing one are dropped, or get a null with ``how='left'``.

    Set ``first`` to the side that the result will be grouped by. Grouping on the last join key
    would reuse that join's partitioning, which stops Spark from splitting skewed partitions.
    """
    joined = df
    for side in (first, first.other):
        joined = joined.join(model.table(side), side.key, how)
    return joined.select(*dict.fromkeys(df.columns + joined.columns))


def filter_scorable(df: DataFrame, model: Model) -> DataFrame:
    """Return rows whose user and item both have a vector, without shuffling the vectors.

    The join keys are the bitwise complements of the ids, so a later grouping by id cannot reuse
    the join's partitioning. Reusing it would stop Spark from splitting skewed partitions.
    """
    for side in SIDES:
        known_ids = model.table(side).select(bitwise_not(side.key).alias("_known"))
        df = df.join(known_ids, bitwise_not(side.key) == col("_known"), "left_semi")
    return df


def filter_scorable_for_reuse(
    df: DataFrame, model: Model, scratch: ScratchSpace
) -> DataFrame:
    """Like ``filter_scorable``, but cheap to read repeatedly while ``scratch`` is open.

    Usually few ids are missing from the model, so a broadcast anti join can remove them without
    shuffling or materializing the rows.
    """
    df = df.filter(has_both_ids())
    rated_ids = explode_by_side(df).distinct()
    known_ids = model.stacked().select(*ENTITY_KEYS, lit(True).alias("known"))
    # Avoid an anti join here: Spark would push it below the ``distinct`` and shuffle every row.
    unknown_ids = scratch.save(
        rated_ids.join(known_ids, ENTITY_KEYS, "left").filter("known IS NULL")
    )
    if unknown_ids.count() > MAX_BROADCAST_IDS:
        return scratch.save(filter_scorable(df, model), replacing=unknown_ids)
    for side in SIDES:
        ids = unknown_ids.filter(f"side = '{side.name}'").selectExpr(
            "entity_id AS _unknown"
        )
        df = df.join(broadcast(ids), col(side.key) == col("_unknown"), "left_anti")
    return df


def predict(
    pairs: DataFrame, model: Model, how: str = "inner", first: Side = USER
) -> DataFrame:
    """Add both vectors and their dot product, ``prediction``."""
    joined = attach_vectors(pairs, model, how, first)
    return joined.withColumn("prediction", dot("u", "v", model.rank))


def with_residuals(
    df: DataFrame, model: Model, how: str = "inner", first: Side = USER
) -> DataFrame:
    """Add both vectors, ``prediction`` and the residual ``delta`` (prediction minus rating)."""
    return predict(df, model, how, first).withColumn(
        "delta", expr("prediction - rating")
    )


def squared_delta() -> Column:
    return col("delta") * col("delta")


def error_metrics(count_name: str = "n_test") -> list[Column]:
    """Build count and RMSE aggregates over ``delta``, which is null for unscored rows.

    ``rmse`` divides by the total row count, so unscored rows lower it; ``rmse_scored`` excludes them.
    """
    sse = sum_or_zero(squared_delta())
    n_rows = count("*")
    n_scored = count("delta")
    return [
        n_rows.alias(count_name),
        n_scored.alias("n_scored"),
        root_mean(sse, n_rows).alias("rmse"),
        root_mean(sse, n_scored).alias("rmse_scored"),
    ]


def rmse(ratings: DataFrame, model: Model, *group_cols: str) -> DataFrame:
    """Compute ``n_test``, ``n_scored``, ``rmse`` and ``rmse_scored``, overall or per group."""
    return (
        with_residuals(ratings, model, "left")
        .groupBy(*group_cols)
        .agg(*error_metrics())
    )


def squared_error(ratings: DataFrame, model: Model) -> DataFrame:
    """Return one row with the number of scorable ratings and their sum of squared errors."""
    return with_residuals(ratings, model).agg(
        count("*").alias("n_matched"),
        sum_or_zero(squared_delta()).alias("squared_error"),
    )


def l2_penalty(model: Model, penalty: Penalty) -> DataFrame:
    """Compute the vector count and the weighted sum of squared L2 norms for each side."""
    squared_norms = model.stacked().select(
        "side", dot("factors", "factors", model.rank).alias("square")
    )
    placeholders = [(side.name, None) for side in SIDES]
    placeholders = create_small_df(
        squared_norms.sparkSession, placeholders, "side string, square double"
    )
    weighted_sum = choose_by_side(penalty.user, penalty.item) * sum_or_zero("square")
    by_side = squared_norms.union(placeholders).groupBy("side")
    return by_side.agg(
        count("square").alias("n_vectors"), weighted_sum.alias("penalty")
    )


def objective(ratings: DataFrame, model: Model, penalty: Penalty) -> DataFrame:
    """Return one row with the squared error, each side's L2 penalty over all vectors, and the total."""
    terms = squared_error(ratings, model).unionByName(
        l2_penalty(model, penalty), allowMissingColumns=True
    )
    penalties = (
        sum_or_zero(when(col("side") == s.name, col("penalty"))).alias(
            f"{s.name}_penalty"
        )
        for s in SIDES
    )
    totals = terms.agg(
        F.sum("n_matched").alias("n_matched"),
        F.sum("squared_error").alias("squared_error"),
        *penalties,
    )
    return totals.withColumn(
        "objective", expr("squared_error + user_penalty + item_penalty")
    )
