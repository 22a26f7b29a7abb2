"""Prediction uncertainty: leave-one-out errors and prediction intervals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    lit,
    percentile_approx,
)

from factorloom.functions.arrays import (
    symmetric_from_triangle,
    to_list_array,
    to_matrix,
)
from factorloom.functions.numbers import clamped_bin, floor_power_of_two
from factorloom.functions.vectors import dot
from factorloom.model import Model
from factorloom.operators.fold_in import solve_normal_equations, normal_equations
from factorloom.operators.scoring import predict, with_residuals
from factorloom.sources.storage import materialize, create_small_df


def leave_one_out_error(
    ratings: DataFrame, model: Model, reg_param: float
) -> DataFrame:
    """Compute the leave-one-out RMSE of refitted user vectors, per user activity bucket (``band``).

    Item vectors are held fixed, so this shows how many ratings a new user needs. No per-rating
    refit is required: the leave-one-out residual is the residual divided by one minus the leverage.
    ``fit_rmse`` is the in-sample error.
    """
    rank = model.rank
    rated_items = ratings.join(model.items, "item_id")
    equations = rated_items.groupBy("user_id").agg(
        count("*").alias("n"), *normal_equations("v", rank)
    )
    users = equations.select(
        "user_id",
        "n",
        solve_normal_equations(lit(reg_param), rank).alias("u"),
        _ridge_inverse(reg_param, rank).alias("inverse"),
    )
    scored = rated_items.join(materialize(users), "user_id").withColumns(
        {
            "delta": dot("u", "v", rank) - col("rating"),
            "leverage": _compute_leverage(rank),
        }
    )
    return scored.groupBy(floor_power_of_two("n").alias("band")).agg(
        expr("bigint(round(sum(1 / n))) AS n_users"),
        expr("count(*) AS n_ratings"),
        expr("sqrt(avg(delta * delta)) AS fit_rmse"),
        expr("sqrt(avg(pow(delta / (1 - leverage), 2))) AS left_out_rmse"),
    )


def prediction_intervals(
    pairs: DataFrame,
    holdout_ratings: DataFrame,
    model: Model,
    coverage: float = 0.9,
    bin_width: float = 1.0,
    last_bin: int = 4,
) -> DataFrame:
    """Add a ``prediction`` and a prediction interval from ``low`` to ``high``.

    The interval spans the central ``coverage`` of the residuals in the same prediction bin,
    measured on ``holdout_ratings``, which must be excluded from training. Bins with too few
    ratings to estimate the tail quantiles fall back to the residuals of all bins. The interval is
    null only if there are no scorable holdout ratings.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, not {coverage}")
    tail_prob = (1 - coverage) / 2
    bin_number = clamped_bin("prediction", bin_width, last_bin)
    quantiles = percentile_approx("delta", [tail_prob, 1 - tail_prob]).alias(
        "quantiles"
    )
    residuals = with_residuals(holdout_ratings, model).withColumn("bin", bin_number)
    # The rollup returns one row per bin, plus an overall row with a null bin.
    bin_stats = residuals.rollup("bin").agg(quantiles, count("*")).collect()
    bounds_by_bin = {
        idx: bounds for idx, bounds, n in bin_stats if idx is None or n * tail_prob >= 1
    }
    rows = [
        (idx, bounds_by_bin.get(idx, bounds_by_bin.get(None)))
        for idx in range(last_bin + 1)
    ]
    bin_quantiles = create_small_df(
        pairs.sparkSession, rows, "bin long, quantiles array<double>"
    )
    predictions = predict(pairs, model).withColumn("bin", bin_number)
    # Safe to broadcast: one row per bin.
    return predictions.join(broadcast(bin_quantiles), "bin", "left").selectExpr(
        *pairs.columns,
        "prediction",
        "prediction - quantiles[1] AS low",
        "prediction - quantiles[0] AS high",
    )


def _ridge_inverse(reg_param: float, rank: int) -> Column:
    """Return the lower triangle of the inverse of ``gram + reg_param * I`` for each row."""

    @arrow_udf("array<double>")
    def invert(triangles: pa.Array) -> pa.Array:
        inverses = np.linalg.inv(
            symmetric_from_triangle(to_matrix(triangles), rank)
            + reg_param * np.eye(rank)
        )
        rows, columns = np.tril_indices(rank)
        return to_list_array(inverses[:, rows, columns])

    return invert("gram")


def _compute_leverage(rank: int) -> Column:
    """Compute v^T A v for each row's ``v``, where ``inverse`` is the lower triangle of A."""

    def row_sum_sql(i: int) -> str:
        offset = i * (i + 1) // 2
        return " + ".join(
            f"{1 + (j < i)} * inverse[{offset + j}] * v[{j}]" for j in range(i + 1)
        )

    return expr(" + ".join(f"v[{i}] * ({row_sum_sql(i)})" for i in range(rank)))
