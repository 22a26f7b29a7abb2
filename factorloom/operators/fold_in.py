"""Fold-in: fit individual vectors to their ratings with the other side of the model held fixed."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, lit

from factorloom.functions.arrays import (
    symmetric_from_triangle,
    solve_ridge,
    to_list_array,
    to_matrix,
)
from factorloom.functions.vectors import build_vector, gram_triangle
from factorloom.model import ENTITY_KEYS, SIDES, Model, Penalty, choose_by_side


def normal_equations(vector_col: str, rank: int) -> list[Column]:
    """Return the ``gram`` and ``moment`` aggregates, the sufficient statistics for a fit."""
    moment = build_vector(f"sum(rating * {vector_col}[{{k}}])", rank)
    return [gram_triangle(vector_col, rank).alias("gram"), moment.alias("moment")]


def sum_normal_equations(rank: int) -> list[Column]:
    """Return aggregates that sum partial ``normal_equations`` results element-wise."""
    sizes = {"gram": rank * (rank + 1) // 2, "moment": rank}
    return [
        build_vector(f"sum({name}[{{k}}])", size).alias(name)
        for name, size in sizes.items()
    ]


def solve_normal_equations(reg_weight: Column, rank: int) -> Column:
    """Solve each row's ``normal_equations`` with a positive L2 regularization weight."""

    @arrow_udf("array<double>")
    def solve(
        gram_triangles: pa.Array, moments: pa.Array, reg_weights: pa.Array
    ) -> pa.Array:
        grams = symmetric_from_triangle(to_matrix(gram_triangles), rank)
        return to_list_array(
            solve_ridge(grams, to_matrix(moments), reg_weights.to_numpy())
        )

    return solve("gram", "moment", reg_weight)


def fit_cold_start_entities(
    ratings: DataFrame, model: Model, penalty: Penalty
) -> DataFrame:
    """Return ``(side, entity_id, n_ratings, factors)`` for rated ids missing from ``model``.

    Only ratings whose other side has a vector are used, so cold-start ids are fit independently.
    """
    user_ratings, item_ratings = (
        ratings.join(model.table(side).select(side.key), side.key, "left_anti")
        .join(model.table(side.other), side.other.key)
        .select(lit(side.name), side.key, "rating", side.other.vector)
        for side in SIDES
    )
    grouped = (
        user_ratings.union(item_ratings)
        .toDF(*ENTITY_KEYS, "rating", "partner")
        .groupBy(*ENTITY_KEYS)
    )
    sums = grouped.agg(
        count("*").alias("n_ratings"), *normal_equations("partner", model.rank)
    )
    factors = solve_normal_equations(
        choose_by_side(penalty.user, penalty.item), model.rank
    )
    return sums.select(*ENTITY_KEYS, "n_ratings", factors.alias("factors"))
