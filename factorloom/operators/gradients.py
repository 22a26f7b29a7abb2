"""Vector initialization and single gradient descent steps, built from joins and aggregations.

Gradients are summed over ratings rather than averaged, and regularization applies once per vector.
For many steps over the same ratings use ``factorloom.training``, which shuffles them only once.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, try_divide

from factorloom.functions.arrays import symmetric_from_triangle, to_matrix
from factorloom.functions.draws import random_normal_vector
from factorloom.functions.vectors import build_vector, dot, gram_triangle
from factorloom.model import (
    DEFAULT_RANK,
    DEFAULT_SEED,
    ENTITY_KEYS,
    SIDES,
    Model,
    Penalty,
    Side,
    explode_by_side,
    choose_by_side,
)
from factorloom.operators.scoring import (
    attach_vectors,
    with_residuals,
    squared_delta,
    squared_error,
)
from factorloom.sources.storage import ScratchSpace, create_small_df

# Limit on gain (step size) * max ratings per id that keeps steps stable on star ratings.
GAIN_STABILITY_LIMIT = 0.1
# Noise added when initializing near the mean rating, relative to the size of each component.
INIT_NOISE_SCALE = 0.3


def cap_gain(step_size: float, max_ratings: int) -> float:
    """Cap ``step_size`` at the stability limit for an id with ``max_ratings`` ratings."""
    return (
        min(step_size, GAIN_STABILITY_LIMIT / max_ratings) if max_ratings else step_size
    )


def initial_vector(rank: int, seed: int) -> Column:
    """Return a standard normal initial vector for the row's ``side`` and ``entity_id``."""
    return random_normal_vector(seed, rank, "if(side = 'user', 'u', 'v')", "entity_id")


def shift_to_mean_sql(draw_sql: str, rank: int, mean_rating: float) -> str:
    """Build SQL that scales and shifts a normal draw so initial predictions are near the mean."""
    component_mean = math.sqrt(max(abs(mean_rating), 1.0) / rank)
    return (
        f"transform({draw_sql}, x -> {component_mean}D * (1 + {INIT_NOISE_SCALE}D * x))"
    )


def with_random_draws(
    entities: DataFrame, rank_seeds: Sequence[tuple[int, int]]
) -> tuple[DataFrame, list[str]]:
    """Add one random vector column per seed, and return SQL slicing it per ``(rank, seed)``."""
    max_rank = max(rank for rank, _ in rank_seeds)
    seeds = sorted({seed for _, seed in rank_seeds})
    draws = {
        f"draw_{k}": initial_vector(max_rank, seed) for k, seed in enumerate(seeds)
    }
    slice_exprs = [
        f"slice(draw_{seeds.index(seed)}, 1, {rank})" for rank, seed in rank_seeds
    ]
    return entities.withColumns(draws), slice_exprs


def random_vectors(
    ratings: DataFrame, rank: int = DEFAULT_RANK, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(side, entity_id, factors)`` with an initial vector for each rated user and item."""
    return (
        explode_by_side(ratings)
        .distinct()
        .withColumn("factors", initial_vector(rank, seed))
    )


def gradient_terms(ratings: DataFrame, model: Model) -> DataFrame:
    """Add residuals and loss gradients ``user_term`` (2*delta*v) and ``item_term`` (2*delta*u)."""
    terms = {
        f"{side.name}_term": build_vector(
            f"2 * delta * {side.other.vector}[{{k}}]", model.rank
        )
        for side in SIDES
    }
    return with_residuals(ratings, model).withColumns(terms)


def compute_gradients(ratings: DataFrame, model: Model) -> DataFrame:
    """Return ``n_ratings``, ``squared_error`` and ``gradient`` per id with a scored rating."""
    residuals = explode_by_side(
        with_residuals(ratings, model),
        "delta",
        choose_by_side("v", "u").alias("partner"),
    )
    return residuals.groupBy(*ENTITY_KEYS).agg(
        count("*").alias("n_ratings"),
        F.sum(squared_delta()).alias("squared_error"),
        build_vector("sum(2 * delta * partner[{k}])", model.rank).alias("gradient"),
    )


def apply_gradient_step(
    vector_col: str, rank: int, step_size: float, reg_weight: str | float = 0.0
) -> Column:
    """Return ``vector_col`` after one L2-regularized descent step using the row's ``gradient``.

    ``reg_weight`` is the regularization weight, or the name of the column that holds it.
    """
    reg_weight = reg_weight if isinstance(reg_weight, str) else f"{reg_weight}D"
    gradient_sql = f"gradient[{{k}}] + 2 * {reg_weight} * {vector_col}[{{k}}]"
    return build_vector(f"{vector_col}[{{k}}] - {step_size}D * ({gradient_sql})", rank)


def step_side(
    ratings: DataFrame, model: Model, side: Side, step_size: float, penalty: Penalty
) -> DataFrame:
    """Return one side's vector table after a step, dropping vectors without a scored rating.

    Updating both sides from the same ``model`` is one iteration of gradient descent.
    """
    gradient = build_vector(f"sum(2 * delta * {side.other.vector}[{{k}}])", model.rank)
    gradients = (
        with_residuals(ratings, model, first=side)
        .groupBy(side.key)
        .agg(gradient.alias("gradient"))
    )
    updated = apply_gradient_step(
        side.vector, model.rank, step_size, penalty.of(side.name)
    )
    return (
        model.table(side)
        .join(gradients, side.key)
        .select(side.key, updated.alias(side.vector))
    )


def gain_limits(ratings: DataFrame, model: Model, penalty: Penalty) -> DataFrame:
    """Return ``max_gain``, the largest stable step size, for each user and item.

    With the other side fixed, an id's loss is quadratic, and its maximum curvature follows from
    the top eigenvalue of the Gram matrix of its neighbors' vectors. Any step size above the lowest
    limit is unstable. The limit is null for an id whose loss has zero curvature.
    """
    rank = model.rank

    @arrow_udf("double")
    def top_eigenvalue(triangles: pa.Array) -> pa.Array:
        return pa.array(
            np.linalg.eigvalsh(symmetric_from_triangle(to_matrix(triangles), rank))[
                :, -1
            ]
        )

    neighbors = explode_by_side(
        attach_vectors(ratings, model), choose_by_side("v", "u").alias("partner")
    )
    grams = neighbors.groupBy(*ENTITY_KEYS).agg(
        count("*").alias("n_ratings"), gram_triangle("partner", rank).alias("gram")
    )
    curvature = top_eigenvalue("gram") + choose_by_side(penalty.user, penalty.item)
    return grams.select(
        *ENTITY_KEYS, "n_ratings", try_divide(lit(1.0), curvature).alias("max_gain")
    )


def step_report(
    ratings: DataFrame, model: Model, step_size: float, penalty: Penalty
) -> DataFrame:
    """Report the objective and RMSE before and after one gradient step on both sides.

    The step size is capped for stability and reported as ``gain``. Only vectors with a scored
    rating are included; the result is empty if there are none.
    """
    rows = []
    with ScratchSpace(ratings.sparkSession) as scratch:
        entities = scratch.save(
            model.stacked().join(compute_gradients(ratings, model), ENTITY_KEYS)
        )
        max_ratings = entities.agg(F.max("n_ratings")).first()[0]
        if max_ratings:
            step_size, reg_weight = cap_gain(step_size, max_ratings), choose_by_side(
                penalty.user, penalty.item
            )
            updated_factors = apply_gradient_step(
                "factors", model.rank, step_size, "weight"
            )
            entities = entities.withColumn("weight", reg_weight).withColumn(
                "moved", updated_factors
            )
            n_train, error_before, penalty_before, penalty_after = entities.agg(
                F.sum(choose_by_side("n_ratings", 0)),
                F.sum(choose_by_side("squared_error", 0.0)),
                *(
                    F.sum(reg_weight * dot(x, x, model.rank))
                    for x in ("factors", "moved")
                ),
            ).first()
            updated_model = Model.from_stacked(
                entities.withColumn("factors", col("moved")), model.rank
            )
            error_after = squared_error(ratings, updated_model).first().squared_error
            objectives = error_before + penalty_before, error_after + penalty_after
            rmses = math.sqrt(error_before / n_train), math.sqrt(error_after / n_train)
            rows.append((n_train, step_size, *objectives, *rmses))
    schema = (
        "n_train long, gain double, objective_before double, objective_after double, "
        "rmse_before double, rmse_after double"
    )
    return create_small_df(ratings.sparkSession, rows, schema)
