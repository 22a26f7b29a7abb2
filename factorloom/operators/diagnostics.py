"""Model error diagnostics and baselines. All functions expect valid ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
)

from factorloom.functions.numbers import (
    clamped_bin,
    floor_power_of_two,
    root_mean,
    sum_or_zero,
)
from factorloom.functions.vectors import dot
from factorloom.model import ENTITY_KEYS, Model, explode_by_side
from factorloom.operators.ordered import with_row_number, with_running_aggregates
from factorloom.operators.scoring import predict, with_residuals, squared_delta
from factorloom.sources.storage import materialize

# Maximum radix in pair_order_accuracy: the number of rating values with their own running count.
GRADES_PER_DIGIT = 4


def baseline_rmse(ratings: DataFrame) -> DataFrame:
    """Cross-validate the global, per-user and per-item mean baselines over all folds present.

    A single pass computes the count, mean and variance per id and fold. The out-of-fold mean and
    its error on the held-out fold are derived from these statistics, so no join is needed.
    """
    stack_sql = (
        "stack(3, 'global_mean', 0L, 'user_mean', user_id, 'item_mean', item_id)"
    )
    fold_stats = ratings.selectExpr(f"{stack_sql} AS (baseline, id)", "fold", "rating")
    fold_stats = fold_stats.groupBy("baseline", "id", "fold").agg(
        count("*").alias("n"),
        avg("rating").alias("mean"),
        var_pop("rating").alias("var"),
    )
    all_folds = "OVER (PARTITION BY baseline, id)"
    train_mean = (
        f"try_divide(sum(n * mean) {all_folds} - n * mean, sum(n) {all_folds} - n)"
    )
    # Cold-start ids appear in no other fold. Their error is computed later from the global mean.
    cold_moments = (
        f"sum(if(guess IS NULL, n * pow(mean, {k}), 0)) AS cold_{k}" for k in range(3)
    )
    cold_error = (
        "greatest(cold_2 - 2 * fallback * cold_1 + fallback * fallback * cold_0, 0)"
    )
    return (
        fold_stats.selectExpr("*", f"{train_mean} AS guess")
        .groupBy("baseline", "fold")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(n * (var + coalesce(pow(mean - guess, 2), 0))) AS error"),
            expr("max(guess) FILTER (WHERE baseline = 'global_mean') AS fallback"),
            *map(expr, cold_moments),
        )
        .withColumn("fallback", F.max("fallback").over(Window.partitionBy("fold")))
        .filter(isnotnull("fallback"))
        .selectExpr("baseline", "fold", f"sqrt((error + {cold_error}) / n) AS rmse")
        .withColumn("cv_rmse", avg("rmse").over(Window.partitionBy("baseline")))
    )


def entity_errors(ratings: DataFrame, model: Model) -> DataFrame:
    """Return the scored rating count, total squared error and total residual per user and item."""
    return (
        explode_by_side(with_residuals(ratings, model), "delta")
        .groupBy(*ENTITY_KEYS)
        .agg(
            count("*").alias("n_ratings"),
            F.sum(squared_delta()).alias("squared_error"),
            F.sum("delta").alias("delta"),
        )
    )


def error_by_activity(ratings: DataFrame, model: Model) -> DataFrame:
    """Aggregate errors by side and ``band``, an id's rating count floored to a power of two."""
    band = floor_power_of_two("n_ratings").alias("band")
    n_ratings = F.sum("n_ratings")
    return (
        entity_errors(ratings, model)
        .groupBy("side", band)
        .agg(
            count("*").alias("n_entities"),
            n_ratings.alias("n_ratings"),
            root_mean(F.sum("squared_error"), n_ratings).alias("rmse"),
            (F.sum("delta") / n_ratings).alias("mean_delta"),
        )
    )


def worst_fit(
    ratings: DataFrame, model: Model, top_n: int, min_ratings: int
) -> DataFrame:
    """Return the ``top_n`` ids by RMSE per side, with their share of the total squared error."""
    errors = materialize(entity_errors(ratings, model))
    side_totals = errors.groupBy("side").agg(F.sum("squared_error").alias("total"))
    position = row_number().over(
        Window.partitionBy("side").orderBy(desc("rmse"), "entity_id")
    )
    # Spark applies the row_number limit within each task, before shuffling by side.
    top_errors = (
        errors.filter(col("n_ratings") >= min_ratings)
        .withColumn("rmse", root_mean(col("squared_error"), col("n_ratings")))
        .withColumn("position", position)
        .filter(col("position") <= top_n)
    )
    error_share = try_divide("squared_error", "total").alias("error_share")
    with_totals = top_errors.join(broadcast(side_totals), "side")
    return with_totals.select(
        "side", "position", "entity_id", "n_ratings", "rmse", error_share
    )


def calibration(
    ratings: DataFrame, model: Model, bin_width: float, last_bin: int
) -> DataFrame:
    """Return the mean prediction and mean rating per prediction bin. Outer bins are open-ended."""
    return (
        with_residuals(ratings, model)
        .groupBy(clamped_bin("prediction", bin_width, last_bin).alias("bin"))
        .agg(
            count("*").alias("n_ratings"),
            avg("prediction").alias("mean_prediction"),
            avg("rating").alias("mean_rating"),
            sqrt(avg(squared_delta())).alias("rmse"),
        )
    )


def pair_order_accuracy(ratings: DataFrame, model: Model) -> DataFrame:
    """Compute each user's pairwise ranking accuracy over pairs of rows with different ratings.

    Pairs are never materialized. Running counts of each rating value, ordered by prediction, give
    the number of lower ratings ranked below each row. If the scale has more than
    ``GRADES_PER_DIGIT`` values, their indices are split into digits, and each pair is counted at
    the most significant digit where its indices differ.
    """
    rating_values = ratings.select(lit(0).alias("scale"), "rating").distinct()
    grades = materialize(with_row_number(rating_values, ["scale"], ["rating"], "grade"))
    n_grades = grades.count()
    base = min(max(n_grades, 2), GRADES_PER_DIGIT)
    place_values = [1]
    while place_values[-1] * base < n_grades:
        place_values.append(place_values[-1] * base)
    keys = ["user_id", "place", "leading"]
    digits = range(1, base + 1)
    digit_counts = (
        predict(ratings, model)
        .join(grades, "rating")
        .withColumn("place", explode(lit(place_values)))
        .selectExpr(
            "*", "(grade - 1) DIV place AS shifted", f"shifted DIV {base} AS leading"
        )
        .groupBy(*keys, "prediction")
        .agg(*(expr(f"count_if(shifted % {base} < {d}) AS here_{d}") for d in digits))
    )
    # here_d counts rows with a digit below d at this prediction; upto_d is its running total.
    running_sums = {f"upto_{d}": (F.sum, f"here_{d}") for d in digits}
    running_counts = with_running_aggregates(
        digit_counts, keys, ["prediction"], **running_sums
    )

    def sum_over_digits(template: str) -> Column:
        terms = (template.format(d=d, e=d + 1) for d in range(1, base))
        return expr(f"sum({' + '.join(terms)})")

    current = "(here_{e} - here_{d})"
    preceding = "(upto_{e} - upto_{d} - here_{e} + here_{d})"
    pair_counts = running_counts.groupBy("user_id").agg(
        sum_over_digits(current + " * upto_{d} + here_{d} * " + preceding).alias(
            "n_pairs"
        ),
        sum_over_digits(current + " * (upto_{d} - here_{d})").alias("n_agree"),
        sum_over_digits(current + " * here_{d}").alias("n_tied"),
    )
    accuracy = expr("(n_agree + n_tied / 2) / n_pairs")
    return pair_counts.filter("n_pairs > 0").withColumn("accuracy", accuracy)


def compare_user_vectors(
    ratings: DataFrame, model: Model, new_users: DataFrame
) -> DataFrame:
    """Return a one-row paired comparison of old and new vectors for users who have both.

    A user's improvement is their old mean squared error minus their new one.
    """
    paired = materialize(
        model.users.join(new_users.selectExpr("user_id", "u AS new_u"), "user_id")
    )
    new_delta = dot("new_u", "v", model.rank) - col("rating")
    per_user = (
        with_residuals(ratings, Model(paired, model.items, model.rank))
        .groupBy("user_id")
        .agg(
            count("*").alias("n"),
            F.sum(squared_delta()).alias("old"),
            F.sum(new_delta * new_delta).alias("new"),
        )
    )
    improvement = expr("(old - new) / n")
    return per_user.agg(
        count("*").alias("n_users"),
        sum_or_zero("n").alias("n_ratings"),
        root_mean(F.sum("old"), F.sum("n")).alias("rmse_old"),
        root_mean(F.sum("new"), F.sum("n")).alias("rmse_new"),
        count_if(improvement > 0).alias("n_better"),
        avg(improvement).alias("mean_improvement"),
        (stddev_samp(improvement) / sqrt(count("*"))).alias("std_error"),
    )
