"""Approximate statistics from sketches and samples. Shuffle size is independent of id count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    expr,
    hll_sketch_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    when,
    xxhash64,
)

from factorloom.model import DEFAULT_SEED, PAIR_KEYS, SIDES, Model, explode_by_side
from factorloom.operators.ratings import cross_validation_splits, fold_filter_sql
from factorloom.operators.scoring import with_residuals, squared_delta

# 2^15 HyperLogLog buckets give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15


def estimate_split_sizes(ratings: DataFrame, n_folds: int) -> DataFrame:
    """Estimate the distinct users, items and pairs in the training set of each held-out fold.

    The row count is exact. Each fold is sketched once, and a training set's sketch is the union
    of its folds' sketches.
    """
    keys = {
        "n_users": col("user_id"),
        "n_items": col("item_id"),
        "n_pairs": xxhash64(*PAIR_KEYS),
    }
    sketches = (
        hll_sketch_agg(key, SKETCH_BITS).alias(name) for name, key in keys.items()
    )
    in_range = ratings.filter(col("fold").between(0, n_folds - 1))
    per_fold = in_range.groupBy("fold").agg(F.count("*").alias("n"), *sketches)
    sizes = []
    for fold, split in enumerate(cross_validation_splits(n_folds)):
        filter_sql = f"FILTER (WHERE {fold_filter_sql(split.train)})"
        unions = {
            name: f"hll_sketch_estimate(hll_union_agg({name}) {filter_sql})"
            for name in keys
        }
        counts = {"n_train": f"sum(n) {filter_sql}", **unions}
        fields = (f"coalesce({count}, 0) AS {name}" for name, count in counts.items())
        sizes.append(expr(f"struct({fold} AS fold, {', '.join(fields)})"))
    return per_fold.agg(array(*sizes).alias("sizes")).select(inline("sizes"))


def find_heavy_hitters(ratings: DataFrame, min_share: float) -> DataFrame:
    """Return the users and items with at least ``min_share`` of all ``n_total`` ratings.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per side, with no false
    negatives. A second pass computes exact counts for those candidates only.
    """
    candidates = ratings.freqItems(PAIR_KEYS, min_share / 2).first()
    is_candidate = lit(False)
    for side, ids in zip(SIDES, candidates):
        if ids:
            is_candidate |= expr(
                f"side = '{side.name}' AND entity_id IN ({str(ids)[1:-1]})"
            )
    counts = (
        explode_by_side(ratings)
        .groupBy("side", when(is_candidate, col("entity_id")).alias("entity_id"))
        .agg(F.count("*").alias("n_ratings"))
        .withColumn("n_total", F.sum("n_ratings").over(Window.partitionBy("side")))
    )
    is_heavy_hitter = col("n_ratings") / col("n_total") >= min_share
    return counts.filter(isnotnull("entity_id") & is_heavy_hitter)


def error_quantiles(
    ratings: DataFrame,
    model: Model,
    percents: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate absolute error percentiles per fold, within a relative ``rank_error``."""
    probabilities = lit([percent / 100 for percent in percents])
    estimates = percentile_approx(
        F.abs("delta"), probabilities, math.ceil(1 / rank_error)
    )
    per_fold = (
        with_residuals(ratings, model)
        .groupBy("fold")
        .agg(F.count("*").alias("n_ratings"), estimates.alias("abs_error"))
        .withColumn("pct", lit(list(percents)))
    )
    exploded = per_fold.select(
        "fold", "n_ratings", inline(arrays_zip("pct", "abs_error"))
    )
    return exploded.select("fold", "pct", "n_ratings", "abs_error")


def sampled_rmse(
    ratings: DataFrame, model: Model, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the RMSE, MSE and standard error of the MSE from a sample taken before the joins."""
    return with_residuals(ratings.sample(fraction, seed), model).agg(
        F.count("*").alias("n_sampled"),
        avg(squared_delta()).alias("mse"),
        sqrt(avg(squared_delta())).alias("rmse"),
        (stddev_samp(squared_delta()) / sqrt(F.count("*"))).alias("std_error"),
    )
