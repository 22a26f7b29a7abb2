"""Filter, split and count ratings. Duplicate rows are retained and counted individually."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from factorloom.functions.draws import hash_bucket
from factorloom.functions.vectors import is_finite
from factorloom.model import DEFAULT_SEED, ENTITY_KEYS, PAIR_KEYS, explode_by_side
from factorloom.operators.ordered import with_row_number
from factorloom.sources.storage import materialize


@dataclass(frozen=True)
class Split:
    """The training and test folds of a train/test split."""

    train: tuple[int, ...]
    test: tuple[int, ...] = ()

    @classmethod
    def holding_out(cls, fold: int, n_folds: int) -> Split:
        """Test on ``fold`` and train on the others. If there is only one fold, use it for both."""
        if not 0 <= fold < n_folds:
            raise ValueError(f"fold {fold} is not one of {n_folds} folds")
        return cls(tuple(k for k in range(n_folds) if k != fold) or (fold,), (fold,))


def cross_validation_splits(n_folds: int) -> list[Split]:
    if n_folds < 1:
        raise ValueError(f"n_folds must be at least 1, not {n_folds}")
    return [Split.holding_out(fold, n_folds) for fold in range(n_folds)]


def has_both_ids() -> Column:
    return expr("user_id IS NOT NULL AND item_id IS NOT NULL")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with non-null user and item ids and a finite rating."""
    return ratings.filter(has_both_ids() & is_finite("rating"))


def fold_filter_sql(folds: Sequence[int]) -> str:
    """Build a SQL predicate that matches rows in any of ``folds``."""
    return f"fold IN ({', '.join(map(str, folds))})" if folds else "false"


def in_folds(folds: Sequence[int]) -> Column:
    return expr(fold_filter_sql(folds))


def label_split(ratings: DataFrame, split: Split) -> DataFrame:
    """Return the split's rows with a leading ``split`` column set to 'train' or 'test'."""
    labels = array(
        when(in_folds(split.train), "train"), when(in_folds(split.test), "test")
    )
    split_ratings = ratings.filter(in_folds(split.train + split.test))
    return split_ratings.select(explode(labels).alias("split"), "*").filter(
        isnotnull("split")
    )


def assign_folds(
    ratings: DataFrame, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign ``fold`` by a seeded hash of (user, item), so all rows of a pair share a fold."""
    return ratings.withColumn("fold", hash_bucket(n_folds, lit(seed), *PAIR_KEYS))


def hold_out_latest(ratings: DataFrame) -> DataFrame:
    """Label the latest row of each user with multiple rows as 'test', and the rest as 'train'.

    Null timestamps sort as oldest. Ties go to the higher item id, then to the higher rating.
    """
    # A materialized surrogate key distinguishes duplicate rows and provides an unskewed join key.
    keyed_ratings = materialize(
        ratings.withColumn("_serial", monotonically_increasing_id())
    )
    latest_row_id = F.max(struct("rated_at", "item_id", "rating", "_serial"))["_serial"]
    held_out = (
        keyed_ratings.groupBy("user_id")
        .agg(latest_row_id.alias("_serial"), count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
        .select("_serial", lit("test").alias("split"))
    )
    split = coalesce("split", lit("train")).alias("split")
    return keyed_ratings.join(held_out, "_serial", "left").select(
        split, *ratings.columns
    )


def entity_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings per user and per item, as ``(side, entity_id, n_ratings)`` rows."""
    return (
        explode_by_side(ratings)
        .groupBy(*ENTITY_KEYS)
        .agg(count("*").alias("n_ratings"))
    )


def index_entities(ratings: DataFrame) -> DataFrame:
    """Return ``entity_counts`` with a 0-based ``dense_index`` per side, ordered by id."""
    indexed = with_row_number(
        entity_counts(ratings), ["side"], ["entity_id"], "dense_index"
    )
    return indexed.withColumn("dense_index", col("dense_index") - 1)


def split_sizes(
    ratings: DataFrame, splits: Sequence[Split], hot_key_threshold: int | None = None
) -> DataFrame:
    """Compute size statistics for all splits in one pass; ``split`` is the index into ``splits``.

    ``n_users`` and ``n_items`` count distinct training ids, ``busiest`` is the maximum training
    row count of any id, and ``train_mean`` is the mean training rating (0 if there are none).
    If ``hot_key_threshold`` is set, ``busy`` lists the side, id and training row count of each id
    that exceeds it.
    """
    entity_aggs, split_aggs = [], []
    for k, split in enumerate(splits):
        train_filter = fold_filter_sql(split.train)
        test_filter = fold_filter_sql(split.test)
        entity_aggs += [
            f"count_if({train_filter}) AS train_{k}",
            f"count_if({test_filter}) AS test_{k}",
            f"sum(if({train_filter}, rating, 0)) AS sum_{k}",
        ]
        hot_keys_sql = f"collect_list(struct(side, entity_id, train_{k} AS n_train)) "
        hot_keys_sql += f"FILTER (WHERE train_{k} > {hot_key_threshold}) AS busy,"
        split_aggs.append(f"""struct(
                {k} AS split,
                coalesce(sum(if(side = 'user', train_{k}, 0)), 0) AS n_train,
                coalesce(sum(if(side = 'user', test_{k}, 0)), 0) AS n_test,
                count_if(side = 'user' AND train_{k} > 0) AS n_users,
                count_if(side = 'item' AND train_{k} > 0) AS n_items,
                coalesce(max(train_{k}), 0) AS busiest,
                {"" if hot_key_threshold is None else hot_keys_sql}
                coalesce(try_divide(sum(sum_{k}), sum(train_{k})), 0) AS train_mean
            )""")
    entities = (
        explode_by_side(ratings, "fold", "rating")
        .groupBy(*ENTITY_KEYS)
        .agg(*map(expr, entity_aggs))
    )
    return entities.agg(expr(f"array({', '.join(split_aggs)}) AS sizes")).select(
        inline("sizes")
    )
