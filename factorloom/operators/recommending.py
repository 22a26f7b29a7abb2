"""Top-k recommendations, explanations, reranking, and ranking and exposure metrics."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    element_at,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.functions.closest import EXPLANATION_SCHEMA, closest_liked
from factorloom.functions.numbers import floor_power_of_two
from factorloom.functions.vectors import norm
from factorloom.model import PAIR_KEYS, USER, Model, Side
from factorloom.operators.nearest import find_top_k_matches
from factorloom.operators.ordered import with_row_number
from factorloom.operators.ratings import (
    Split,
    has_both_ids,
    in_folds,
    filter_valid_ratings,
)
from factorloom.operators.scoring import filter_scorable, predict
from factorloom.sources.storage import ScratchSpace, materialize

# Approximate number of recommended and liked pairs per task; also bounds its vector count.
PAIRS_PER_BLOCK = 2**19
EXPLANATION_SPARK_SCHEMA = from_arrow_schema(EXPLANATION_SCHEMA)


def recommend(
    ratings: DataFrame, model: Model, k: int, side: Side = USER, recall: float = 1.0
) -> DataFrame:
    """Return the top ``k`` matches for each vector of ``side``, excluding pairs in ``ratings``.

    The result has both ids, a 1-based ``position`` and ``score``, the dot product of u and v. See
    ``find_top_k_matches`` for ``recall``.
    """
    seen = ratings.where(has_both_ids()).select(side.key, side.other.key)
    top_k = find_top_k_matches(
        model.table(side), model.table(side.other), k, seen, recall
    )
    return top_k.toDF(side.key, "position", side.other.key, "score")


def explain(recommendations: DataFrame, liked: DataFrame, model: Model) -> DataFrame:
    """For each recommendation, find the user's ``liked`` item with the highest cosine similarity.

    Ties go to the lower id. Cosine similarity is undefined for zero vectors, so they are skipped,
    and recommendations with no match get nulls. Each liked item is compared only with its user's
    few recommendations. Users are partitioned into blocks of bounded size, and each item vector is
    sent once to every block that needs it.
    """
    nonzero_items = model.items.withColumn("length", norm("v")).where("length > 0")
    unit_vector_sql = f"transform(slice(v, 1, {model.rank}), x -> x / length) AS unit"
    with ScratchSpace(recommendations.sparkSession) as scratch:
        pairs, n_blocks = _assign_blocks(recommendations, liked, scratch)
        block_items = pairs.select("block", "item_id").distinct()
        unit_vectors = block_items.join(
            nonzero_items.selectExpr("item_id", unit_vector_sql), "item_id"
        )
        # Re-alias the columns to avoid ambiguous references, since both sides derive from ``pairs``.
        left, right = (
            df.toDF(*df.columns).repartitionById(n_blocks, "block").groupBy("block")
            for df in (pairs, unit_vectors)
        )
        matches = materialize(
            left.cogroup(right).applyInArrow(closest_liked, EXPLANATION_SPARK_SCHEMA)
        )
    best = matches.groupBy(*PAIR_KEYS).agg(
        F.min(struct("cost", "reason")).alias("best")
    )
    best = best.selectExpr(
        *PAIR_KEYS, "best.reason because_item_id", "0D - best.cost similarity"
    )
    return recommendations.select(*PAIR_KEYS).join(best, PAIR_KEYS, "left")


def _assign_blocks(
    recs: DataFrame, liked: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return ``(block, user_id, item_id, offered)`` rows and the number of blocks.

    A hot user's liked items are salted across consecutive blocks, and that user's recommendations
    are replicated to each of those blocks.
    """
    recs, liked = (
        df.where(has_both_ids()).selectExpr("bigint(user_id)", "bigint(item_id)")
        for df in (recs, liked)
    )
    liked = scratch.save(liked.distinct())
    parallelism = liked.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil((recs.count() + liked.count()) / PAIRS_PER_BLOCK), parallelism
    )
    n_salts = expr(
        f"least(ceil(8 * count(*) / {PAIRS_PER_BLOCK}), {n_blocks}) AS n_parts"
    )
    # Safe to broadcast: at most eight hot users per block.
    hot_users = broadcast(
        scratch.save(liked.groupBy("user_id").agg(n_salts).where("n_parts > 1"))
    )
    recs, liked = (
        df.join(hot_users, "user_id", "left").fillna({"n_parts": 1})
        for df in (recs, liked)
    )
    recs = recs.selectExpr(
        *PAIR_KEYS, "true AS offered", "explode(sequence(0, n_parts - 1)) part"
    )
    liked = liked.selectExpr(
        *PAIR_KEYS, "false AS offered", "pmod(xxhash64(item_id), n_parts) part"
    )
    block_sql = (
        f"int((pmod(xxhash64(user_id), {n_blocks}) + part) % {n_blocks}) AS block"
    )
    return recs.union(liked).selectExpr(block_sql, *PAIR_KEYS, "offered"), n_blocks


def ranking_metrics(
    ratings: DataFrame, model: Model, split: Split, k: int, liked_from: float
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for each user with at least one relevant item.

    An item is relevant if the user rated it ``liked_from`` or higher in the test folds and did not
    rate it in the training folds.
    """
    ratings = filter_scorable(ratings, model)
    seen = in_folds(split.train)
    liked = in_folds(split.test) & (col("rating") >= liked_from)
    pairs = materialize(
        ratings.where(seen | liked).groupBy(*PAIR_KEYS).agg(F.max(seen).alias("seen"))
    )
    relevant = pairs.where(~col("seen"))
    eval_users = model.users.join(
        relevant.select("user_id").distinct(), "user_id", "left_semi"
    )
    recommendations = recommend(
        pairs.where("seen"), Model(eval_users, model.items, model.rank), k
    )
    per_user = (
        relevant.join(recommendations, PAIR_KEYS, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_relevant"),
            count("position").alias("hits"),
            coalesce(F.sum(1 / log2(col("position") + 1)), lit(0.0)).alias("gain"),
        )
    )
    ideal_dcg_by_count = lit(list(accumulate(1 / math.log2(i + 2) for i in range(k))))
    ideal_dcg = element_at(ideal_dcg_by_count, least("n_relevant", lit(k)).cast("int"))
    return per_user.withColumns(
        {
            f"precision_at_{k}": col("hits") / k,
            f"recall_at_{k}": col("hits") / col("n_relevant"),
            f"ndcg_at_{k}": col("gain") / ideal_dcg,
        }
    ).drop("gain")


def item_exposure(
    ratings: DataFrame, model: Model, recommendations: DataFrame
) -> DataFrame:
    """Summarize how often the model's items are recommended, bucketed by distinct viewer count."""
    viewers = ratings.where(has_both_ids()).select(*PAIR_KEYS).distinct()
    tagged_items = (
        model.items.selectExpr("item_id", "'vector' AS mark")
        .unionByName(viewers.selectExpr("item_id", "'viewer' AS mark"))
        .unionByName(recommendations.selectExpr("item_id", "'offer' AS mark"))
    )
    counts = (
        expr(f"count_if(mark = '{tag}') AS n_{tag}s")
        for tag in ("vector", "viewer", "offer")
    )
    buckets = (
        tagged_items.groupBy("item_id")
        .agg(*counts)
        .where("n_vectors > 0")
        .groupBy(floor_power_of_two("n_viewers").alias("band"))
        .agg(
            count("*").alias("n_items"),
            count_if(col("n_offers") > 0).alias("n_offered"),
            F.sum("n_offers").alias("n_offers"),
        )
    )
    # Safe to collect into one row: there are at most 64 buckets.
    bucket_list = collect_list(struct("*")).alias("bands")
    with_total = buckets.agg(bucket_list, F.sum("n_offers").alias("total")).select(
        inline("bands"), "total"
    )
    return with_total.withColumn("offer_share", try_divide("n_offers", "total")).drop(
        "total"
    )


def rerank(requests: DataFrame, ratings: DataFrame, model: Model) -> DataFrame:
    """Rank each request's distinct candidates by descending ``score``.

    ``basis`` records the source of the score: 'model' if there is a prediction, 'item_mean' when
    falling back to the item's mean rating, or 'none', in which case the candidate ranks last.
    """
    item_means = (
        filter_valid_ratings(ratings)
        .groupBy("item_id")
        .agg(avg("rating").alias("item_mean"))
    )
    # Materialize one row per item: Spark cannot split a skewed join directly against an aggregate.
    items = materialize(model.items.join(item_means, "item_id", "full"))
    candidates = (
        requests.where(isnotnull("item_id")).select("request_id", *PAIR_KEYS).distinct()
    )
    score_source = (
        when(isnotnull("prediction"), "model")
        .when(isnotnull("item_mean"), "item_mean")
        .otherwise("none")
    )
    scored = predict(candidates, Model(model.users, items, model.rank), "left").select(
        "request_id",
        *PAIR_KEYS,
        coalesce("prediction", "item_mean").alias("score"),
        score_source.alias("basis"),
    )
    order_by = [desc_nulls_last("score"), "item_id"]
    ranked = with_row_number(scored, ["request_id", "user_id"], order_by, "position")
    return ranked.withColumn("position", col("position").cast("int"))
