"""Apply change feeds of ratings and user vectors. Both feeds may contain duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct

from factorloom.functions.vectors import dot, is_finite, is_valid_vector
from factorloom.model import PAIR_KEYS, Model
from factorloom.operators.ordered import as_of_join_backward
from factorloom.operators.ratings import has_both_ids, filter_valid_ratings
from factorloom.sources.storage import materialize


def rating_events(feed: DataFrame) -> DataFrame:
    """Return events with a valid rating, deduplicated by ``event_id``. Supports streaming input."""
    return filter_valid_ratings(feed).dropDuplicates(["event_id"])


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest event per user-item pair, ordered by ``rated_at`` and then ``event_id``.

    A null rating marks a delete. Events with a missing id, a missing timestamp or a non-finite
    rating are ignored. Supports streaming input.
    """
    is_valid = (
        has_both_ids()
        & isnotnull("rated_at")
        & (isnull("rating") | is_finite("rating"))
    )
    latest = F.max(struct("rated_at", "event_id", "rating")).alias("latest")
    latest_events = feed.filter(is_valid).groupBy(*PAIR_KEYS).agg(latest)
    return latest_events.select(
        *PAIR_KEYS, "latest.rating", "latest.rated_at", "latest.event_id"
    )


def merge_feed(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the change feed into the valid ratings, setting ``origin`` to 'base' or 'feed'.

    A pair's latest event replaces all its rows, unless one of them is newer than the event.
    The merge is idempotent: replaying the same feed changes no rating.
    """
    base = filter_valid_ratings(ratings).select(*PAIR_KEYS, "rating", "rated_at")
    # Materialize the changes so Spark knows their size and can avoid shuffling the base ratings.
    changes = materialize(get_latest_changes(feed).drop("event_id"))
    joined = base.join(
        changes.selectExpr(*PAIR_KEYS, "rated_at AS changed_at"), PAIR_KEYS
    )
    # Deduplicate on a struct: grouping on the join keys would disable skew join optimization.
    newer_rows = joined.filter("rated_at > changed_at")
    stale_keys = newer_rows.select(struct(*PAIR_KEYS).alias("pair")).distinct()
    effective = materialize(
        changes.join(stale_keys.select("pair.*"), PAIR_KEYS, "left_anti")
    )
    unchanged = base.join(effective, PAIR_KEYS, "left_anti").withColumn(
        "origin", lit("base")
    )
    upserts = effective.filter(isnotnull("rating")).withColumn("origin", lit("feed"))
    return unchanged.unionByName(upserts)


def get_latest_user_vectors(updates: DataFrame, rank: int) -> DataFrame:
    """Return the latest valid update per user, ordered by ``saved_at`` and then ``update_id``."""
    return _get_latest_per_user(updates.filter(is_valid_vector("u", rank)))


def get_invalid_updates(updates: DataFrame, rank: int) -> DataFrame:
    return updates.filter(~is_valid_vector("u", rank)).dropDuplicates(["update_id"])


def upsert_user_vectors(users: DataFrame, updates: DataFrame, rank: int) -> DataFrame:
    """Upsert valid updates into ``users``, recording the current ``update_id`` and ``saved_at``.

    ``users`` may be the result of an earlier upsert; updates older than a user's current version
    are then ignored.
    """
    valid_updates = updates.filter(is_valid_vector("u", rank))
    return _get_latest_per_user(
        users.unionByName(valid_updates, allowMissingColumns=True)
    )


def point_in_time_residuals(
    feed: DataFrame, model: Model, updates: DataFrame
) -> DataFrame:
    """Score each event with the latest preceding user vector, falling back to the model's."""
    events = rating_events(feed.filter(isnotnull("rated_at")))
    events = events.select("event_id", *PAIR_KEYS, "rating", "rated_at")
    versions = updates.filter(is_valid_vector("u", model.rank)).dropDuplicates(
        ["update_id"]
    )
    joined = as_of_join_backward(
        events, "rated_at", versions, ["user_id"], ["saved_at", "update_id", "u"]
    )
    prediction = dot("u", "v", model.rank)
    return (
        joined.join(model.users, "user_id", "left")
        .withColumn("u", coalesce("found.u", "u"))
        .filter(isnotnull("u"))
        .join(model.items, "item_id")
        .select(
            "event_id",
            "found.update_id",
            prediction.alias("prediction"),
            (prediction - col("rating")).alias("delta"),
        )
    )


def _get_latest_per_user(versions: DataFrame) -> DataFrame:
    """Return the latest version per user. Any update supersedes a row with null ``saved_at``."""
    latest = F.max(struct("saved_at", "update_id", "u")).alias("latest")
    latest_versions = versions.groupBy("user_id").agg(latest)
    return latest_versions.select(
        "user_id", "latest.u", "latest.update_id", "latest.saved_at"
    )
