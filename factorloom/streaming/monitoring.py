"""Model monitoring on a stream of ratings.

An event can be redelivered at any time and must be counted exactly once, so these jobs
deduplicate by keeping every event id in state instead of using a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from factorloom.functions.numbers import root_mean
from factorloom.model import ENTITY_KEYS, PAIR_KEYS, Model, explode_by_side
from factorloom.operators.feeds import rating_events
from factorloom.operators.scoring import with_residuals
from factorloom.sources.storage import ScratchSpace
from factorloom.sources.versions import KeyedTable, VersionedStore
from factorloom.streaming.job import (
    StreamJob,
    foreach_materialized_batch,
    compute_running_totals,
)


def score_events(feed_df: DataFrame, model: Model, path: str) -> StreamJob:
    """Append each event that the model can score, with its prediction and residual."""
    table = VersionedStore(feed_df.sparkSession, f"{path}/table")

    def append_scores(events_df: DataFrame, batch_id: int) -> None:
        scored_df = with_residuals(events_df, model).select(
            "event_id", *PAIR_KEYS, "prediction", "delta"
        )
        table.commit(batch_id, {"rows": scored_df})

    events_df = rating_events(feed_df.select("event_id", *PAIR_KEYS, "rating"))
    return StreamJob(
        path,
        foreach_materialized_batch(events_df, append_scores),
        lambda: table.read("rows"),
    )


def track_daily_error(
    feed_df: DataFrame, model: Model, path: str, max_delay_hours: int = 24
) -> StreamJob:
    """Track the model's RMSE and coverage per day of ``rated_at``.

    Events logged more than ``max_delay_hours`` after ``rated_at`` are dropped. The filter uses
    only the event's own timestamps, so the metrics do not depend on arrival order.
    """
    table = VersionedStore(feed_df.sparkSession, f"{path}/table")

    def update_totals(events_df: DataFrame, batch_id: int) -> None:
        errors_df = with_residuals(events_df, model, "left").selectExpr(
            "to_date(rated_at) AS day",
            "1L AS n_events",
            "bigint(delta IS NOT NULL) AS n_scored",
            "delta * delta AS squared_error",
        )
        rmse_columns = {
            "rmse": root_mean("squared_error", "n_events"),
            "rmse_scored": root_mean("squared_error", "n_scored"),
        }
        totals_df = compute_running_totals(errors_df, "day", table, batch_id)
        table.commit(batch_id, {"totals": totals_df.withColumns(rmse_columns)})

    def read_metrics() -> DataFrame:
        return table.read("totals", table.latest()).drop("squared_error")

    on_time_df = feed_df.filter(
        f"rated_at >= logged_at - INTERVAL {max_delay_hours} HOURS"
    )
    return StreamJob(
        path,
        foreach_materialized_batch(rating_events(on_time_df), update_totals),
        read_metrics,
    )


def track_cold_start_entities(feed_df: DataFrame, model: Model, path: str) -> StreamJob:
    """Track users and items that have ratings but no vector, with their first and last log times.

    Only cold-start ids are stored. An id that has since gained a vector is deleted by the first
    batch after a restart, and filtered from the result until then. An id that has lost its vector
    is counted from that point on.
    """
    table = KeyedTable(feed_df.sparkSession, f"{path}/table", ENTITY_KEYS)
    known_df = model.stacked()
    version_at_start = table.versions.latest()

    def aggregate_by_entity(df: DataFrame) -> DataFrame:
        return df.groupBy(*ENTITY_KEYS).agg(
            F.sum("n_events").alias("n_events"),
            F.min("first_logged_at").alias("first_logged_at"),
            F.max("last_logged_at").alias("last_logged_at"),
        )

    def upsert_batch(events_df: DataFrame, batch_id: int) -> None:
        time_columns = (
            col("logged_at").alias(f"{prefix}_logged_at")
            for prefix in ("first", "last")
        )
        entity_events_df = explode_by_side(
            events_df, lit(1).alias("n_events"), *time_columns
        )
        with ScratchSpace(events_df.sparkSession) as scratch:
            changes_df = cold_start_df = scratch.save(
                aggregate_by_entity(entity_events_df).join(
                    known_df, ENTITY_KEYS, "left_anti"
                )
            )
            if batch_id > 0:
                changes_df = aggregate_by_entity(
                    cold_start_df.unionByName(
                        table.read(only=cold_start_df.select(*ENTITY_KEYS))
                    )
                )
            if batch_id - 1 == version_at_start:
                deletes_df = table.read(only=known_df.select(*ENTITY_KEYS)).withColumn(
                    "n_events", lit(0)
                )
                changes_df = changes_df.unionByName(deletes_df)
            table.upsert(changes_df, batch_id, delete_where="n_events = 0")

    writer = foreach_materialized_batch(
        rating_events(feed_df).select(*PAIR_KEYS, "logged_at"), upsert_batch
    )
    return StreamJob(
        path, writer, lambda: table.read().join(known_df, ENTITY_KEYS, "left_anti")
    )
