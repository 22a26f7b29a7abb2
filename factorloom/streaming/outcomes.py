"""Attribution of ratings to the scored requests that preceded them.

A stream-stream join would produce the cross product of requests and ratings for a hot user-item
pair, and would need a watermark that drops late events. Instead, both streams are logged by day,
and each batch recomputes outcomes only for the requests that it can affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct, to_date, unix_date, when

from factorloom.model import PAIR_KEYS
from factorloom.operators.ordered import as_of_join_forward
from factorloom.operators.ratings import has_both_ids, filter_valid_ratings
from factorloom.sources.storage import ScratchSpace
from factorloom.sources.versions import DailyLog, KeyedTable
from factorloom.streaming.job import StreamJob, foreach_materialized_batch

REQUEST_COLUMNS = ["request_id", *PAIR_KEYS, "requested_at"]
EVENT_COLUMNS = ["rated_at", "event_id", "rating"]


def track_request_outcomes(
    requests_df: DataFrame, feed_df: DataFrame, path: str
) -> StreamJob:
    """Track each candidate's earliest rating within 24 hours after its request, or nulls if none."""
    spark = requests_df.sparkSession
    request_log = DailyLog(spark, f"{path}/requests")
    event_log = DailyLog(spark, f"{path}/events")
    table = KeyedTable(spark, f"{path}/table", REQUEST_COLUMNS)

    def upsert_outcomes(batch_df: DataFrame, batch_id: int) -> None:
        log_specs = (request_log, "requested_at", REQUEST_COLUMNS), (
            event_log,
            "rated_at",
            EVENT_COLUMNS + PAIR_KEYS,
        )
        for log, time_col, columns in log_specs:
            day = unix_date(to_date(time_col)).alias("day")
            log.append(
                batch_df.filter(isnotnull(time_col)).select(day, *columns), batch_id
            )
        with ScratchSpace(spark) as scratch:
            table.upsert(
                _compute_affected_outcomes(request_log, event_log, batch_id, scratch),
                batch_id,
            )

    combined_df = requests_df.filter(has_both_ids()).unionByName(
        filter_valid_ratings(feed_df), allowMissingColumns=True
    )
    return StreamJob(
        path, foreach_materialized_batch(combined_df, upsert_outcomes), table.read
    )


def _compute_affected_outcomes(
    request_log: DailyLog, event_log: DailyLog, batch_id: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute outcomes for a batch's requests and for earlier requests that its events may match."""
    days = {
        day - offset for day in event_log.rows_per_day(batch_id) for offset in (0, 1)
    }
    requests_df = request_log.versions.read("rows", batch_id)
    if batch_id > 0:
        earlier_df = request_log.read(days, before=batch_id)
        requests_df = requests_df.unionByName(
            _filter_by_pair_and_day(
                earlier_df, event_log.versions.read("rows", batch_id), -1
            )
        )

    days |= request_log.rows_per_day(batch_id).keys()
    events_df = _filter_by_pair_and_day(
        event_log.read(day + offset for day in days for offset in (0, 1)),
        requests_df,
        1,
    )
    distinct_requests_df = requests_df.select(*REQUEST_COLUMNS).distinct()
    joined_df = as_of_join_forward(
        distinct_requests_df,
        "requested_at",
        events_df.distinct(),
        PAIR_KEYS,
        EVENT_COLUMNS,
        scratch,
    )
    is_in_window = expr("found.rated_at <= requested_at + INTERVAL 24 HOURS")
    outcome_columns = (
        when(is_in_window, col(f"found.{c}")).alias(c) for c in ("event_id", "rating")
    )
    return joined_df.select(*REQUEST_COLUMNS, *outcome_columns)


def _filter_by_pair_and_day(
    df: DataFrame, other_df: DataFrame, day_offset: int
) -> DataFrame:
    """Keep rows whose user-item pair is in ``other_df`` on the same day or ``day_offset`` days earlier."""
    keys_df = other_df.selectExpr(
        *PAIR_KEYS, f"explode(array(day, day + {day_offset})) AS day"
    )
    # Deduplicate on a struct: grouping on the join keys would stop Spark from splitting a skewed pair.
    keys_df = keys_df.select(struct("*").alias("key")).distinct().select("key.*")
    return df.join(keys_df, [*PAIR_KEYS, "day"], "left_semi")
