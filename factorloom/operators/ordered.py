"""Skew-resistant running aggregates and as-of joins.

A window partitioned by a key sorts all of that key's rows in a single task. Here the rows are
range-partitioned evenly first, so a hot key spans many partitions. The window runs within each
partition, and one row per partition carries the aggregate over to the next.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from factorloom.sources.storage import ScratchSpace

# How each supported aggregate merges the carry-over value with a partition-local value.
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: coalesce(a + b, a, b),
    F.max: greatest,
    F.min: least,
}


def with_running_aggregates(
    rows: DataFrame,
    keys: list[str],
    order_by: list[str | Column],
    scratch: ScratchSpace | None = None,
    **aggregates: tuple[Callable[[str | Column], Column], str | Column],
) -> DataFrame:
    """Add running aggregates over the current and preceding rows with the same ``keys``.

    Specify each as ``name=(function, column)``, where the function is ``F.sum``, ``F.max`` or
    ``F.min``. Rows should differ in ``keys`` or ``order_by``, since ties cannot be split across
    partitions. The result is valid while ``scratch`` is open or, if it is omitted, until the
    application ends.
    """
    # Range boundaries are sampled, so materialize once to give both reads below the same partitions.
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranges = (
        (scratch or ScratchSpace(rows.sparkSession))
        .save(partitioned)
        .withColumn("_key", struct(*keys))
    )

    totals = struct(
        *(fn(column).alias(name) for name, (fn, column) in aggregates.items())
    )
    last_key_totals = (
        ranges.groupBy("_range", "_key")
        .agg(totals.alias("_totals"))
        .groupBy("_range")
        .agg(F.max("_key").alias("_key"), max_by("_totals", "_key").alias("_totals"))
    )
    carry_window = Window.partitionBy("_key").orderBy("_range")
    carry_cols = (
        fn(f"_totals.{n}").over(carry_window).alias(n)
        for n, (fn, _) in aggregates.items()
    )
    carry_over = last_key_totals.withColumn("_carried", struct(*carry_cols)).select(
        (col("_range") + 1).alias("_range"), "_key", "_carried"
    )

    local_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_aggs = {
        name: fn(column).over(local_window) for name, (fn, column) in aggregates.items()
    }
    merged_aggs = (
        _MERGE_FUNCTIONS[fn](col(f"_carried.{name}"), col(name)).alias(name)
        for name, (fn, _) in aggregates.items()
    )
    # Safe to broadcast: at most one row per shuffle partition.
    joined = ranges.withColumns(partial_aggs).join(
        broadcast(carry_over), ["_range", "_key"], "left"
    )
    return joined.select(*rows.columns, *merged_aggs)


def with_row_number(
    rows: DataFrame, keys: list[str], order_by: list[str | Column], name: str
) -> DataFrame:
    """Add a 1-based row number per key, like ``row_number`` but not limited to one task per key."""
    return with_running_aggregates(rows, keys, order_by, **{name: (F.sum, lit(1))})


def as_of_join_backward(
    left: DataFrame,
    time_col: str,
    events: DataFrame,
    keys: list[str],
    event_cols: list[str],
) -> DataFrame:
    """Join each distinct ``left`` row to the latest event strictly before ``time_col``.

    The match is added as a ``found`` struct of ``event_cols``, which must start with the event
    time. Ties go to the event with the greatest values in the remaining columns.
    """
    return _as_of_join(
        left, time_col, events, keys, event_cols, F.max, [asc("_at"), asc("_is_event")]
    )


def as_of_join_forward(
    left: DataFrame,
    time_col: str,
    events: DataFrame,
    keys: list[str],
    event_cols: list[str],
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Join each distinct ``left`` row to the earliest event at or after ``time_col``.

    The match is added as a ``found`` struct of ``event_cols``, which must start with the event
    time. Ties go to the event with the smallest values in the remaining columns.
    """
    descending_order = [desc("_at"), desc("_is_event")]
    return _as_of_join(
        left, time_col, events, keys, event_cols, F.min, descending_order, scratch
    )


def _as_of_join(
    left: DataFrame,
    time_col: str,
    events: DataFrame,
    keys: list[str],
    event_cols: list[str],
    agg_fn: Callable[[str], Column],
    order_by: list[Column],
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Match rows to events with a running aggregate over their union, avoiding a many-to-many join."""
    events = events.select(
        *keys,
        col(event_cols[0]).alias("_at"),
        lit(True).alias("_is_event"),
        struct(*event_cols).alias("_event"),
    )
    timeline = left.withColumns({"_at": col(time_col), "_is_event": lit(False)})
    timeline = timeline.unionByName(events, allowMissingColumns=True)
    timestamp_salt = xxhash64(*timeline.columns)
    order_by = [*order_by, timestamp_salt]
    matched = with_running_aggregates(
        timeline, keys, order_by, scratch, found=(agg_fn, "_event")
    )
    return matched.filter(~col("_is_event")).select(*left.columns, "found")
