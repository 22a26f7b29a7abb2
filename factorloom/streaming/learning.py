"""Incremental model updates from a stream of ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    to_date,
    unix_date,
    when,
)

from factorloom.model import ENTITY_KEYS, PAIR_KEYS, Model, explode_by_side
from factorloom.operators.feeds import rating_events
from factorloom.operators.fold_in import (
    solve_normal_equations,
    normal_equations,
    sum_normal_equations,
)
from factorloom.operators.gradients import (
    cap_gain,
    compute_gradients,
    apply_gradient_step,
)
from factorloom.operators.scoring import filter_scorable
from factorloom.sources.versions import DailyLog, KeyedTable, VersionedStore
from factorloom.streaming.job import StreamJob, foreach_materialized_batch


def update_user_vectors(
    feed_df: DataFrame, items_df: DataFrame, rank: int, reg_param: float, path: str
) -> StreamJob:
    """Incrementally fit each user's vector to all their events, holding the item vectors fixed.

    The table also stores each user's normal equations, whose size is independent of the number of
    ratings. Each batch updates and solves the equations only for the users it contains.
    """
    table = KeyedTable(feed_df.sparkSession, f"{path}/table", ["user_id"])

    def refit_users(events_df: DataFrame, batch_id: int) -> None:
        events_by_user = events_df.join(items_df, "item_id").groupBy("user_id")
        sums_df = events_by_user.agg(
            count("*").alias("n_events"), *normal_equations("v", rank)
        )
        if batch_id > 0:
            previous_df = table.read(only=events_df.select("user_id").distinct()).drop(
                "u"
            )
            sums_by_user = sums_df.unionByName(previous_df).groupBy("user_id")
            sums_df = sums_by_user.agg(
                F.sum("n_events").alias("n_events"), *sum_normal_equations(rank)
            )
        table.upsert(
            sums_df.withColumn("u", solve_normal_equations(lit(reg_param), rank)),
            batch_id,
        )

    writer = foreach_materialized_batch(
        rating_events(feed_df).select(*PAIR_KEYS, "rating"), refit_users
    )
    return StreamJob(
        path, writer, lambda: table.read().select("user_id", "n_events", "u")
    )


def train_daily(
    feed_df: DataFrame, model: Model, path: str, gain: float = 0.001, power: float = 0.2
) -> StreamJob:
    """Take one gradient step per day of ``logged_at``, and save the model after each step.

    A day is processed once data for a later day arrives; reading the result also processes the
    latest day. Each saved model records the days and event counts it was trained on, so if late
    events arrive for a processed day, training resumes from the model saved before that day.
    """
    trainer = _DailyTrainer(model, path, gain, power)
    writer = foreach_materialized_batch(
        rating_events(feed_df).drop("event_id", "rated_at"), trainer.take_in
    )
    return StreamJob(
        path, writer, lambda: trainer.advance(last_day_too=True).filter("n_days > 0")
    )


class _DailyTrainer:
    def __init__(self, start: Model, path: str, gain: float, power: float):
        self._start = start
        self._gain = gain
        self._power = power
        self._events = DailyLog(start.users.sparkSession, f"{path}/events")
        self._models = VersionedStore(start.users.sparkSession, f"{path}/models")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        day = unix_date(to_date("logged_at")).alias("day")
        self._events.append(
            filter_scorable(batch_df, self._start).select(day, *PAIR_KEYS, "rating"),
            batch_id,
        )
        self.advance(last_day_too=False)

    def advance(self, last_day_too: bool) -> DataFrame:
        """Apply pending gradient steps and return ``(side, entity_id, factors, n_days)``."""
        day_counts = [
            list(entry) for entry in sorted(self._events.rows_per_day().items())
        ]
        day_counts = day_counts if last_day_too else day_counts[:-1]
        n_completed, vectors_df = self._furthest_saved(day_counts)
        max_counts = self._busiest([day for day, _ in day_counts[n_completed:]])
        for step, (day, _) in enumerate(day_counts[n_completed:], n_completed + 1):
            step_size = cap_gain(self._gain, max_counts[day]) / step**self._power
            updated_df = self._step(vectors_df, self._events.read([day]), step_size)
            version = self._models.append(
                {"vectors": updated_df}, days=day_counts[:step]
            )
            vectors_df = self._models.read("vectors", version)
        return vectors_df

    def _furthest_saved(self, day_counts: list[list[int]]) -> tuple[int, DataFrame]:
        """Return the day count and vectors of the latest model trained on a prefix of ``day_counts``."""
        for version in reversed(self._models.numbers()):
            trained_days = self._models.facts(version)["days"]
            if trained_days == day_counts[: len(trained_days)]:
                return len(trained_days), self._models.read("vectors", version)
        return 0, self._start.stacked().withColumn("n_days", lit(0))

    def _busiest(self, days: list[int]) -> dict[int, int]:
        if not days:
            return {}
        counts_df = (
            explode_by_side(self._events.read(days), "day")
            .groupBy("day", *ENTITY_KEYS)
            .count()
        )
        return dict(counts_df.groupBy("day").agg(F.max("count")).collect())

    def _step(
        self, vectors_df: DataFrame, events_df: DataFrame, step_size: float
    ) -> DataFrame:
        gradients_df = compute_gradients(
            events_df, Model.from_stacked(vectors_df, self._start.rank)
        )
        updated_factors = apply_gradient_step("factors", self._start.rank, step_size)
        has_gradient = isnotnull("gradient")
        return vectors_df.join(gradients_df, ENTITY_KEYS, "left").select(
            *ENTITY_KEYS,
            when(has_gradient, updated_factors)
            .otherwise(col("factors"))
            .alias("factors"),
            expr("n_days + int(gradient IS NOT NULL) AS n_days"),
        )
