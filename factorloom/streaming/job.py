"""Shared utilities for running streaming jobs and incrementally updating their output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from factorloom.functions.numbers import sum_or_zero
from factorloom.session import STREAM_SETTINGS, using
from factorloom.sources.storage import ScratchSpace
from factorloom.sources.versions import KeyedTable, VersionedStore


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output.

    The checkpoint and output are both stored under ``path``. A job recreated with the same path
    resumes from the checkpoint, and writes are idempotent when a batch is replayed.
    """

    path: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with the given trigger, such as ``processingTime="1 minute"``.

        Uses the RocksDB state store unless the session configures its own provider.
        """
        writer = self.writer.option("checkpointLocation", f"{self.path}/progress")
        spark = writer._spark
        default_conf = {
            key: value
            for key, value in STREAM_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        with using(spark, default_conf):
            return writer.trigger(
                **(trigger or {"processingTime": "0 seconds"})
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def foreach_materialized_batch(
    stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Materialize each micro-batch in the caller's session and pass it, with its id, to ``batch_handler``.

    Spark disables adaptive query execution in stateful streams, so a join there would send all
    rows of a hot key to one task. Materializing restores skew join handling, as in a batch job.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(stream_df.sparkSession) as scratch:
            batch_handler(scratch.save(batch_df), batch_id)

    return stream_df.writeStream.foreachBatch(materialize_and_process)


def compute_running_totals(
    df: DataFrame, key: str, table: VersionedStore, batch_id: int
) -> DataFrame:
    """Sum the non-key columns of ``df`` by ``key`` and add the previous batch's ``totals``."""
    if batch_id > 0:
        df = df.unionByName(table.read("totals", batch_id - 1).select(*df.columns))
    return df.groupBy(key).agg(
        *(sum_or_zero(c).alias(c) for c in df.columns if c != key)
    )


def build_upsert_job(
    changes_df: DataFrame, path: str, keys: list[str], delete_where: str
) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregate into ``<path>/table``."""
    table = KeyedTable(changes_df.sparkSession, f"{path}/table", keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions.numbers():
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id, delete_where)

    writer = changes_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(path, writer, table.read)
