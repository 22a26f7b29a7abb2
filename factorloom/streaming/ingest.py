"""Streaming ingestion of rating text and rating change events into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from factorloom.model import PAIR_KEYS
from factorloom.operators.feeds import get_latest_changes
from factorloom.sources.rating_text import (
    RATING_COLUMNS,
    parse_lines,
    clear_valid_raw_text,
)
from factorloom.sources.storage import create_small_df
from factorloom.sources.tables import BYTES_PER_BATCH
from factorloom.sources.versions import VersionedStore
from factorloom.streaming.job import (
    StreamJob,
    foreach_materialized_batch,
    compute_running_totals,
    build_upsert_job,
)

FOLD_TOTALS_SCHEMA = "fold int, n_accepted long, n_rejected long, rating_sum double"


def read_fold_line_stream(spark: SparkSession, folder: str, n_folds: int) -> DataFrame:
    """Stream ``(fold, file, line)`` rows from the files in ``fold0`` to ``fold<n_folds - 1>``."""
    fold_names = ",".join(f"fold{fold}" for fold in range(n_folds))
    reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    file_path = col("_metadata.file_path")
    return reader.text(f"{folder}/{{{fold_names}}}", lineSep="\n").select(
        regexp_extract(file_path, r"/fold(\d+)/[^/]*$", 1).cast("int").alias("fold"),
        file_path.alias("file"),
        col("value").alias("line"),
    )


def ingest_folds(lines: DataFrame, path: str) -> StreamJob:
    """Build a job that parses incoming lines and whose result is the running totals per fold.

    Each micro-batch commits its typed ``ratings``, ``rejected`` lines and updated ``totals`` as a
    single version of ``<path>/table``, so the three are always consistent.
    """
    store = VersionedStore(lines.sparkSession, f"{path}/table")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.selectExpr(
            "fold",
            "bigint(problem IS NULL) AS n_accepted",
            "bigint(problem IS NOT NULL) AS n_rejected",
            "rating AS rating_sum",
        )
        outputs = {
            "ratings": batch_df.filter("problem IS NULL").select(
                "fold", *RATING_COLUMNS
            ),
            "rejected": batch_df.filter("problem IS NOT NULL").drop(*RATING_COLUMNS),
            "totals": compute_running_totals(increments, "fold", store, batch_id),
        }
        store.commit(batch_id, outputs)

    def read_totals() -> DataFrame:
        if store.latest() is None:
            return create_small_df(lines.sparkSession, [], FOLD_TOTALS_SCHEMA)
        return store.read("totals", store.latest())

    writer = foreach_materialized_batch(
        clear_valid_raw_text(parse_lines(lines, finite_only=True)), write_batch
    )
    return StreamJob(path, writer, read_totals)


def upsert_current_ratings(feed: DataFrame, path: str) -> StreamJob:
    """Upsert the latest rating for each user-item pair, tolerating late and duplicate events.

    A delete event (null rating) removes the pair from the table. Its tombstone stays in the
    streaming state, so that an older event cannot reinsert the pair.
    """
    return build_upsert_job(
        get_latest_changes(feed), path, PAIR_KEYS, delete_where="rating IS NULL"
    )
