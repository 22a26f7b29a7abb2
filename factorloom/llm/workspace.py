"""Intermediate table storage for pipeline steps that each shuffle roughly the whole corpus."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from factorloom.session import using
from factorloom.sources.storage import ScratchSpace

# Each Arrow batch is copied several times off-heap, in the executor and in its Python worker, and
# rows containing full texts or vectors quickly reach Spark's default limit of 64 MiB.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "4m"

_LOW_RESOURCE_CONF = {
    _BATCH_LIMIT: _SMALL_BATCH,
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are not needed once a table is written, even after executor loss.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size for plans the caller runs later, unless already configured."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _SMALL_BATCH)


def low_resource_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Reduce memory and disk usage within a ``with`` block, restoring the config on exit."""
    return using(spark, _LOW_RESOURCE_CONF)


class Workspace(ScratchSpace):
    """Scratch space that compresses tables with zstd and cleans up shuffle files after writes."""

    def save(
        self, rows: DataFrame, replacing: DataFrame | None = None, by: str | None = None
    ) -> DataFrame:
        with low_resource_conf(rows.sparkSession):
            return super().save(rows, replacing, by)

    def result(self, rows: DataFrame) -> DataFrame:
        """Save a table and retain it until the application ends."""
        table = self.save(rows)
        self.keep(table)
        return table
