"""Salted joins for rows so wide or expensive to process that even mild key skew matters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    sequence,
    xxhash64,
)

from factorloom.functions.draws import hash_bucket
from factorloom.llm.workspace import Workspace
from factorloom.session import get_parallelism

_BUCKETS_PER_TASK = 4
_MIN_BUCKET_SIZE = 64


class SkewedKeys:
    """Join keys whose row count exceeds one bucket.

    ``keys`` is a DataFrame that is cheap to compute and has one row per key occurrence. There are a
    few buckets per task and fewer skewed keys than buckets, regardless of the table size, so the
    skewed keys are safe to broadcast.
    """

    def __init__(self, keys: DataFrame, workspace: Workspace):
        n_buckets = _BUCKETS_PER_TASK * get_parallelism(keys.sparkSession)
        bucket_size = max(keys.count() / n_buckets, _MIN_BUCKET_SIZE)
        n_salts = ceil(count("*") / bucket_size).cast("int").alias("_n_salts")
        salt_counts = keys.groupBy(xxhash64(*keys.columns).alias("_key")).agg(n_salts)
        self._busy = broadcast(workspace.save(salt_counts.filter("_n_salts > 1")))

    def join(
        self, df: DataFrame, lookup_df: DataFrame, on: list[str], spread_by: str
    ) -> DataFrame:
        """Inner join, salting skewed keys in ``df`` and replicating their ``lookup_df`` rows per salt."""
        n_salts = coalesce("_n_salts", lit(1))
        salts = hash_bucket(n_salts, spread_by), explode(sequence(lit(0), n_salts - 1))
        salted_df, replicated_df = (
            table.withColumn("_key", xxhash64(*on))
            .join(self._busy, "_key", "left")
            .select(*table.columns, salt.alias("_salt"))
            for table, salt in zip((df, lookup_df), salts)
        )
        return salted_df.join(replicated_df, [*on, "_salt"]).drop("_salt")
