"""Exact nearest-neighbor search over binary codes, using incremental multi-index hashing.

Each code is split into ``m`` segments, with one hash table per segment. Two codes at distance ``d``
differ by at most ``d // m`` bits in some segment. The search therefore increases the radius of one
table at a time, verifies the candidates, and stops once ``k`` codes lie within the fully searched
distance (Norouzi, Punjani and Fleet, 2014).

Rows are hash-partitioned into shards, which distributes duplicate codes evenly. Each task indexes
one shard and searches it for one block of queries. Shards are searched in rounds of increasing
size, and a query's current ``k``-th best result is its pruning threshold in later rounds. The search
radius thus shrinks as the table grows, and only rows that improve a query's top ``k`` are shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    get,
    isnan,
    length,
    lit,
    lpad,
    row_number,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from factorloom.functions.draws import hash_bucket
from factorloom.llm import ragged
from factorloom.llm.workspace import Workspace
from factorloom.session import get_parallelism

_SEGMENT_BITS = 16
# Limits the candidates held in memory, even if every query matches every row of the shard.
_QUERIES_PER_BATCH = 16
_ROUND_GROWTH_FACTOR = 8
_NO_THRESHOLD = 2**63 - 1
_TILE_KEYS = ["shard", "block", "width"]
_NEIGHBOR_COLUMNS = ["query_id", "neighbor_id", "distance"]


def sign_code(vector: Column) -> Column:
    """Encode each component as one bit, set if positive. Null if any component is null or NaN."""

    def hex_byte_at(start: Column) -> Column:
        bits = (
            when(get(vector, start + i) > 0, 128 >> i).otherwise(0) for i in range(8)
        )
        return lpad(F.hex(sum(bits)), 2, "0")

    is_valid = (size(vector) > 0) & ~exists(vector, lambda x: x.isNull() | isnan(x))
    starts = sequence(lit(0), size(vector) - 1, lit(8))
    return when(is_valid, unhex(concat_ws("", transform(starts, hex_byte_at))))


def find_nearest_codes(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    rows_per_shard: int = 2**17,
    queries_per_block: int = 2**14,
) -> DataFrame:
    """Return each query's ``k`` nearest rows as ``query_id, neighbor_id, distance, rank``.

    Both inputs need an integer ``id`` and a binary ``code`` of any length; other columns are
    ignored. A query is compared only with codes of the same length, excluding its own id. Ties go
    to the smaller id. Rows are deduplicated, and those with a null id or a null or empty code are
    dropped. A query gets fewer than ``k`` neighbors only if no more exist, so the result is empty if
    either input is. The shard and block sizes limit the work per task and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with Workspace(rows.sparkSession) as workspace:
        rows, queries = workspace.save(_select_valid_codes(rows)), workspace.save(
            _select_valid_codes(queries)
        )
        n_shards = max(1, math.ceil(rows.count() / rows_per_shard))
        n_queries = queries.count()
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        rows = rows.withColumn("shard", hash_bucket(n_shards, "id", "code"))
        top_k = rows.selectExpr(
            *(f"0L AS {name}" for name in _NEIGHBOR_COLUMNS), "0 AS rank"
        ).filter("false")
        rank_window = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
        shard_ids = range(1)
        while shard_ids:
            n_blocks = math.ceil(
                max(n_queries / queries_per_block, n_cores / len(shard_ids))
            )
            candidates = _search_round(
                rows, _with_thresholds(queries, top_k, k), shard_ids, n_blocks, k
            )
            merged = candidates.union(top_k.drop("rank"))
            ranked = merged.withColumn("rank", row_number().over(rank_window))
            top_k = workspace.save(ranked.filter(col("rank") <= k), replacing=top_k)
            shard_ids = range(
                shard_ids.stop, min(shard_ids.stop * _ROUND_GROWTH_FACTOR, n_shards)
            )
        workspace.keep(top_k)
    return top_k


def _with_thresholds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add the distance (``bar``) and id (``bar_id``) of each query's current ``k``-th neighbor."""
    kth_neighbors = (
        top_k.filter(col("rank") == k)
        .select(*_NEIGHBOR_COLUMNS)
        .toDF("id", "bar_id", "bar")
    )
    threshold_columns = {
        name: coalesce(name, lit(_NO_THRESHOLD)) for name in ("bar", "bar_id")
    }
    return queries.join(kth_neighbors, "id", "left").withColumns(threshold_columns)


def _search_round(
    rows: DataFrame, queries: DataFrame, shard_ids: range, n_blocks: int, k: int
) -> DataFrame:
    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]), lit(values[-1])))

    shards = rows.filter(col("shard").between(shard_ids[0], shard_ids[-1]))
    shards = shards.withColumn("block", explode_range(range(n_blocks)))
    blocks = queries.withColumn("block", hash_bucket(n_blocks, "id", "code"))
    blocks = blocks.withColumn("shard", explode_range(shard_ids))
    # Tiles are small but compute-heavy, so Spark must not coalesce the partitions by size.
    n_tasks = min(get_parallelism(rows.sparkSession), 4 * len(shard_ids) * n_blocks)
    shards, blocks = (
        df.repartition(n_tasks, *_TILE_KEYS).groupBy(_TILE_KEYS)
        for df in (shards, blocks)
    )
    return shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_tile(shard, block, k),
        "query_id long, neighbor_id long, distance long",
    )


class MultiIndex:
    """An index over one shard's codes, with one hash table per 16-bit segment."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self._ids, self._codes = ids, codes
        self._rows = [np.argsort(values, kind="stable") for values in codes.T]
        self._sizes = [
            np.bincount(values, minlength=2**_SEGMENT_BITS) for values in codes.T
        ]
        self._starts = [ragged.lengths_to_bounds(sizes) for sizes in self._sizes]
        masks = np.arange(2**_SEGMENT_BITS, dtype=np.uint16)
        self._flips = [
            masks[np.bitwise_count(masks) == r] for r in range(_SEGMENT_BITS + 1)
        ]

    def verified(
        self,
        ids: np.ndarray,
        codes: np.ndarray,
        k: int,
        bars: np.ndarray | int = _NO_THRESHOLD,
    ) -> np.ndarray:
        """Return verified candidates as rows of query index, neighbor id and distance.

        They include each query's ``k`` nearest neighbors within its distance threshold in ``bars``.
        """
        n_segments = codes.shape[1]
        bars = np.broadcast_to(bars, len(codes))
        distance_counts = np.zeros(
            (len(codes), n_segments * _SEGMENT_BITS + 1), np.int64
        )
        active, candidates = np.arange(len(codes)), []
        for search_distance in range(distance_counts.shape[1]):
            radius, segment = divmod(search_distance, n_segments)
            probes = codes[active, segment, None] ^ self._flips[radius]
            bucket_sizes = self._sizes[segment][probes]
            slots = ragged.concat_ranges(
                self._starts[segment][probes].ravel(), bucket_sizes.ravel()
            )
            query = np.repeat(active, bucket_sizes.sum(axis=1))
            row = self._rows[segment][slots]

            segment_distances = np.bitwise_count(
                codes[query] ^ self._codes[row]
            ).astype(np.int32)
            first_seen_at = (
                segment_distances * n_segments + np.arange(n_segments, dtype=np.int32)
            ).min(axis=1)
            is_new = (first_seen_at == search_distance) & (self._ids[row] != ids[query])
            query = query[is_new]
            row = row[is_new]
            distance = segment_distances[is_new].sum(axis=1)
            candidates.append(np.column_stack([query, self._ids[row], distance]))
            np.add.at(distance_counts, (query, distance), 1)

            needs_more = distance_counts[active, : search_distance + 1].sum(axis=1) < k
            active = active[needs_more & (search_distance < bars[active])]
            if not len(active):
                break
        return np.concatenate(candidates)


def _select_valid_codes(df: DataFrame) -> DataFrame:
    codes = df.select(col("id").cast("long"), "code", length("code").alias("width"))
    return codes.filter("id IS NOT NULL AND width > 0").distinct()


def _search_tile(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    results = [np.empty((0, 3), np.int64)]
    if len(shard) and len(block):
        index = MultiIndex(shard["id"].to_numpy(), _split_into_segments(shard))
        columns = _split_into_segments(block), *(
            block[name].to_numpy() for name in ("id", "bar", "bar_id")
        )
        for offset in range(0, len(block), _QUERIES_PER_BATCH):
            codes, ids, thresholds, threshold_ids = (
                column[offset : offset + _QUERIES_PER_BATCH] for column in columns
            )
            candidates = index.verified(ids, codes, k, thresholds)
            query, neighbor, distance = candidates.T
            wins_tie = (distance == thresholds[query]) & (
                neighbor < threshold_ids[query]
            )
            candidates = candidates[(distance < thresholds[query]) | wins_tie]
            candidates = candidates[
                np.lexsort((candidates[:, 1], candidates[:, 2], candidates[:, 0]))
            ]
            starts, counts = ragged.runs(candidates[:, 0])
            candidates = candidates[ragged.concat_ranges(starts, np.minimum(counts, k))]
            results.append(np.column_stack([ids[candidates[:, 0]], candidates[:, 1:]]))
    return pa.table(list(np.concatenate(results).T), names=_NEIGHBOR_COLUMNS)


def _split_into_segments(table: pa.Table) -> np.ndarray:
    codes = table["code"].to_pylist()
    padding = bytes(len(codes[0]) % 2)
    return np.frombuffer(padding.join(codes) + padding, np.uint16).reshape(
        len(codes), -1
    )
