"""Top-k maximum inner product search without scoring all query-candidate pairs.

Candidates are indexed in a cone tree. Its upper levels partition them into cells of bounded size,
and each task subdivides its own cell further. A query first probes its most promising cell, which
sets a score threshold. It then probes the cells whose upper bound reaches the threshold, best
first and in rounds of increasing size, raising the threshold after each round. Probes are rows
that Spark shuffles to the cells, and hot cells are replicated across tasks to handle skew. Only a
bounded sample and one row per cell are collected to the driver.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    broadcast,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    max_by,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.functions.arrays import to_matrix
from factorloom.functions.cone_tree import SAMPLES_PER_CONE, ConeTree
from factorloom.functions.top_scores import TopKMatches, search_cell
from factorloom.functions.vectors import norm
from factorloom.session import get_parallelism
from factorloom.sources.storage import ScratchSpace, materialize, create_small_df

CELL_SIZE = 8192
LEAF_SIZE = 128
VISITS_PER_TASK = 8192
MAX_SAMPLE_SIZE = 2**20
ROUND_GROWTH_FACTOR = 4
CALIBRATION_QUERIES = 500
PRUNING_FACTORS = [0.0, 0.15, 0.3, 0.45, 0.6, 0.8, 1.0]

MATCH_SCHEMA = "query_id long, position int, match_id long, score double"
# Scores are stored negated as ``cost``, so structs sort by descending score, then ascending id.
_FOUND_DDL = "found array<struct<cost double, id long>>"
_NEXT_CELLS_DDL = "further array<struct<cost double, id long, cell long>>"
_QUERY_KEYS = ["query_id", "optimism"]


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    recall: float = 1.0,
) -> DataFrame:
    """Return ``(query_id, position, match_id, score)`` for each query's top ``k`` inner products.

    ``queries`` and ``candidates`` each hold an id and a valid vector, and ``excluded`` holds
    (query id, candidate id) pairs to leave out. Ties are broken by the lower candidate id.

    The result is exact unless ``recall`` is below 1. In that case, all cone bounds are lowered as
    far as possible while a sample of queries still reaches the target recall.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    queries = queries.toDF("query_id", "query")
    candidates = candidates.toDF("match_id", "vector")
    n_candidates = candidates.count()
    if not n_candidates:
        return create_small_df(queries.sparkSession, [], MATCH_SCHEMA)
    with ScratchSpace(queries.sparkSession) as scratch:
        search = _CellSearch(scratch, candidates, n_candidates, excluded, k)
        pruning_factor = 1.0 if recall == 1 else search.optimism_for(queries, recall)
        matches = search.run(
            queries.withColumn("optimism", lit(pruning_factor)), ROUND_GROWTH_FACTOR
        )
    return matches.selectExpr("query_id", "posexplode(found)").selectExpr(
        "query_id",
        "pos + 1 AS position",
        "col.id AS match_id",
        "0D - col.cost AS score",
    )


def find_most_similar(vectors: DataFrame, k: int, recall: float = 1.0) -> DataFrame:
    """Return the top ``k`` cosine neighbors among the non-zero vectors of an (id, vector) table.

    See ``find_top_k_matches`` for the output schema and ``recall``.
    """
    with_norms = vectors.toDF("id", "vector").withColumn("length", norm("vector"))
    normalized = with_norms.where("length > 0").selectExpr(
        "id", "transform(vector, x -> x / length) unit"
    )
    # Among duplicate vectors, only the lowest ids can be a match. Spark applies the limit within
    # each task before shuffling, so duplicates do not skew a single partition.
    row_num = row_number().over(Window.partitionBy("unit").orderBy("id"))
    candidates = materialize(
        normalized.withColumn("copy", row_num).where(f"copy <= {k + 1}").drop("copy")
    )
    # Every vector also matches itself, which must not count towards the recall.
    matches = find_top_k_matches(
        normalized, candidates, k + 1, recall=(recall * k + 1) / (k + 1)
    )
    neighbors = matches.where("query_id != match_id")
    position = row_number().over(Window.partitionBy("query_id").orderBy("position"))
    return neighbors.withColumn("position", position).where(f"position <= {k}")


class _CellIndex(NamedTuple):
    """The tree's upper levels. Leaf ``n`` maps to cells ``cells[n]`` to ``cells[n + 1] - 1``.

    ``lowest_ids`` holds the minimum candidate id of each non-empty cell. It lets a query whose
    scores all tie, such as a zero vector, prune cells by id.
    """

    tree: ConeTree
    cells: np.ndarray
    lowest_ids: dict[int, int]

    def further(self, probes: pa.Table, top_k: TopKMatches) -> pa.Array:
        """Return the other cells that could improve each probe's matches, with their bounds."""
        query_args = (
            to_matrix(probes["query"]),
            top_k.bars,
            probes["optimism"].to_numpy(),
        )
        parts = [tuple(np.zeros((4, 0), int))]
        current_cell = probes["cell"][0].as_py()
        for leaf, rows, bounds in self.tree.open_leaves(*query_args):
            for cell in range(self.cells[leaf], self.cells[leaf + 1]):
                if (
                    cell != current_cell
                    and (min_id := self.lowest_ids.get(cell)) is not None
                ):
                    can_improve = (bounds != top_k.bars[rows]) | (
                        min_id < top_k.ids[rows, -1]
                    )
                    parts.append(
                        np.broadcast_arrays(
                            rows[can_improve], -bounds[can_improve], min_id, cell
                        )
                    )
        rows, costs, ids, cells = (np.concatenate(column) for column in zip(*parts))
        # A bound that overflowed to NaN must not prune its cell.
        costs = np.where(np.isnan(costs), -np.inf, costs) + 0.0
        order = np.lexsort((ids, costs, rows))
        fields = {"cost": costs[order], "id": ids[order], "cell": cells[order]}
        return _to_struct_lists(rows[order], len(probes), fields)


class _CellSearch:
    """Partitions candidates and per-query exclusions by cell, and runs queries against them."""

    def __init__(
        self,
        scratch: ScratchSpace,
        candidates: DataFrame,
        size: int,
        excluded: DataFrame | None,
        k: int,
    ):
        self._k = k
        self._scratch = scratch
        self._barred = None
        n_samples = min(
            4 * SAMPLES_PER_CONE * math.ceil(size / CELL_SIZE + 8), MAX_SAMPLE_SIZE
        )
        sample = candidates.orderBy(xxhash64("match_id")).limit(n_samples).toArrow()
        points = to_matrix(sample["vector"])
        self._unit_length = np.allclose(
            np.hypot.reduce(points, axis=1, initial=0.0), 1.0
        )
        samples_per_cell = CELL_SIZE * len(points) / size
        tree = ConeTree(points, max(samples_per_cell, 2), self._unit_length)
        # A leaf that could not be split using the sample is hash-partitioned into several cells.
        leaf_counts = np.bincount(
            tree.leaves(*tree.paths(points)[:2]), minlength=tree.n_nodes
        )
        cells = np.append(
            0, np.cumsum(leaf_counts // (3 * samples_per_cell) + 1)
        ).astype(np.int64)

        self._placed = scratch.save(_placed(candidates, tree, cells))
        by_node = self._placed.selectExpr("cell", "match_id", "inline(path)").groupBy(
            "cell", "node"
        )
        node_stats = by_node.agg(
            F.max("length"), F.max("angle"), F.min("match_id")
        ).toArrow()
        cell_ids, *extents, min_ids = (
            column.to_numpy() for column in node_stats.columns
        )
        tree.widen(*extents)
        self._atlas = _CellIndex(
            tree, cells, dict(zip(cell_ids.tolist(), min_ids.tolist()))
        )
        if excluded is not None:
            exclusions = excluded.toDF("query_id", "match_id").join(
                self._placed, "match_id"
            )
            excluded_ids = collect_set("match_id").alias("barred")
            self._barred = scratch.save(
                exclusions.groupBy("query_id", "cell").agg(excluded_ids)
            )

    def run(self, queries: DataFrame, wave_size: int) -> DataFrame:
        """Return each query's final matches as ``found``. Round two probes ``wave_size`` cells."""
        tree, cells = self._atlas[:2]

        @arrow_udf("long")
        def best_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(cells[tree.most_promising(to_matrix(vectors))])

        probes = self._scratch.save(queries.withColumn("cell", best_cell("query")))
        state = self._visit(
            probes.withColumn("bar", lit(-math.inf)), plan_with=self._atlas
        )
        state = self._scratch.save(state, replacing=probes)
        finished = []
        while True:
            self._scratch.keep(state)
            finished.append(
                state.where("size(further) = 0").select(*_QUERY_KEYS, "found")
            )
            unfinished = state.where("size(further) > 0")
            if unfinished.isEmpty():
                return reduce(DataFrame.union, finished)
            state = self._scratch.save(self._wave(unfinished, wave_size))
            wave_size *= ROUND_GROWTH_FACTOR

    def optimism_for(self, queries: DataFrame, recall: float) -> float:
        """Return the lowest pruning factor (``optimism``) reaching ``recall`` on a query sample."""
        sample = queries.orderBy(xxhash64("query_id")).limit(CALIBRATION_QUERIES)
        trials = sample.withColumn("optimism", explode(lit(PRUNING_FACTORS)))
        matches = self.run(trials, wave_size=len(self._atlas.lowest_ids))
        exact_ids = max_by("found.id", "optimism").over(Window.partitionBy("query_id"))
        hits = matches.withColumn(
            "hits", F.size(array_intersect("found.id", exact_ids))
        )
        totals = dict(hits.groupBy("optimism").sum("hits").collect())
        return min(
            (x for x, n_hits in totals.items() if n_hits >= recall * totals[1]),
            default=1.0,
        )

    def _wave(self, state: DataFrame, size: int) -> DataFrame:
        """Probe each query's next ``size`` cells, then prune the rest against its new threshold."""
        kth_match = f"get(found, {self._k - 1})"
        threshold = f"coalesce(-{kth_match}.cost, double('-inf')) AS bar"
        next_cells = f"explode(slice(further.cell, 1, {size})) AS cell"
        new_matches = self._visit(
            state.selectExpr(*_QUERY_KEYS, "query", threshold, next_cells)
        )
        new_matches = new_matches.groupBy(*_QUERY_KEYS).agg(
            flatten(collect_list("found")).alias("news")
        )
        merged_top_k = (
            f"slice(sort_array(found || coalesce(news, array())), 1, {self._k})"
        )
        can_improve = (
            f"coalesce(named_struct('cost', x.cost, 'id', x.id) < {kth_match}, true)"
        )
        return (
            state.join(new_matches, _QUERY_KEYS, "left")
            .withColumn("found", expr(merged_top_k))
            .withColumn(
                "further",
                expr(f"filter(further, (x, i) -> i >= {size} AND {can_improve})"),
            )
            .drop("news")
        )

    def _visit(
        self, probes: DataFrame, plan_with: _CellIndex | None = None
    ) -> DataFrame:
        # The broadcast table has only one row per cell.
        n_replicas = expr(f"int(ceil(count(*) / {VISITS_PER_TASK})) AS copies")
        replica_counts = broadcast(probes.groupBy("cell").agg(n_replicas))
        if self._barred is None:
            probes = probes.selectExpr("*", "cast(NULL AS array<long>) AS barred")
        else:
            probes = probes.join(self._barred, ["query_id", "cell"], "left")
        probes = probes.join(replica_counts, "cell").selectExpr(
            "cell",
            "int(pmod(xxhash64(query_id), copies)) AS copy",
            *(*_QUERY_KEYS, "query", "bar"),
            "coalesce(barred, array()) AS barred",
        )
        salt = "explode(sequence(0, copies - 1)) AS copy"
        candidates = self._placed.join(replica_counts, "cell").selectExpr(
            "cell", salt, "match_id", "vector"
        )
        # Probes are small but compute-heavy, so Spark must not coalesce the partitions by size.
        # Re-aliasing the columns avoids ambiguity, as both sides derive from ``replica_counts``.
        n_tasks = get_parallelism(probes.sparkSession)
        keys = ["cell", "copy"]
        left, right = (
            df.toDF(*df.columns).repartition(n_tasks, *keys).groupBy(*keys)
            for df in (probes, candidates)
        )
        schema = f"query_id long, optimism double, {_FOUND_DDL}"
        if plan_with:
            schema += f", query array<double>, {_NEXT_CELLS_DDL}"
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        settings = self._k, LEAF_SIZE, self._unit_length

        def search_group(cell_probes: pa.Table, cell_candidates: pa.Table) -> pa.Table:
            if not len(cell_probes):
                return empty_result
            return _build_match_table(
                cell_probes,
                search_cell(cell_probes, cell_candidates, *settings),
                plan_with,
            )

        return left.cogroup(right).applyInArrow(search_group, schema)


def _placed(candidates: DataFrame, tree: ConeTree, cells: np.ndarray) -> DataFrame:
    """Assign each candidate a ``cell``, with its length and angle in each cone on its ``path``."""

    @arrow_udf(
        "struct<cell long, path array<struct<node long, length double, angle double>>>"
    )
    def assign_cell(hashes: pa.Array, vectors: pa.Array) -> pa.Array:
        rows, nodes, lengths, angles = tree.paths(to_matrix(vectors))
        leaves = tree.leaves(rows, nodes)
        cell = cells[leaves] + hashes.to_numpy() % (cells[leaves + 1] - cells[leaves])
        path = _to_struct_lists(
            rows, len(vectors), {"node": nodes, "length": lengths, "angle": angles}
        )
        return pa.StructArray.from_arrays([cell, path], ["cell", "path"])

    assigned = candidates.withColumn("spot", assign_cell(F.hash("match_id"), "vector"))
    return assigned.select("match_id", "vector", "spot.*")


def _build_match_table(
    probes: pa.Table, top_k: TopKMatches, plan_with: _CellIndex | None
) -> pa.Table:
    """Return each probe's matches, plus the cells to probe next if ``plan_with`` is given."""
    is_match = top_k.scores > -np.inf
    fields = {"cost": 0.0 - top_k.scores[is_match], "id": top_k.ids[is_match]}
    columns = {name: probes[name] for name in _QUERY_KEYS}
    columns["found"] = _to_struct_lists(np.nonzero(is_match)[0], len(probes), fields)
    if plan_with is None:
        return pa.table(columns).filter(is_match[:, 0])
    columns["query"] = probes["query"].cast(pa.list_(pa.float64()))
    return pa.table({**columns, "further": plan_with.further(probes, top_k)})


def _to_struct_lists(
    rows: np.ndarray, n_rows: int, fields: dict[str, np.ndarray]
) -> pa.Array:
    """Group entries into one list of structs per row. Entries must be sorted by row index."""
    entries = pa.StructArray.from_arrays(fields.values(), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)), entries
    )
