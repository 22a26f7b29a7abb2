"""Block-partitioned rating matrix, built once and reused across training iterations.

Training uses two tables. The *lists* table holds the ratings of each user and each item, with many
lists per chunk (``shelf``). Lists are hashed into blocks of bounded size, cached, and never
reshuffled. The *vectors* table records the blocks in which each user and item occurs, and is
serialized in batches (see ``packs``).

A *sweep* splits the packs into per-block messages and cogroups them with the lists. Each block then
computes the new vectors of its users or items. Several models, such as one per fold, can share a
sweep: their vectors are concatenated in ``factors``.

A skewed id with too many ratings for one block is salted across several. Those blocks return
partial sums, and only these rows go through a second aggregation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from copy import copy
from dataclasses import dataclass

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, from_json, lit
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.model import ENTITY_KEYS, ITEM, SIDES, USER, Model, Side
from factorloom.operators.gradients import with_random_draws
from factorloom.operators.ratings import Split, in_folds, split_sizes
from factorloom.operators.scoring import filter_scorable_for_reuse
from factorloom.session import using
from factorloom.sources.storage import ScratchSpace, materialize
from factorloom.training import blocks, lists, packs
from factorloom.training.rules import Metrics, Sweep

# The folds in which an id has ratings are stored as a bitmask in a signed 64-bit integer.
MAX_FOLDS = 63
# Models sharing a sweep may use a block's full capacity up to this total width, but only half above it.
SHARED_WIDTH = 64
# Each concurrently trained model group adds its shuffle files to the disk usage.
MAX_CONCURRENT_GROUPS = 3
# Limits how many sweeps must be recomputed for the blocks of a lost executor.
MAX_CHAINED_SWEEPS = 13
# A task's working arrays are bounded by the chunk size, regardless of the block size.
CELLS_PER_CHUNK = 2**18
# User blocks are numbered from 0 upward and item blocks from -1 downward.
BLOCK_FILTER_BY_SIDE = {USER: "block >= 0", ITEM: "block < 0"}
HOME_FILTER_BY_SIDE = {USER: "home >= 0", ITEM: "home < 0"}

# Chunk and pack rows are megabytes in size, so writers and readers must buffer only a few at a time.
WRITE_SETTINGS = {
    "parquet.page.size.row.check.min": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A saved table no longer needs its shuffle files. Spark would otherwise keep them for every sweep.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
SWEEP_SETTINGS = {**WRITE_SETTINGS, "spark.sql.parquet.columnarReaderBatchSize": "16"}
# Rating rows produce small Arrow batches anyway, and checking the batch size after every row is slow.
BLOCK_BUILD_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}

BUNDLE_SCHEMA = from_arrow_schema(lists.BUNDLE_ARROW_SCHEMA)
PACK_SCHEMA = from_arrow_schema(packs.PACK_ARROW_SCHEMA)
MESSAGE_SCHEMA = from_arrow_schema(packs.MESSAGE_ARROW_SCHEMA)
SINGLE_FOLD_SPLIT = Split(train=(0,))


def assign_single_fold(ratings: DataFrame) -> DataFrame:
    """Assign all ratings to the fold that ``SINGLE_FOLD_SPLIT`` trains on."""
    return ratings.withColumn("fold", lit(0))


@dataclass(frozen=True)
class BlockLimits:
    """Block size and disk usage limits, set by ``spark.factorloom.<name>`` in the session config."""

    ratings_per_block: int = 8_000_000
    vector_bytes_per_block: int = 256 * 2**20
    min_ratings_per_block: int = 20_000
    min_ratings_to_spread: int = 100_000
    min_ratings_to_stripe: int = 1_000_000
    shuffle_bytes_between_saves: int = 2 * 2**30

    @classmethod
    def of(cls, df: DataFrame) -> BlockLimits:
        get_conf = df.sparkSession.conf.get
        defaults = vars(cls()).items()
        return cls(
            *(int(get_conf(f"spark.factorloom.{name}", str(x))) for name, x in defaults)
        )


class SweepMetrics:
    """Metrics from the sweeps that produced the given vectors, summed over all blocks."""

    def __init__(self, vectors: DataFrame):
        totals = (
            vectors.where("notes != ''")
            .select(explode(F.split("notes", "\n")).alias("line"))
            .select(from_json("line", blocks.METRIC_SCHEMA).alias("note"))
            .selectExpr("note.*", "posexplode_outer(note.values) AS (position, value)")
            .groupBy("label", "rule", "name", "position")
            .agg(F.sum("value"), F.max("noted_at"))
        )
        self._figures: dict[tuple[int, int], Metrics] = defaultdict(
            lambda: defaultdict(float)
        )
        self.finished_at: dict[int, float] = defaultdict(float)
        for label, rule, name, position, value, recorded_at in sorted(totals.collect()):
            metrics = self._figures[label, rule]
            metrics[name] = np.append(metrics[name], value) if position else value
            self.finished_at[label] = max(self.finished_at[label], recorded_at)

    def of(self, label: int = 0, rule: int = 0) -> Metrics:
        """Return the metrics for one label and rule. Unrecorded metrics default to 0."""
        return self._figures[label, rule]


class RatingMatrix:
    """Usable ratings, partitioned into blocks. Use as a context manager to release its storage.

    Blocks are sized for models with the given ``splits`` and ``widths``, and for sweeps that
    process ``sides_per_sweep`` sides. ``sizes`` maps each split to its ``split_sizes`` row. If
    ``known_to`` is given, only the ratings that this model can score are used.
    """

    def __init__(
        self,
        ratings: DataFrame,
        splits: Sequence[Split],
        widths: Sequence[int],
        sides_per_sweep: int,
        known_to: Model | None = None,
    ):
        combined_split = Split(
            tuple(sorted({fold for s in splits for fold in s.train + s.test}))
        )
        if any(not 0 <= fold < MAX_FOLDS for fold in combined_split.train):
            raise ValueError(
                f"folds must be numbered from 0 to at most {MAX_FOLDS - 1}"
            )
        ratings = ratings.where(in_folds(combined_split.train)).selectExpr(
            "bigint(user_id)", "bigint(item_id)", "double(rating)", "tinyint(fold)"
        )
        spark = ratings.sparkSession
        self._scratch = ScratchSpace(spark)
        self._limits = BlockLimits.of(ratings)
        self._last_swept: dict[Side, Sequence[DataFrame]] = dict.fromkeys(SIDES, ())
        # Maps the latest result, if checkpointed, to the DataFrame holding each side's packs.
        self._advanced: dict[DataFrame, dict[Side, DataFrame]] = {}
        with using(spark, BLOCK_BUILD_SETTINGS):
            if known_to:
                ratings = filter_scorable_for_reuse(ratings, known_to, self._scratch)
            unique_splits = list(dict.fromkeys([combined_split, *splits]))
            sizes = split_sizes(
                ratings, unique_splits, self._limits.min_ratings_to_spread
            ).collect()
            self.sizes: dict[Split, Row] = {
                unique_splits[row.split]: row for row in sizes
            }
            self._choose_layout(
                ratings, self.sizes[combined_split], widths, sides_per_sweep
            )
            self.layout = self._place(self.sizes[combined_split].busy)
            self.spread_sides = set(self.layout.pieces)
            chunks = self._scratch.save(
                self._to_shelves(ratings, self.layout), replacing=ratings
            )
        with using(spark, SWEEP_SETTINGS):
            chunks = self._partitioned(chunks, "block")
            self.lists = chunks.sortWithinPartitions("block", "shelf").persist()
            # Materialize the cache so Spark knows its partitioning and sweeps avoid a shuffle.
            self.lists.select("block").write.format("noop").mode("append").save()

    def __enter__(self) -> RatingMatrix:
        self._settings = ExitStack()
        self._settings.enter_context(using(self.lists.sparkSession, SWEEP_SETTINGS))
        return self

    def __exit__(self, *error) -> None:
        self._settings.close()
        self.lists.unpersist()
        self._scratch.close()

    def entities(self) -> DataFrame:
        """Return one row per user and item. Add ``factors`` to get the input of the first sweep.

        Between sweeps, a vector stays in its ``home``, a block that holds its own rating list.
        """
        by_block = self.lists.select("block", "shelf", "owners", "partners").groupBy(
            "block"
        )
        occurrences = by_block.applyInArrow(
            lists.occurrences, lists.OCCURRENCE_SCHEMA
        ).selectExpr(
            "*", f"if(own = ({BLOCK_FILTER_BY_SIDE[USER]}), 'user', 'item') AS side"
        )
        n_tasks = self._n_partitions * self._groups_at_once
        entities = occurrences.repartition(n_tasks, *ENTITY_KEYS).groupBy(*ENTITY_KEYS)
        return entities.agg(
            expr("min(block) FILTER (WHERE own) AS home"),
            expr("bit_or(folds) AS folds"),
            expr("array_distinct(collect_list(block)) AS blocks"),
        )

    def starts(
        self, rank_seed_pairs: Sequence[tuple[int, int]], start: Model | None = None
    ) -> tuple[DataFrame, list[str]]:
        """Return the ``entities`` and a SQL expression for each ``(rank, seed)``'s initial vector.

        Vectors come from ``start`` if given and are random otherwise. They are computed once,
        regardless of how many groups the models train in.
        """
        if start:
            initial = self.entities().join(start.stacked(), ENTITY_KEYS)
            exprs = ["factors"] * len(rank_seed_pairs)
        else:
            initial, exprs = with_random_draws(self.entities(), rank_seed_pairs)
        is_reused = sum(rank for rank, _ in rank_seed_pairs) > self._max_width
        return self.save(initial) if is_reused else initial, exprs

    def sweep(self, vectors: DataFrame, sweeps: Sequence[Sweep]) -> DataFrame:
        """Apply ``sweeps`` and return the packed vectors, with metrics from these sweeps only.

        Up to ``MAX_CHAINED_SWEEPS`` sweeps form one lazy plan with one shuffle each. Longer or
        shuffle-heavy runs are checkpointed in between. Save the result if it is needed after the
        next call.
        """
        *_, (_, vectors) = self.stages(vectors, sweeps)
        return vectors

    def advance(self, vectors: DataFrame, sweeps: Sequence[Sweep]) -> DataFrame:
        """Like ``sweep``, but checkpoint the result, which stays valid until the next call."""
        *_, (_, vectors) = self.stages(vectors, sweeps, save_last=True)
        return vectors

    def stages(
        self,
        vectors: DataFrame,
        sweeps: Sequence[Sweep],
        n_retained: int = 1,
        save_last: bool = False,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Like ``sweep``, but yield the sweep count and vectors at each checkpoint and at the end.

        The latest ``n_retained`` checkpoints remain readable. A side that is idle right after a
        checkpoint is left in place, instead of being shuffled to its home blocks and rewritten.
        """
        is_saved = vectors in self._advanced
        latest = self._advanced.get(vectors, dict.fromkeys(SIDES, vectors))
        without_metrics = {
            df: df.withColumn("notes", lit("")) for df in set(latest.values())
        }
        latest = {side: without_metrics[df] for side, df in latest.items()}
        shuffle_bytes = [self._shuffle_bytes(sweep) for sweep in sweeps]
        n_saved = 0
        for n_applied, sweep in enumerate(sweeps, 1):
            sweep = sweep.without_idle_side() if is_saved else sweep
            updated = self._sweep_once(_union_packs(latest), sweep)
            is_last = n_applied == len(sweeps)
            exceeds_budget = (
                sum(shuffle_bytes[n_saved : n_applied + 1]) > self._bytes_per_group
            )
            should_save = (
                save_last
                if is_last
                else exceeds_budget or n_applied - n_saved == MAX_CHAINED_SWEEPS
            )
            if self.spread_sides.intersection(side.name for side in sweep.sides):
                # Two plans read this output, so save it, with the partial sums in their own partition.
                updated = self._save_swept(
                    updated, sweep.moved, n_retained, by="is_piece"
                )
                updated = self._join_pieces(updated, sweep)
                n_saved = n_applied
            elif should_save:
                updated = self._save_swept(updated, sweep.moved, n_retained)
                n_saved = n_applied
            latest, is_saved = (
                latest | dict.fromkeys(sweep.moved, updated),
                n_saved == n_applied,
            )
            if is_saved and not is_last:
                yield n_applied, _union_packs(latest)
        vectors = _union_packs(latest)
        self._advanced = {vectors: latest} if is_saved else {}
        yield len(sweeps), vectors

    def save(self, vectors: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Run the pending sweeps and write the result to shared storage, truncating its lineage."""
        return self._scratch.save(vectors, replacing)

    def trained(self, vectors: DataFrame, split: Split) -> DataFrame:
        """Return ``(side, entity_id, factors)`` for the ids with a training rating in ``split``."""
        if "pack" in vectors.columns:
            vectors = vectors.select("pack").mapInArrow(
                packs.unpack, packs.UNPACKED_SCHEMA
            )
        trained_df = vectors.where(f"folds & {blocks.fold_mask(split.train)} != 0")
        return trained_df.selectExpr(
            "if(home >= 0, 'user', 'item') AS side", "entity_id", "factors"
        )

    def result(self, vectors: DataFrame, split: Split) -> DataFrame:
        """Like ``trained``, but materialized so it remains valid after the matrix is closed."""
        return materialize(self.trained(vectors, split))

    def sharing(
        self, splits: Sequence[Split], widths: Sequence[int]
    ) -> Iterator[list[int]]:
        """Yield groups of model indices whose total width is small enough to share sweeps.

        Models with the same split stay together. A group's scratch data is deleted before the next
        group starts.
        """
        for group in self._groups(splits, widths):
            with self._scratch.for_now():
                yield group

    def train_groups(
        self,
        splits: Sequence[Split],
        widths: Sequence[int],
        train_fn: Callable[[RatingMatrix, list[int]], None],
    ) -> None:
        """Call ``train_fn`` with a matrix and each model group from ``sharing``.

        Groups train concurrently if there are too few blocks to keep all cores busy.
        """
        if self._groups_at_once == 1:
            for group in self.sharing(splits, widths):
                train_fn(self, group)
            return
        spark = self.lists.sparkSession

        @inheritable_thread_target(spark)
        def train_isolated(group: list[int]) -> None:
            group_matrix = copy(self)
            with ScratchSpace(spark) as group_matrix._scratch:
                train_fn(group_matrix, group)

        with ThreadPoolExecutor(self._groups_at_once) as pool:
            list(pool.map(train_isolated, self._groups(splits, widths)))

    def _groups(
        self, splits: Sequence[Split], widths: Sequence[int]
    ) -> list[list[int]]:
        groups: list[list[int]] = [[]]
        for index in sorted(
            range(len(widths)), key=lambda index: splits.index(splits[index])
        ):
            if sum(widths[k] for k in [*groups[-1], index]) > self._max_width:
                groups.append([])
            groups[-1].append(index)
        return groups

    def _choose_layout(
        self,
        ratings: DataFrame,
        totals: Row,
        widths: Sequence[int],
        sides_per_sweep: int,
    ) -> None:
        """Choose the fewest blocks that fit in memory and keep all cores busy.

        Each extra block replicates vectors, so blocks are sized for the widest model alone, and
        other models share its sweeps only if they fit. If this yields several groups, spare cores
        go to concurrent groups before extra blocks. Concurrent groups share the disk budget for
        shuffle files and checkpoints.
        """
        spark, limits = ratings.sparkSession, self._limits
        n_ratings = max(totals.n_train, 1)
        n_ids = max(totals.n_users, totals.n_items, 1)
        values_per_block = limits.vector_bytes_per_block // 8
        width = max(widths)
        # A block needs at most one partner vector per rating, and never more than there are ids.
        capacity = limits.ratings_per_block
        if n_ids * width > values_per_block:
            capacity = min(capacity, max(values_per_block // width, 1))

        cores = math.ceil(spark.sparkContext.defaultParallelism / sides_per_sweep)
        min_blocks = math.ceil(n_ratings / capacity)
        n_groups = sum(widths) // max(values_per_block // n_ids, width)
        self._groups_at_once = max(
            min(n_groups, cores // max(min_blocks, 2), MAX_CONCURRENT_GROUPS), 1
        )
        max_useful_blocks = math.ceil(n_ratings / limits.min_ratings_per_block)
        parallelism = min(math.ceil(cores / self._groups_at_once), max_useful_blocks)
        self._blocks_per_side = parallelism * math.ceil(min_blocks / parallelism)
        self._block_size = math.ceil(n_ratings / self._blocks_per_side)
        self._n_partitions = self._blocks_per_side * sides_per_sweep
        width_limit = values_per_block // min(n_ids, self._block_size)
        self._copies_per_side = n_ids + self._blocks_per_side * min(
            n_ids, self._block_size
        )
        self._bytes_per_group = (
            limits.shuffle_bytes_between_saves // self._groups_at_once
        )
        n_disk_vectors = sides_per_sweep * self._copies_per_side + 2 * (
            totals.n_users + totals.n_items
        )
        group_width = min(
            max(SHARED_WIDTH, width_limit // 2),
            width_limit,
            self._bytes_per_group // (8 * n_disk_vectors),
        )
        self._max_width = max(width, group_width)
        max_list_length = min(self._block_size, 4 * CELLS_PER_CHUNK)
        self._spread_above = max(max_list_length, limits.min_ratings_to_spread)

    def _shuffle_bytes(self, sweep: Sweep) -> int:
        """Estimate an upper bound on the bytes shuffled by a sweep."""
        width = sum(rule.width for rule in sweep.rules)
        return 8 * (width + 1) * self._copies_per_side * len(sweep.sides)

    def _place(self, skewed_ids: Sequence[Row]) -> lists.BlockLayout:
        """Build the block layout, salting skewed ids into parts of about an eighth of a block."""
        salt_counts: dict[str, dict[int, int]] = {}
        for side, entity_id, n_ratings in skewed_ids:
            if n_ratings > self._spread_above:
                n_salts = min(
                    math.ceil(8 * n_ratings / self._block_size), self._blocks_per_side
                )
                salt_counts.setdefault(side, {})[entity_id] = n_salts
        chunks_per_block = math.ceil(self._block_size / CELLS_PER_CHUNK)
        return lists.BlockLayout(self._blocks_per_side, chunks_per_block, salt_counts)

    def _to_shelves(self, ratings: DataFrame, layout: lists.BlockLayout) -> DataFrame:
        """Build one row per chunk, using one task per block."""
        bundles = ratings.mapInArrow(
            lambda batches: lists.partition_ratings(batches, layout), BUNDLE_SCHEMA
        )
        by_block = bundles.repartitionById(2 * self._blocks_per_side, "block").groupBy(
            "block"
        )
        return by_block.applyInArrow(
            lists.shelve, from_arrow_schema(lists.CHUNK_ARROW_SCHEMA)
        )

    def _sweep_once(self, vectors: DataFrame, sweep: Sweep) -> DataFrame:
        vectors = vectors.select(
            ["pack", "notes"] if "pack" in vectors.columns else packs.PACK_COLUMNS
        )
        messages = vectors.mapInArrow(
            lambda batches: packs.route_vectors(batches, sweep), MESSAGE_SCHEMA
        )
        chunks = self.lists
        if len(sweep.sides) < len(SIDES):
            chunks = chunks.where(BLOCK_FILTER_BY_SIDE[sweep.sides[0]])
        # Re-alias the columns to disambiguate them from earlier uses in the lineage of ``vectors``.
        return (
            chunks.toDF(*self.lists.columns)
            .groupBy("block")
            .cogroup(self._partitioned(messages, "block").groupBy("block"))
            .applyInArrow(
                lambda left, right: blocks.sweep_block(left, right, sweep), PACK_SCHEMA
            )
        )

    def _save_swept(
        self,
        updated: DataFrame,
        sides: Sequence[Side],
        n_retained: int,
        by: str | None = None,
    ) -> DataFrame:
        """Checkpoint the packs of ``sides`` and delete checkpoints that neither side still needs."""
        saved = self._scratch.save(updated, by=by)
        previous = self._last_swept
        self._last_swept = previous | {
            side: [*previous[side], saved][-n_retained:] for side in sides
        }
        for outdated in (
            set().union(*previous.values()).difference(*self._last_swept.values())
        ):
            self._scratch.discard(outdated)
        return saved

    def _join_pieces(self, updated: DataFrame, sweep: Sweep) -> DataFrame:
        partial_sums = updated.where("is_piece").groupBy("home")
        merged = partial_sums.applyInArrow(
            lambda rows: blocks.merge_partial_sums(rows, sweep), PACK_SCHEMA
        )
        return updated.where("NOT is_piece").unionByName(merged)

    def _partitioned(self, df: DataFrame, block_col: str) -> DataFrame:
        """Assign blocks to partitions round-robin; hash partitioning would leave some empty."""
        return df.repartitionById(self._n_partitions, block_col)


def _union_packs(packs_by_side: dict[Side, DataFrame]) -> DataFrame:
    """Union the user and item packs, given the DataFrame that holds each side."""
    if packs_by_side[USER] is packs_by_side[ITEM]:
        return packs_by_side[USER]
    users, items = (
        packs_by_side[side].where(HOME_FILTER_BY_SIDE[side]) for side in SIDES
    )
    return users.unionByName(items)
