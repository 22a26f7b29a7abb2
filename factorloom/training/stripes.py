"""A striped layout for large-scale gradient descent that avoids replicating vectors per block.

``matrix`` shuffles a vector to every block that references it. Here it is written once per sweep,
to its *home* Parquet partition. Each side's homes are grouped into *stripes*: enough for one stripe
to fit in a task's memory, and at least two. A block holds the ratings between one home and one
stripe of the other side, and reads only those partitions.

An id's ratings therefore span one block per stripe. Their partial sums are shuffled to the first of
these blocks, which applies the update, so a sweep writes one vector's worth of data per id and
stripe. This suits gradients, but not least squares, whose sums are much larger than the vectors.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bit_or
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.model import ITEM, SIDES, USER, Side
from factorloom.sources.storage import (
    resolve_arrow_path,
    is_arrow_accessible,
    get_shared_dir,
)
from factorloom.training import blocks, lists, packs
from factorloom.training.matrix import (
    BLOCK_FILTER_BY_SIDE,
    HOME_FILTER_BY_SIDE,
    PACK_SCHEMA,
    RatingMatrix,
)
from factorloom.training.rules import Sweep

# With a single stripe, every task would read all vectors of one side.
MIN_STRIPES = 2
SUM_SCHEMA = from_arrow_schema(packs.SUM_ARROW_SCHEMA)


@dataclass(frozen=True)
class BlockGrid(lists.BlockLayout):
    """A block layout by home and stripe. Each side's first ``blocks_per_side`` blocks are homes.

    ``stripes`` holds the stripe count per side. The salted ids of a home share extra salt buckets,
    each with one block per stripe. ``piece_homes`` lists each bucket's home per side, ascending.
    """

    stripes: dict[Side, int]
    piece_homes: dict[Side, list[int]]

    def blocks(
        self,
        side: Side,
        homes: np.ndarray,
        other_ids: np.ndarray,
        salts: np.ndarray | None = None,
    ) -> np.ndarray:
        n_homes = self.blocks_per_side
        n_stripes = self.stripes[side.other]
        stripes = self.slots(other_ids)[0] % n_stripes
        if salts is None:
            return stripes * n_homes + homes
        buckets = np.searchsorted(self.piece_homes[side], homes) + salts
        return (n_homes + buckets) * n_stripes + stripes

    def reads(self, block: int) -> tuple[int, list[int]]:
        """Return the home of a block's own ids and the homes in its stripe of the other side."""
        side, index = (USER, block) if block >= 0 else (ITEM, -1 - block)
        n_homes = self.blocks_per_side
        n_stripes = self.stripes[side.other]
        stripe, home = divmod(index, n_homes)
        if stripe >= n_stripes:
            bucket, stripe = divmod(index - n_homes * n_stripes, n_stripes)
            home = self.piece_homes[side][bucket]
        others = range(stripe, n_homes, n_stripes)
        return (
            (home, [-1 - k for k in others])
            if side == USER
            else (-1 - home, list(others))
        )


class StripedMatrix(RatingMatrix):
    """A matrix for update rules that ``condense`` their sums, using a ``BlockGrid`` when cheaper.

    Falls back to the default layout for small inputs, for ratings so sparse that blocks would use
    little of a stripe, or when Arrow cannot access the shared storage. Results from the two
    layouts differ only in summation order.
    """

    def entities(self) -> DataFrame:
        if not self._stripes:
            return super().entities()
        grid = self.layout

        def decode_owners(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, encoded in zip(batch["block"].to_pylist(), batch["owners"]):
                    owners = np.frombuffer(encoded.as_buffer(), lists.OWNER_DTYPE)
                    homes = np.full(len(owners), grid.reads(block)[0], np.int32)
                    columns = {
                        "home": homes,
                        "entity_id": owners["id"],
                        "folds": owners["folds"],
                    }
                    yield pa.record_batch(columns)

        owners_df = self.lists.select("block", "owners")
        owners_df = owners_df.mapInArrow(
            decode_owners, "home int, entity_id long, folds long"
        )
        return (
            self._partitioned(owners_df, "home")
            .groupBy("home", "entity_id")
            .agg(bit_or("folds").alias("folds"))
            .selectExpr(f"if({HOME_FILTER_BY_SIDE[USER]}, 'user', 'item') AS side", "*")
        )

    def stages(
        self,
        vectors: DataFrame,
        sweeps: Sequence[Sweep],
        n_retained: int = 1,
        save_last: bool = False,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Run the sweeps, yielding the completed sweep count and the vectors after each stage.

        On a grid, every sweep is saved, and ``vectors`` can be unpacked rows or a previous result.
        """
        if not self._stripes:
            yield from super().stages(vectors, sweeps, n_retained, save_last)
            return
        if vectors not in self._files:
            by_home = vectors.select("entity_id", "home", "folds", "factors").groupBy(
                "home"
            )
            vectors = self._save_by_home(
                by_home.applyInArrow(packs.pack_home, PACK_SCHEMA), n_retained
            )
        for n_completed, sweep in enumerate(sweeps, 1):
            vectors = self._save_by_home(
                self._sweep_stripes(self._files[vectors], sweep), n_retained
            )
            yield n_completed, vectors

    def save(self, vectors: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Save ``vectors``. Grid results are already saved and are only exempted from cleanup."""
        if vectors not in self._files:
            return super().save(vectors, replacing)
        remaining = [df for df in self._last_swept[USER] if df is not vectors]
        self._last_swept = dict.fromkeys(SIDES, remaining)
        self._scratch.discard(replacing)
        return vectors

    def _choose_layout(
        self,
        ratings: DataFrame,
        stats: Row,
        widths: Sequence[int],
        sides_per_sweep: int,
    ) -> None:
        """Choose the fewest stripes that fit in memory, and enough homes for the data and cores."""
        super()._choose_layout(ratings, stats, widths, sides_per_sweep)
        self._stripes: dict[Side, int] = {}
        # Maps each vector DataFrame saved on the grid to its files, grouped by home.
        self._files = WeakKeyDictionary()
        spark = ratings.sparkSession
        limits = self._limits
        n_ratings = stats.n_train
        if n_ratings < max(limits.min_ratings_to_stripe, 1):
            return
        n_ids = {USER: stats.n_users, ITEM: stats.n_items}
        max_floats = limits.vector_bytes_per_block // 8
        max_vectors = max(max_floats // max(widths), 1)
        stripes = {
            side: max(math.ceil(n_ids[side] / max_vectors), MIN_STRIPES)
            for side in SIDES
        }
        # Each id needs its old vector, its new vector and one partial sum per stripe.
        n_vectors = {side: n_ids[side] * (stripes[side.other] + 2) for side in SIDES}
        ratings_per_home = limits.ratings_per_block * min(stripes.values())
        min_homes = max(
            n_ratings / ratings_per_home,
            max(n_vectors.values()) / max_vectors,
            *stripes.values(),
        )
        cores = math.ceil(spark.sparkContext.defaultParallelism / sides_per_sweep)
        parallelism = min(cores, math.ceil(n_ratings / limits.min_ratings_per_block))
        n_homes = parallelism * math.ceil(min_homes / parallelism)
        # The default shuffle-based layout writes and reads at most two vectors per rating.
        io_cost = sum(
            n_ids[side] * (n_homes + 3 * stripes[side.other]) for side in SIDES
        )
        if io_cost > 4 * n_ratings or not is_arrow_accessible(
            spark, get_shared_dir(spark)
        ):
            return

        self._stripes, self._groups_at_once = stripes, 1
        self._blocks_per_side, self._n_partitions = n_homes, len(SIDES) * n_homes
        self._block_size = math.ceil(n_ratings / (n_homes * min(stripes.values())))
        vectors_per_task = max(
            n_ids[s.other] / stripes[s.other] + n_vectors[s] / n_homes for s in SIDES
        )
        max_disk_width = limits.shuffle_bytes_between_saves // (
            8 * sum(n_vectors.values())
        )
        self._max_width = max(
            *widths, min(int(max_floats / vectors_per_task), max_disk_width)
        )

    def _place(self, hot_keys: Sequence[Row]) -> lists.BlockLayout:
        """Build the layout. On a grid, salt each home's hot keys into half-full blocks."""
        if not self._stripes:
            return super()._place(hot_keys)
        base_layout = super()._place([])
        salt_counts = {}
        bucket_homes = {}
        for side in SIDES:
            skewed = [
                (i, n)
                for name, i, n in hot_keys
                if name == side.name and n > self._spread_above
            ]
            if skewed:
                ids, counts = np.array(skewed, np.int64).T
                homes = base_layout.slots(ids)[0]
                bucket_size = self._block_size * self._stripes[side.other] / 2
                buckets_per_home = np.ceil(
                    np.bincount(homes, counts) / bucket_size
                ).astype(int)
                salt_counts[side.name] = dict(
                    zip(ids.tolist(), buckets_per_home[homes].tolist())
                )
                bucket_homes[side] = (
                    np.arange(len(buckets_per_home)).repeat(buckets_per_home).tolist()
                )
        shape = base_layout.blocks_per_side, base_layout.shelves_per_block
        return BlockGrid(*shape, salt_counts, self._stripes, bucket_homes)

    def _sweep_stripes(self, files: dict[int, list[str]], sweep: Sweep) -> DataFrame:
        grid = self.layout
        n_homes = self._blocks_per_side
        lists_df = self.lists

        def read_vectors(
            block: int,
        ) -> tuple[blocks.PackedBatches, blocks.PackedBatches]:
            home, stripe = grid.reads(block)
            return _read_packs(files, [home]), _read_packs(files, stripe)

        def compute_sums(ratings: pa.Table) -> pa.Table:
            return blocks.compute_partial_sums(
                ratings, *read_vectors(ratings["block"][0].as_py()), sweep
            )

        def finalize(ratings: pa.Table, sums: pa.Table) -> pa.Table:
            return blocks.finalize_block(
                ratings, sums, *read_vectors(sums["block"][0].as_py()), sweep
            )

        if len(sweep.sides) < len(SIDES):
            lists_df = lists_df.where(BLOCK_FILTER_BY_SIDE[sweep.sides[0]])
        is_home = f"block >= {-n_homes} AND block < {n_homes}"
        sums_df = (
            lists_df.where(f"NOT ({is_home})")
            .groupBy("block")
            .applyInArrow(compute_sums, SUM_SCHEMA)
        )
        # Add a placeholder row per home so that homes with no updates still emit their vectors.
        homes_df = lists_df.sparkSession.range(1, numPartitions=1)
        homes_df = homes_df.selectExpr(
            f"explode(array({', '.join(map(str, files))})) AS block"
        )
        shuffled_df = self._partitioned(
            sums_df.unionByName(homes_df, allowMissingColumns=True), "block"
        )
        home_blocks = lists_df.where(is_home).toDF(*self.lists.columns).groupBy("block")
        return home_blocks.cogroup(shuffled_df.groupBy("block")).applyInArrow(
            finalize, PACK_SCHEMA
        )

    def _save_by_home(self, packed_df: DataFrame, n_retained: int) -> DataFrame:
        saved_df = self._save_swept(packed_df, SIDES, n_retained, by="home")
        files = self._files[saved_df] = {}
        for uri in saved_df.inputFiles():
            files.setdefault(int(re.findall(r"/home=(-?\d+)/", uri)[-1]), []).append(
                uri
            )
        return saved_df


def _read_packs(
    files: dict[int, list[str]], homes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Stream the packed vectors of the given home partitions, one batch at a time."""
    for uri in (uri for home in homes for uri in files.get(home, ())):
        filesystem, path = resolve_arrow_path(uri)
        with filesystem.open_input_file(path) as source:
            parquet_file = pq.ParquetFile(
                source, pre_buffer=False, buffer_size=packs.PACK_BYTES
            )
            for batch in parquet_file.iter_batches(
                1, columns=["pack"], use_threads=False
            ):
                yield from packs.deserialize_packs(batch["pack"])
