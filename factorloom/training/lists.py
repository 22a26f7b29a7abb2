"""Partition ratings into compact adjacency lists per block; ``matrix`` sets the number of blocks.

Each rating is stored as one *cell* in its user's list and one in its item's. Cells are shuffled to
their block in compressed *bundles* and then grouped into *chunks* (keyed by the ``shelf`` column),
the subsets of a block's lists that a task processes at once. A chunk's NumPy arrays are stored as
raw bytes, so tasks can read them without conversion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from factorloom.functions.arrays import release_memory, splitmix64_hash
from factorloom.model import SIDES, USER, Side
from factorloom.training import packs

# ``partner`` is an index into the block's partner ids.
CELL_DTYPE = np.dtype([("partner", "<i4"), ("fold", "i1")])
# The id that owns a list. ``folds`` is a bitmask of the folds present among its ``size`` cells.
OWNER_DTYPE = np.dtype([("id", "<i8"), ("folds", "<i8"), ("size", "<i8")])

RATINGS_PER_PARTITION_BATCH = 2**18
CHUNKS_PER_BUNDLE = 4
_COMPRESSION_OPTIONS = {"compression": "zstd", "use_threads": False}


class RatingChunk(NamedTuple):
    """Adjacency lists sorted by owner id and partner, so results do not depend on input order.

    Ratings are dictionary-encoded: cell ``i`` has the rating ``levels[marks[i]]``, which takes one
    byte per cell for star ratings. Salted hot keys are stored in separate chunks, and only those
    have ``weights``: the number of duplicate ratings that each cell represents.
    """

    owners: np.ndarray
    cells: np.ndarray
    levels: np.ndarray
    marks: np.ndarray
    weights: np.ndarray


BUNDLE_ARROW_SCHEMA = pa.schema(
    {"block": pa.int32(), "bundle": pa.int32(), "cells": pa.binary()}
)
# Each row also stores a slice of the whole block's partner ids in ``partners``.
CHUNK_ARROW_SCHEMA = pa.schema(
    {"block": pa.int32(), "shelf": pa.int32()}
    | dict.fromkeys(("partners", *RatingChunk._fields), pa.binary())
)
OCCURRENCE_SCHEMA = "block int, entity_id long, own boolean, folds long"


@dataclass(frozen=True)
class BlockLayout:
    """Hash partitioning of cells into blocks and chunks.

    ``pieces`` gives, by side and id, the number of blocks that a hot key is salted across.
    """

    blocks_per_side: int
    shelves_per_block: int
    pieces: dict[str, dict[int, int]]

    def slots(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based base block and the chunk that each id hashes to."""
        buckets = splitmix64_hash(ids.view(np.uint64)) % (
            self.blocks_per_side * self.shelves_per_block
        )
        return np.divmod(buckets.astype(np.int32), self.shelves_per_block)

    def blocks(
        self,
        side: Side,
        base_blocks: np.ndarray,
        partners: np.ndarray,
        salts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each cell's block: its owner's base block, offset by ``salts`` for hot keys."""
        return (
            base_blocks
            if salts is None
            else (base_blocks + salts) % self.blocks_per_side
        )


def partition_ratings(
    batches: Iterable[pa.RecordBatch], layout: BlockLayout
) -> Iterator[pa.RecordBatch]:
    """Partition ratings into bundles. User blocks are numbered from 0 up, item blocks from -1 down."""
    n_bundles = 2 * layout.shelves_per_block // CHUNKS_PER_BUNDLE + 1
    for ratings in _coalesce_batches(batches, RATINGS_PER_PARTITION_BATCH):
        for side in SIDES:
            cells, blocks = _placed(ratings, side, layout)
            bundle_ids = cells["shelf"].to_numpy() // CHUNKS_PER_BUNDLE
            group_keys, groups = _group_indices(blocks * n_bundles + bundle_ids)
            payloads = [
                packs.to_bytes(cells.take(group), **_COMPRESSION_OPTIONS)
                for group in groups
            ]
            blocks, bundle_ids = np.divmod(group_keys, n_bundles)
            blocks = blocks if side == USER else -1 - blocks
            yield pa.record_batch(
                [blocks, bundle_ids, payloads], schema=BUNDLE_ARROW_SCHEMA
            )
    release_memory()


def shelve(bundles: pa.Table) -> pa.Table:
    """Build a block's chunks from all its bundles, deserializing only a few chunks at a time."""
    chunks, chunk_partner_ids = [], []
    for rows in _group_indices(bundles["bundle"].to_numpy())[1]:
        cells = pa.Table.from_batches(
            packs.deserialize_packs(bundles["cells"][row] for row in rows)
        )
        chunk_ids = cells["shelf"].to_numpy()
        for chunk_id in np.flatnonzero(np.bincount(chunk_ids)):
            chunk, ids = _shelf(cells.filter(chunk_ids == chunk_id))
            chunks.append(chunk)
            chunk_partner_ids.append(ids)
        del cells
        release_memory()
    ids = np.concatenate(chunk_partner_ids)
    ids.sort()
    ids = ids[_mark_run_starts(ids)]
    rows = []
    for chunk_id, id_slice in enumerate(np.array_split(ids, len(chunks))):
        chunk = chunks.pop(0)
        chunk.cells["partner"] = np.searchsorted(ids, chunk_partner_ids.pop(0))[
            chunk.cells["partner"]
        ]
        arrays = (
            packs.to_singleton_array(array.tobytes()) for array in (id_slice, *chunk)
        )
        rows.append(
            pa.record_batch(
                [[bundles["block"][0]], [chunk_id], *arrays], schema=CHUNK_ARROW_SCHEMA
            )
        )
    release_memory()
    return pa.Table.from_batches(rows)


def read(shelves: pa.Table) -> Iterator[RatingChunk]:
    """Yield a zero-copy ``RatingChunk`` view of each row."""
    for row in zip(*shelves.select(RatingChunk._fields).columns):
        owners, cells, levels, rating_codes, weights = (
            value.as_buffer() for value in row
        )
        levels = np.frombuffer(levels)
        rating_codes = np.frombuffer(rating_codes, np.min_scalar_type(len(levels)))
        owners = np.frombuffer(owners, OWNER_DTYPE)
        cells = np.frombuffer(cells, CELL_DTYPE)
        yield RatingChunk(owners, cells, levels, rating_codes, np.frombuffer(weights))


def partner_ids(shelves: pa.Table) -> np.ndarray:
    """Return the sorted partner ids referenced by a block's cells."""
    parts = (
        shelves["partners"][row] for row in np.argsort(shelves["shelf"].to_numpy())
    )
    return np.concatenate([np.frombuffer(part.as_buffer(), np.int64) for part in parts])


def occurrences(shelves: pa.Table) -> pa.Table:
    """Return a row for each list owner in a block (``own`` is true) and each distinct partner."""
    owners = np.concatenate(
        [np.frombuffer(part.as_buffer(), OWNER_DTYPE) for part in shelves["owners"]]
    )
    ids = np.concatenate([owners["id"], partner_ids(shelves)])
    return pa.table(
        {
            "block": pa.repeat(shelves["block"][0], len(ids)),
            "entity_id": ids,
            "own": np.arange(len(ids)) < len(owners),
            "folds": np.pad(owners["folds"], (0, len(ids) - len(owners))),
        }
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            combined = pa.concat_batches(pending)
            pending = []
            n_rows = 0
            yield combined
    if n_rows:
        yield pa.concat_batches(pending)


def _placed(
    ratings: pa.RecordBatch, side: Side, layout: BlockLayout
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one side's cells, with their chunk in ``shelf``, and their zero-based blocks.

    Hot keys are salted across consecutive blocks. Duplicate ratings would all get the same salt, so
    they are aggregated into one cell with their count as ``weight``. All other cells have weight 0.
    """
    n_chunks = layout.shelves_per_block
    salt_counts = layout.pieces
    cells = ratings.select([side.key, side.other.key, "rating", "fold"])
    cells = cells.rename_columns(["owner", "partner", "rating", "fold"])
    owners = cells["owner"].to_numpy()
    weights = np.zeros(len(cells), np.int32)
    base_blocks, chunk_ids = layout.slots(owners)
    blocks = layout.blocks(side, base_blocks, cells["partner"].to_numpy())
    keep_mask = np.ones(len(cells), bool)
    if side.name in salt_counts:
        hot_keys, n_salts = np.array(sorted(salt_counts[side.name].items())).T
        key_indices = np.searchsorted(hot_keys[:-1], owners)
        keep_mask = hot_keys[key_indices] != owners
    if not keep_mask.all():
        hot_rows = np.flatnonzero(~keep_mask)
        order = _SortedCells(cells.take(hot_rows))
        hot_rows = hot_rows[order.cells[order.firsts]]
        keep_mask[hot_rows], weights[hot_rows] = True, np.diff(
            order.firsts, append=len(order.cells)
        )
        partners, rating_bits = (
            cells[x].to_numpy()[hot_rows].view(np.uint64) for x in ("partner", "rating")
        )
        salts = (
            splitmix64_hash(splitmix64_hash(partners) + rating_bits).view(np.int64)
            % n_salts[key_indices[hot_rows]]
        )
        blocks[hot_rows] = layout.blocks(side, base_blocks[hot_rows], partners, salts)
        chunk_ids[hot_rows] = n_chunks + splitmix64_hash(partners) % n_chunks
    chunk_ids = chunk_ids.astype(np.min_scalar_type(2 * n_chunks))
    cells = cells.append_column("weight", pa.array(weights))
    return (
        cells.append_column("shelf", pa.array(chunk_ids)).filter(keep_mask),
        blocks[keep_mask],
    )


def _shelf(rows: pa.Table) -> tuple[RatingChunk, np.ndarray]:
    """Build a chunk and return it with the sorted, chunk-local partner ids that its cells index."""
    order = _SortedCells(rows)
    weights = rows["weight"].to_numpy()
    if weights[0]:
        indices = order.cells[order.firsts]
        weights = np.add.reduceat(weights[order.cells], order.firsts, dtype=float)
    else:
        indices, weights = order.cells, np.empty(0)
    owners = np.empty(len(order.owner_ids), OWNER_DTYPE)
    cells = np.empty(len(indices), CELL_DTYPE)
    cells["partner"], cells["fold"] = order.partners[indices], order.folds[indices]
    starts = np.flatnonzero(_mark_run_starts(order.owners[indices]))
    owners["id"], owners["size"] = order.owner_ids, np.diff(starts, append=len(indices))
    owners["folds"] = np.bitwise_or.reduceat(np.int64(1) << cells["fold"], starts)
    rating_codes = order.marks[indices].astype(np.min_scalar_type(len(order.levels)))
    return (
        RatingChunk(owners, cells, order.levels, rating_codes, weights),
        order.partner_ids,
    )


class _SortedCells:
    """The sort order of cells by owner, partner, fold and rating.

    ``cells`` holds the sorted row indices, and ``firsts`` the offset of each run of equal cells.
    """

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.owner_ids, self.owners = _dictionary_encode(rows["owner"].to_numpy())
        self.partner_ids, self.partners = np.unique(
            rows["partner"].to_numpy(), return_inverse=True
        )
        levels, self.marks = _dictionary_encode(
            rows["rating"].to_numpy().view(np.int64)
        )
        self.levels = levels.view(float)
        self.folds = rows["fold"].to_numpy()
        # Sort in two passes because a composite key of all four columns could exceed 64 bits.
        pair_keys = self.owners * len(self.partner_ids) + self.partners
        pair_order = np.argsort(pair_keys)
        keys = (
            np.cumsum(_mark_run_starts(pair_keys[pair_order])) * 64
            + self.folds[pair_order]
        )
        keys = keys * len(levels) + self.marks[pair_order]
        key_order = np.argsort(keys, kind="stable")
        self.cells = pair_order[key_order]
        self.firsts = np.flatnonzero(_mark_run_starts(keys[key_order]))


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.unique`` with ``return_inverse=True``, but faster for low-cardinality data."""
    encoded = pa.array(values).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse.take(encoded.indices.to_numpy())


def _group_indices(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct keys and the row indices for each. Keys must be non-negative."""
    order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
    starts = np.flatnonzero(_mark_run_starts(keys[order]))
    return keys[order[starts]], np.split(order, starts[1:])


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])
