"""Per-task computation on one block of rating lists; ``matrix`` handles the partitioning."""

from __future__ import annotations

import json
import time
import weakref
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa

from factorloom.functions.arrays import release_memory, to_matrix
from factorloom.operators.ratings import Split
from factorloom.training import lists, packs
from factorloom.training.lists import CELL_DTYPE
from factorloom.training.rules import PaddedBatch, Metrics, Sweep, learn

METRIC_SCHEMA = (
    "label int, rule int, name string, values array<double>, noted_at double"
)
# Small enough for a batch's vectors to fit in the CPU cache.
CELLS_PER_BATCH = 16384
# Unpacking all of a block's partner vectors at once is fastest, but keeps a second copy in memory.
UNPACKED_BYTES = 32 * 2**20

PackedBatches = Iterable[pa.RecordBatch]


def fold_mask(folds: Sequence[int]) -> int:
    return sum(1 << fold for fold in set(folds))


def sweep_block(chunks: pa.Table, vector_packs: pa.Table, sweep: Sweep) -> pa.Table:
    """Compute a block's updated vectors from ``vector_packs`` of its own and its partners' vectors.

    An id whose ratings span several blocks keeps its vector for now and gets partial ``sums`` over
    the local ratings. A block with no rating lists belongs to the inactive side, and passes its
    vectors through unchanged.
    """
    batches = packs.deserialize_packs(vector_packs["pack"])
    is_own = vector_packs["own"].to_numpy()
    if not is_own.any() or (len(chunks) and is_own.all()):
        raise _MissingOrDuplicateVectorError
    release_memory()
    update = _VectorUpdate(list(compress(batches, is_own)), sweep)
    if len(chunks):
        partners = _PartnerVectors(
            lists.partner_ids(chunks), list(compress(batches, ~is_own)), sweep
        )
        for split, rule_indexes in sweep.by_split().items():
            partners.select(split, rule_indexes)
            for chunk in lists.read(chunks):
                _DecodedChunk(chunk, update, partners).teach(split)
        del partners
    else:
        update.rest()
    return update.result(vector_packs)


def merge_partial_sums(rows: pa.Table, sweep: Sweep) -> pa.Table:
    """Merge the partial sums of a home block's multi-block ids and update their vectors."""
    partials_by_id = defaultdict(list)
    for partial in packs.deserialize_packs(rows["pack"]):
        partials_by_id[partial["entity_id"][0].as_py()].append(partial)
    update = _VectorUpdate(
        [partials[0].drop_columns("sums") for partials in partials_by_id.values()],
        sweep,
    )
    for row, entity_id in enumerate(update.ids.tolist()):
        for index in sweep.active():
            partial_sums = [
                partial["sums"][0][index].values.to_numpy()
                for partial in partials_by_id[entity_id]
            ]
            if partial_sums := [sums for sums in partial_sums if len(sums)]:
                # Sort so that the floating-point total does not depend on arrival order.
                update.add(index, row, np.sort(partial_sums, axis=0).sum(0))
    return update.result(rows)


def compute_partial_sums(
    chunks: pa.Table, own: PackedBatches, stripe: PackedBatches, sweep: Sweep
) -> pa.Table:
    """Compute a block's partial sums from its home block's ``own`` vectors and a ``stripe`` of partners."""
    return _PartialSums(chunks, own, stripe, sweep).to_send(chunks["block"][0].as_py())


def finalize_block(
    chunks: pa.Table,
    remote_sums: pa.Table,
    own: PackedBatches,
    stripe: PackedBatches,
    sweep: Sweep,
) -> pa.Table:
    """Compute a home block's updated vectors from its local ratings and other blocks' ``remote_sums``."""
    sums = _PartialSums(chunks, own, stripe, sweep)
    sums.receive(remote_sums)
    sums.apply()
    return sums.result(remote_sums)


def _is_in_folds(folds: np.ndarray, target_folds: Sequence[int]) -> np.ndarray:
    mask = np.zeros(len(folds), bool)
    for fold in target_folds:
        mask |= folds == fold
    return mask


def _lookup_positions(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the position of each lookup id in the sorted ``ids``, where it must occur exactly once."""
    positions = np.searchsorted(ids[:-1], lookup_ids)
    is_duplicate = (ids.take(positions + 1, mode="clip") == lookup_ids) & (
        positions + 1 < len(ids)
    )
    if np.any(ids[positions] != lookup_ids) or is_duplicate.any():
        raise _MissingOrDuplicateVectorError
    return positions


class _MissingOrDuplicateVectorError(ValueError):
    def __init__(self):
        super().__init__("every rated user and item needs exactly one vector")


class _PartnerVectors:
    """The opposite side's vectors received by a block. Cells reference them by position in ``ids``.

    Models are unpacked one split at a time, into one matrix each. Above ``UNPACKED_BYTES``, only
    the vectors needed by one chunk are unpacked. ``_places`` holds each vector's row offset in the
    concatenated packs.
    """

    def __init__(
        self, ids: np.ndarray, vector_packs: Sequence[pa.RecordBatch], sweep: Sweep
    ):
        self.ids, self._sweep = ids, sweep
        self._factors = [to_matrix(pack["factors"]) for pack in vector_packs]
        self._starts = np.cumsum([0, *map(len, vector_packs)])
        self._folds = np.zeros(len(ids), np.int64)
        self._places = np.empty(len(ids), np.int32)
        for pack, bounds in zip(vector_packs, pairwise(self._starts)):
            rows = _lookup_positions(ids, pack["entity_id"].to_numpy())
            self._folds[rows], self._places[rows] = pack["folds"].to_numpy(), np.arange(
                *bounds
            )
        if self._starts[-1] != len(ids) or not self._folds.all():
            raise _MissingOrDuplicateVectorError

    def select(self, split: Split, rule_indexes: Sequence[int]) -> None:
        """Set ``is_trained`` for ``split`` and select the rules that ``vectors`` returns matrices for."""
        rules = self._sweep.rules
        active_indexes = self._sweep.active()
        self._ends = dict(
            zip(
                active_indexes,
                np.cumsum([rules[index].width for index in active_indexes]),
            )
        )
        self._widths = {index: rules[index].width for index in rule_indexes}
        self.is_trained, self._all = self._folds & fold_mask(split.train) != 0, {}
        if 8 * len(self.ids) * sum(self._widths.values()) <= UNPACKED_BYTES:
            self._all = self._unpack(np.arange(len(self.ids)))

    def vectors(
        self, positions: np.ndarray
    ) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """Return one matrix per selected rule, and the matrix row for each of ``positions``."""
        offsets = self._places.take(positions)
        if self._all:
            return self._all, offsets
        is_requested = np.zeros(len(self.ids), bool)
        rows = np.empty(len(self.ids), np.int32)
        is_requested[offsets] = True
        distinct_offsets = np.flatnonzero(is_requested)
        rows[distinct_offsets] = np.arange(len(distinct_offsets))
        return self._unpack(distinct_offsets), rows.take(offsets)

    def _unpack(self, offsets: np.ndarray) -> dict[int, np.ndarray]:
        """Return each selected rule's vectors at ``offsets``, which must be in ascending order."""
        vectors = {
            index: np.empty((len(offsets), width))
            for index, width in self._widths.items()
        }
        row_ranges = pairwise(offsets.searchsorted(self._starts))
        for factors, pack_start, (row_start, row_end) in zip(
            self._factors, self._starts, row_ranges
        ):
            if row_end - row_start < len(factors):
                factors = factors.take(offsets[row_start:row_end] - pack_start, axis=0)
            for index, width in self._widths.items():
                col_end = self._ends[index]
                vectors[index][row_start:row_end] = factors[
                    :, col_end - width : col_end
                ]
        return vectors


class _StripeVectors:
    """Like ``_PartnerVectors``, but reads from a stripe, holding one pack in memory at a time."""

    def __init__(self, ids: np.ndarray, stripe: PackedBatches, sweep: Sweep):
        self.ids = ids
        self._folds = np.zeros(len(ids), np.int64)
        n_found = 0
        self._models = {
            k: np.empty((len(ids), sweep.rules[k].width)) for k in sweep.active()
        }
        for pack in stripe:
            pack_ids = pack["entity_id"].to_numpy()
            positions = np.searchsorted(ids[:-1], pack_ids)
            rows = np.flatnonzero(ids[positions] == pack_ids)
            positions = positions[rows]
            n_found = n_found + len(rows)
            self._folds[positions] = pack["folds"].to_numpy()[rows]
            models = sweep.per_rule(to_matrix(pack["factors"]).take(rows, axis=0))
            for index, vectors in self._models.items():
                vectors[positions] = models[index]
        if n_found != len(ids) or not self._folds.all():
            raise _MissingOrDuplicateVectorError

    def select(self, split: Split, rule_indexes: Sequence[int]) -> None:
        self.is_trained = self._folds & fold_mask(split.train) != 0
        self._selected = {index: self._models[index] for index in rule_indexes}

    def vectors(
        self, positions: np.ndarray
    ) -> tuple[dict[int, np.ndarray], np.ndarray]:
        return self._selected, positions


class _DecodedChunk:
    """A chunk's ratings as flat arrays, with the row index of each owner and partner vector."""

    def __init__(
        self,
        shelf: lists.RatingChunk,
        update: _VectorUpdate,
        partners: _PartnerVectors | _StripeVectors,
    ):
        self._shelf = shelf
        self._update = update
        self._partners = partners
        self._ids = shelf.owners["id"]
        self._sizes = shelf.owners["size"]
        self._rows = _lookup_positions(update.ids, self._ids)
        self._partner_rows, self._folds = (
            shelf.cells[name].copy() for name in CELL_DTYPE.names
        )

    def teach(self, split: Split) -> None:
        """Train the models of ``split`` on this chunk's ratings, reusing each batch across models."""
        update, partners = self._update, self._partners
        if len(self._shelf.weights):
            update.spread.update(self._rows.tolist())
        models, vector_rows = partners.vectors(self._partner_rows)
        for list_indexes, is_complete, cells, *batch_fields in self._batches(split):
            rows = self._rows[list_indexes]
            partner_rows = vector_rows.take(cells)
            batch_fields += partners.ids.take(self._partner_rows.take(cells)), {}
            for index, partner_factors in models.items():
                vectors = update.vectors[index][rows], partner_factors.take(
                    partner_rows, axis=0
                )
                batch = PaddedBatch(
                    update.side, self._ids[list_indexes], *vectors, *batch_fields
                )
                update.learn(index, rows, batch, is_complete)

    def _batches(self, split: Split) -> Iterator[tuple]:
        """Yield a split's cells as padded 2-D batches, bucketed by rating list length.

        Each batch is a tuple of list indexes, whether it holds all ratings of those ids, cell
        indexes, ratings, training weights and test weights. A long list spans several batches.
        """
        _, _, rating_values, rating_codes, weights = self._shelf
        is_train = _is_in_folds(self._folds, split.train)
        is_test = np.zeros_like(is_train)
        if self._update.side == "user" and split.test:
            is_trained = self._update.folds[self._rows] & fold_mask(split.train) != 0
            is_test = _is_in_folds(self._folds, split.test) & np.repeat(
                is_trained, self._sizes
            )
            is_test &= self._partners.is_trained.take(self._partner_rows)
        used_cells = np.flatnonzero(is_train | is_test)
        ends = np.searchsorted(used_cells, np.cumsum(self._sizes))
        sizes = np.diff(ends, prepend=0)
        for list_indexes in self._similar_lists(sizes):
            max_size = sizes[list_indexes[-1]]
            is_complete = max_size <= CELLS_PER_BATCH and not len(weights)
            for start in range(0, max_size, CELLS_PER_BATCH):
                offsets = np.arange(start, min(start + CELLS_PER_BATCH, max_size))
                is_valid = offsets < sizes[list_indexes, None]
                cells = used_cells.take(
                    (ends[list_indexes] - sizes[list_indexes])[:, None]
                    + offsets * is_valid
                )
                cell_weights = weights.take(cells) if len(weights) else 1.0
                train_weights, test_weights = (
                    (mask.take(cells) & is_valid) * cell_weights
                    for mask in (is_train, is_test)
                )
                ratings = rating_values.take(rating_codes.take(cells))
                yield list_indexes, is_complete, cells, ratings, train_weights, test_weights

    @staticmethod
    def _similar_lists(sizes: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0) :]
        buckets = np.cumsum(sizes[order]) // CELLS_PER_BATCH + np.floor(
            np.log2(sizes[order])
        )
        return (
            np.split(order, np.flatnonzero(np.diff(buckets)) + 1) if len(order) else []
        )


class _VectorUpdate:
    """One side's vectors, sorted by id, and the metrics collected as a sweep's rules update them.

    Overflow warnings are suppressed here because divergence shows up in the objective.
    """

    def __init__(self, own: Sequence[pa.RecordBatch], sweep: Sweep):
        rows = pa.concat_batches([pack.drop_columns("factors") for pack in own])
        order = np.argsort(rows["entity_id"].to_numpy(), kind="stable")
        self._rows, self._sweep = rows.take(order), sweep
        self._factors = np.empty((len(rows), to_matrix(own[0]["factors"]).shape[1]))
        positions_by_pack = np.split(
            np.argsort(order, kind="stable"), np.cumsum([len(pack) for pack in own])
        )
        for pack, positions in zip(own, positions_by_pack):
            self._factors[positions] = to_matrix(pack["factors"])
        self._notes: dict[tuple[int, str], float | np.ndarray] = defaultdict(float)
        self._sums: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        self.ids, self.folds = (
            self._rows[name].to_numpy() for name in ("entity_id", "folds")
        )
        self.side = "user" if self._rows["home"][0].as_py() >= 0 else "item"
        self.spread: set[int] = set()
        self.vectors = sweep.per_rule(self._factors)

    def learn(
        self, index: int, rows: np.ndarray, batch: PaddedBatch, is_complete: bool
    ) -> None:
        """Update ``rows`` with rule ``index`` if ``batch`` has all their ratings, else accumulate sums."""
        with np.errstate(all="ignore"):
            if is_complete:
                self._accept(index, rows, *learn(self._sweep.rules[index], batch))
            else:
                for row, sums in zip(
                    rows.tolist(), self._sweep.rules[index].gather(batch)
                ):
                    self.add(index, row, sums)

    def rest(self) -> None:
        """Record the metrics that need no ratings, leaving the vectors unchanged."""
        for index in self._sweep.active():
            if hasattr(rule := self._sweep.rules[index], "at_rest"):
                rows = np.flatnonzero(self.folds & fold_mask(rule.split.train))
                vectors = self.vectors[index][rows]
                with np.errstate(all="ignore"):
                    self._accept(index, rows, vectors, rule.at_rest(self.side, vectors))

    def add(self, index: int, row: int, sums: np.ndarray) -> None:
        self._sums[row][index] = self._sums[row].get(index, 0.0) + sums

    def result(self, input_table: pa.Table) -> pa.Table:
        """Return the updated packs, with the new metrics and those carried over from ``input_table``."""
        rules = self._sweep.rules
        multi_block_rows = sorted(self.spread)
        for row in sorted(self._sums.keys() - self.spread):
            for index, sums in self._sums[row].items():
                old_vectors = self.vectors[index][[row]]
                with np.errstate(all="ignore"):
                    self._accept(
                        index,
                        [row],
                        *rules[index].update(self.side, old_vectors, sums[None]),
                    )

        rows = packs.with_factors(self._rows, self._factors)
        segment_bounds = pairwise([-1, *multi_block_rows, len(rows)])
        batches = [
            batch
            for previous, end in segment_bounds
            for batch in packs.cut(rows[previous + 1 : end])
        ]
        for row in multi_block_rows:
            sums = [[self._sums[row].get(index, []) for index in range(len(rules))]]
            sums = pa.array(sums, pa.list_(pa.list_(pa.float64())))
            batches.append(rows.take([row]).append_column("sums", sums))

        metric_lines = [
            *sorted(filter(None, input_table["notes"].to_pylist())),
            *self._note_lines(),
        ]
        home_blocks = np.array(
            [batch["home"][0].as_py() for batch in batches], np.int32
        )
        # The block's input is still in use here, so defer releasing memory until the result is sent.
        weakref.finalize(home_blocks, release_memory)
        columns = {
            "home": home_blocks,
            "pack": pa.chunked_array(
                [packs.to_singleton_array(packs.to_bytes(batch)) for batch in batches]
            ),
            "notes": ["\n".join(metric_lines)] + [""] * (len(batches) - 1),
            "is_piece": ["sums" in batch.column_names for batch in batches],
        }
        return pa.table(columns, packs.PACK_ARROW_SCHEMA)

    def _accept(
        self, index: int, rows: Sequence[int], vectors: np.ndarray, notes: Metrics
    ) -> None:
        self.vectors[index][rows] = vectors
        self._note(index, notes)

    def _note(self, index: int, notes: Metrics) -> None:
        for name, value in notes.items():
            self._notes[index, name] += value

    def _note_lines(self) -> Iterator[str]:
        metadata = {"label": self._sweep.label, "noted_at": time.time()}
        for (rule_index, name), value in self._notes.items():
            values = np.ravel(value).tolist()
            yield json.dumps(
                {**metadata, "rule": rule_index, "name": name, "values": values}
            )


class _PartialSums(_VectorUpdate):
    """A home block's vectors with partial sums over ``chunks``, which hold a subset of their ratings."""

    def __init__(
        self, chunks: pa.Table, own: PackedBatches, stripe: PackedBatches, sweep: Sweep
    ):
        if not (own := list(own)):
            raise _MissingOrDuplicateVectorError
        super().__init__(own, sweep)
        del own
        self._totals: dict[int, np.ndarray] = {}
        if len(chunks):
            partners = _StripeVectors(lists.partner_ids(chunks), stripe, sweep)
            for split, rule_indexes in sweep.by_split().items():
                partners.select(split, rule_indexes)
                for chunk in lists.read(chunks):
                    _DecodedChunk(chunk, self, partners).teach(split)
        # All sums are merged in the home block, so multi-block ids need no separate partial rows.
        self.spread.clear()

    def learn(
        self, index: int, rows: np.ndarray, batch: PaddedBatch, is_complete: bool
    ) -> None:
        rule = self._sweep.rules[index]
        with np.errstate(all="ignore"):
            sums, metrics = rule.condense(rule.gather(batch))
            self._note(index, metrics)
        self._add_rows(index, rows, sums)

    def to_send(self, source: int) -> pa.Table:
        """Serialize the metrics and nonzero sums. Row indexes are delta-encoded to compress well."""
        routing_keys = {"block": self._rows["home"][0].as_py(), "source": source}
        records = [{**routing_keys, "notes": "\n".join(self._note_lines())}]
        while self._totals:
            index, totals = self._totals.popitem()
            n_packs = totals.nbytes // packs.PACK_BYTES + 1
            for rows in filter(
                len, np.array_split(np.flatnonzero(totals.any(axis=1)), n_packs)
            ):
                row_deltas = pa.record_batch({"gap": np.diff(rows, prepend=0)})
                payload = packs.to_bytes(
                    packs.with_factors(row_deltas, totals.take(rows, axis=0))
                )
                records.append({**routing_keys, "rule": index, "pack": payload})
        return pa.Table.from_pylist(records, packs.SUM_ARROW_SCHEMA)

    def receive(self, remote_sums: pa.Table) -> None:
        """Add other blocks' sums in source order, so the totals do not depend on arrival order."""
        sources = remote_sums["source"].to_pylist()
        rule_indexes = remote_sums["rule"].to_pylist()
        sum_rows = [row for row, index in enumerate(rule_indexes) if index is not None]
        for row in sorted(sum_rows, key=sources.__getitem__):
            (batch,) = packs.deserialize_packs([remote_sums["pack"][row]])
            rows = np.cumsum(batch["gap"].to_numpy())
            self._add_rows(rule_indexes[row], rows, to_matrix(batch["factors"]))

    def apply(self) -> None:
        """Update the vectors that have training data, once all partial sums are merged."""
        if self.side not in (side.name for side in self._sweep.sides):
            self.rest()
        while self._totals:
            index, totals = self._totals.popitem()
            rule = self._sweep.rules[index]
            trained_rows = np.flatnonzero(self.folds & fold_mask(rule.split.train))
            for rows in np.array_split(
                trained_rows, totals.nbytes // packs.PACK_BYTES + 1
            ):
                with np.errstate(all="ignore"):
                    updated = rule.update(
                        self.side, self.vectors[index][rows], totals[rows]
                    )
                    self._accept(index, rows, *updated)

    def _add_rows(self, index: int, rows: np.ndarray, sums: np.ndarray) -> None:
        if index not in self._totals:
            self._totals[index] = np.zeros((len(self.ids), sums.shape[1]))
        with np.errstate(all="ignore"):
            self._totals[index][rows] += sums
