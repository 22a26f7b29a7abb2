"""Batch serialization of vectors, so that one Spark row holds many of them between sweeps.

A *pack* is a small serialized Arrow table with one row per user or item: its ``entity_id``, its
``home`` block, the ``folds`` and ``blocks`` it occurs in, and its ``factors``. A *message* is the
subset of a pack that one block needs. Spark shuffles both as binary, avoiding per-value conversion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from factorloom.functions.arrays import release_memory, to_list_array, to_matrix
from factorloom.model import ITEM, USER
from factorloom.training.rules import Sweep

PACK_COLUMNS = ["entity_id", "home", "folds", "blocks", "factors"]
# ``notes`` holds a block's metrics as JSON lines, stored on its first row. Unlike accumulators,
# they are not double-counted when a task is retried. ``is_piece`` marks a pack for one salted id,
# whose extra ``sums`` column has one entry of partial sums per rule.
PACK_ARROW_SCHEMA = pa.schema(
    {
        "home": pa.int32(),
        "pack": pa.binary(),
        "notes": pa.string(),
        "is_piece": pa.bool_(),
    }
)
# ``own`` is true if the block holds the rating lists of the message's ids, false if they are partners.
MESSAGE_ARROW_SCHEMA = pa.schema(
    {"block": pa.int32(), "own": pa.bool_(), "pack": pa.binary(), "notes": pa.string()}
)
# Partial sums for one ``rule``, sent from the ``source`` block to their home ``block``.
SUM_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("block", "source", "rule"), pa.int32())
    | {"pack": pa.binary(), "notes": pa.string()}
)
UNPACKED_SCHEMA = "entity_id long, home int, folds long, factors array<double>"
PACK_BYTES = 2**20


def to_bytes(pack: pa.RecordBatch, **options) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, pack.schema, options=pa.ipc.IpcWriteOptions(**options)
    ) as writer:
        writer.write_batch(pack)
    return sink.getvalue().to_pybytes()


def to_singleton_array(payload: bytes) -> pa.Array:
    """Wrap bytes in a single-element binary array without copying."""
    offsets = pa.py_buffer(np.array([0, len(payload)], np.int32))
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, pa.py_buffer(payload)])


def deserialize_packs(column: Iterable[pa.BinaryScalar]) -> list[pa.RecordBatch]:
    """Deserialize the packs in a binary column without copying."""
    return [pa.ipc.open_stream(value.as_buffer()).read_next_batch() for value in column]


def with_factors(rows: pa.RecordBatch, factors: np.ndarray) -> pa.RecordBatch:
    column = pa.FixedSizeListArray.from_arrays(factors.ravel(), factors.shape[1])
    other_columns = [name for name in rows.column_names if name != "factors"]
    return rows.select(other_columns).append_column("factors", column)


def cut(rows: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split the rows into packs of about ``PACK_BYTES`` each."""
    rows_per_pack = len(rows) * PACK_BYTES // max(rows.nbytes, 1) + 1
    return [
        rows.slice(offset, rows_per_pack)
        for offset in range(0, len(rows), rows_per_pack)
    ]


def pack_home(rows: pa.Table) -> pa.Table:
    """Serialize the unpacked rows of one home block into packs, sorted by id."""
    rows = pa.concat_batches(rows.to_batches()).sort_by("entity_id")
    payloads = [
        to_bytes(pack) for pack in cut(with_factors(rows, to_matrix(rows["factors"])))
    ]
    common_fields = {"home": rows["home"][0].as_py(), "notes": "", "is_piece": False}
    return pa.Table.from_pylist(
        [{**common_fields, "pack": payload} for payload in payloads], PACK_ARROW_SCHEMA
    )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand packs into one row per vector."""
    for batch in batches:
        for pack in deserialize_packs(batch["pack"]):
            factors = to_list_array(to_matrix(pack["factors"]))
            yield pack.select(["entity_id", "home", "folds"]).append_column(
                "factors", factors
            )


def route_vectors(
    batches: Iterable[pa.RecordBatch], sweep: Sweep
) -> Iterator[pa.RecordBatch]:
    """Yield the messages for ``sweep`` from packs or from unpacked rows with ``PACK_COLUMNS``."""
    for batch in batches:
        if "pack" in batch.column_names:
            for pack, metrics_json in zip(
                deserialize_packs(batch["pack"]), batch["notes"].to_pylist()
            ):
                yield _build_messages(pack, metrics_json, sweep)
        elif len(batch):
            rows = pa.record_batch(batch.columns, names=PACK_COLUMNS)
            for pack in cut(with_factors(rows, to_matrix(rows["factors"]))):
                yield _build_messages(pack, "", sweep)
    release_memory()


def _build_messages(
    pack: pa.RecordBatch, metrics_json: str, sweep: Sweep
) -> pa.RecordBatch:
    """Route each vector to its active blocks, and to its home if its side is in ``sweep.moved``.

    Partner messages omit finished models. A pack that is left in place keeps its metrics, so they
    are not forwarded.
    """
    blocks = pack["blocks"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(pack)), pack["blocks"].value_lengths().to_numpy()
    )
    home_blocks = pack["home"].to_numpy()[row_indices]
    send_mask = (blocks == home_blocks) & np.where(
        home_blocks >= 0, USER in sweep.moved, ITEM in sweep.moved
    )
    send_mask |= np.where(blocks >= 0, USER in sweep.sides, ITEM in sweep.sides)
    routing_keys = (2 * blocks + ((blocks < 0) == (home_blocks < 0)))[send_mask]
    order = np.argsort(routing_keys, kind="stable")
    routing_keys, offsets = np.unique(routing_keys[order], return_index=True)
    blocks = routing_keys // 2
    own_mask = routing_keys % 2 == 1

    model_factors = sweep.per_rule(to_matrix(pack["factors"]))
    active_factors = np.hstack([model_factors[index] for index in sweep.active()])
    partner_pack = with_factors(pack.drop_columns(["home", "blocks"]), active_factors)
    row_groups = zip(own_mask, np.split(row_indices[send_mask][order], offsets[1:]))
    payloads = [
        to_bytes((pack if is_own else partner_pack).take(indices))
        for is_own, indices in row_groups
    ]
    metrics_column = [""] * len(payloads)
    metrics_column[own_mask.argmax()] = metrics_json if own_mask.any() else ""
    return pa.record_batch(
        [blocks, own_mask, payloads, metrics_column], schema=MESSAGE_ARROW_SCHEMA
    )
