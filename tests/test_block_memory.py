"""Test worker memory usage during and after a sweep of one block."""

import mmap
import platform
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from factorloom.functions.arrays import release_memory, to_list_array, to_matrix
from factorloom.model import USER, Penalty
from factorloom.training import blocks, lists, packs
from factorloom.training.descent import GradientStep
from factorloom.training.matrix import SINGLE_FOLD_SPLIT
from factorloom.training.rules import Sweep


def make_user_block(
    users: np.ndarray, items: np.ndarray
) -> tuple[pa.Table, pa.Table, Sweep]:
    """Build the block ratings, routed vectors and gradient-step sweep for the given vectors.

    Each item gets a single rating of 3, with users assigned round-robin.
    """
    ids = np.arange(len(items))
    ratings = {
        "user_id": ids % len(users),
        "item_id": ids,
        "rating": np.full(len(ids), 3.0),
    }
    ratings = pa.record_batch(ratings | {"fold": np.zeros(len(ids), "i1")})
    partitioned = pa.Table.from_batches(
        lists.partition_ratings([ratings], lists.BlockLayout(1, 32, {}))
    )
    block_ratings = lists.shelve(
        partitioned.filter(partitioned["block"].to_numpy() == 0)
    )
    sweep = Sweep(
        [GradientStep(SINGLE_FOLD_SPLIT, users.shape[1], 1, Penalty(), False)], [USER]
    )
    batches = []
    for block_id, vectors in ((0, users), (-1, items)):
        order = np.random.default_rng(0).permutation(len(vectors))
        n = len(vectors)
        routing_columns = (
            np.full(n, block_id, "i4"),
            np.ones(n, "i8"),
            to_list_array(np.zeros((n, 1), "i4")),
        )
        batches.append(
            pa.record_batch(
                [order, *routing_columns, to_list_array(vectors[order])],
                packs.PACK_COLUMNS,
            )
        )
    return (
        block_ratings,
        pa.Table.from_batches(packs.route_vectors(batches, sweep)),
        sweep,
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's heap is trimmed"
)
def test_release_memory_returns_freed_memory_to_os():
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    arrays = [np.ones(2**16, np.uint8) for _ in range(1501)]
    # Keep a few arrays alive so the allocator cannot trim the heap automatically.
    arrays, rss_before = arrays[::50], get_rss_bytes()
    release_memory()
    assert rss_before - get_rss_bytes() > 1000 * 2**16


def test_memory_is_released_when_result_is_deleted(monkeypatch):
    release_calls = []
    monkeypatch.setattr(blocks, "release_memory", lambda: release_calls.append(True))
    batches = blocks.sweep_block(
        *make_user_block(np.ones((3, 2)), np.ones((9, 2)))
    ).to_batches()
    release_calls.clear()
    del batches
    assert release_calls == [True]


def test_large_user_block_does_not_copy_item_vectors(monkeypatch):
    monkeypatch.setattr(blocks, "UNPACKED_BYTES", 2**20, raising=False)
    rng = np.random.default_rng(1)
    users = rng.normal(size=(500, 40))
    items = rng.normal(size=(50_000, 40))
    block = make_user_block(users, items)
    tracemalloc.start()
    result = blocks.sweep_block(*block)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    rated_items = items.reshape(-1, *users.shape)
    expected = users - 2 * (
        (np.vecdot(rated_items, users) - 3)[:, :, None] * rated_items
    ).sum(0)
    actual = np.vstack(
        [to_matrix(pack["factors"]) for pack in packs.deserialize_packs(result["pack"])]
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    assert peak_bytes < items.nbytes / 2
