"""Vectorized word tokenization and hashing, avoiding per-word Python overhead in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from factorloom.functions.arrays import splitmix64_hash
from factorloom.llm import ragged

# Per-word arrays are many times larger than the text, so limit how much is processed at once.
SLICE_BYTES = 2 * 2**20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` in ``column``."""
    for batch in batches:
        for row_slice in ragged.slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into dictionary-encoded words.

    Text ``i`` consists of the words ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            ragged.lengths_to_bounds(counts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike word IDs, hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` with spaces, using ``counts[i]`` words for text ``i``."""
        selected = self.vocabulary.take(self.ids[positions])
        return pc.binary_join(
            pa.ListArray.from_arrays(ragged.lengths_to_bounds(counts), selected), " "
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` elements at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in range(width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += padded[offset : offset + len(hashes)]
    return splitmix64_hash(combined)
