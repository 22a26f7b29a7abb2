"""Suffix array over the token sequences of a single size-bounded block."""

import numpy as np

from factorloom.llm import ragged


class SuffixArray:
    """Suffixes of concatenated token sequences, sorted by at least their first ``depth`` tokens.

    Built by prefix doubling. Each sequence is terminated with a unique sentinel token, so common
    prefixes never cross a sequence boundary. Positions index into ``tokens``, which has no sentinels.

    ``order`` holds the positions in sorted suffix order. ``common`` is the longest common prefix (LCP)
    array: ``common[i]`` is the LCP length of suffix ``order[i]`` and its predecessor, capped at ``depth``.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, depth: int):
        n_sequences = len(bounds) - 1
        rank = np.insert(
            tokens.astype(np.int32) + n_sequences, bounds[1:], np.arange(n_sequences)
        )
        ranks_by_level = [rank]
        for level in range(max(1, (depth - 1).bit_length())):
            rank_pairs = rank.astype(np.int64) << 32
            rank_pairs[: -(2**level)] |= rank[2**level :]
            order = np.argsort(rank_pairs)
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(
                ragged.is_run_start(rank_pairs[order]), dtype=np.int32
            )
            ranks_by_level.append(rank)

        order = order[n_sequences:]
        lcp = np.zeros(len(order), np.int64)
        for level, rank in reversed(list(enumerate(ranks_by_level))):
            is_match = rank[order[1:] + lcp[1:]] == rank[order[:-1] + lcp[1:]]
            lcp[1:] += is_match * 2**level
        self.common = np.minimum(lcp, depth)
        self.order = order - ragged.owners(np.diff(bounds) + 1)[order]

    def longest_elsewhere(self) -> np.ndarray:
        """Return, for each position, the length of the longest match starting at any other position."""
        match_lengths = np.empty(len(self.order), np.int64)
        match_lengths[self.order] = np.maximum(self.common, np.roll(self.common, -1))
        return match_lengths

    def groups(self, length: int) -> np.ndarray:
        """Return a group id for each position, grouping suffixes by their first ``length`` tokens."""
        group_ids = np.empty(len(self.order), np.int64)
        group_ids[self.order] = np.cumsum(self.common < length) - 1
        return group_ids
