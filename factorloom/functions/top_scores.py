"""Top-k inner product search between two bounded sets of vectors within a single task."""

import numpy as np
import pyarrow as pa

from factorloom.functions.arrays import to_matrix
from factorloom.functions.cone_tree import ConeTree
from factorloom.functions.cones import SCORE_MARGIN

# Small enough for a chunk's scores to fit in the CPU cache.
SCORES_PER_CHUNK = 2**17


class TopKMatches:
    """Running top ``k`` matches per query, with the score thresholds (``bars``) for new matches.

    Ties are broken by lowest id, and empty slots have a score of negative infinity.
    """

    def __init__(self, bars: np.ndarray, k: int):
        self.bars, self.n_scored = bars.copy(), 0
        self.scores = np.full((len(bars), k), -np.inf)
        self.ids = np.zeros((len(bars), k), np.int64)

    def admit(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_rows = np.unique(rows)
        k = self.ids.shape[1]
        rows = np.append(rows, np.repeat(updated_rows, k))
        ids = np.append(ids, self.ids[updated_rows])
        scores = np.append(scores, self.scores[updated_rows])
        order = np.lexsort((ids, -scores, rows))
        top_idx = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            ids[top_idx],
            scores[top_idx],
        )
        self.bars[updated_rows] = np.maximum(
            self.bars[updated_rows], self.scores[updated_rows, -1]
        )


def search_cell(
    probes: pa.Table, candidates: pa.Table, k: int, leaf_size: int, unit_length: bool
) -> TopKMatches:
    """Find the top ``k`` candidates (``match_id``, ``vector``) that meet each probe's threshold.

    Each probe has a ``query`` vector, a score threshold (``bar``), an ``optimism`` factor for
    pruning and a list of ids to exclude (``barred``).
    """
    top_k = TopKMatches(probes["bar"].to_numpy(), k)
    if not len(candidates):
        return top_k
    candidates = candidates.sort_by("match_id")
    excluded_ids = probes["barred"].combine_chunks()
    ids = candidates["match_id"].to_numpy()
    vectors = to_matrix(candidates["vector"])
    queries = to_matrix(probes["query"])
    tree = ConeTree(vectors, leaf_size, unit_length)
    path_rows, *path_columns = tree.paths(vectors)
    tree.widen(*path_columns)
    leaf_ids = tree.leaves(path_rows, path_columns[0])
    excluded_rows = excluded_ids.value_parent_indices().to_numpy()
    excluded_candidates = np.searchsorted(ids, excluded_ids.flatten().to_numpy())
    excluded_leaves = leaf_ids[excluded_candidates]

    def score_leaf(leaf: int, query_rows: np.ndarray) -> None:
        members = np.flatnonzero(leaf_ids == leaf)
        leaf_exclusions = np.flatnonzero(excluded_leaves == leaf)
        chunk_size = max(SCORES_PER_CHUNK // len(members), 16)
        for rows in (
            query_rows[start : start + chunk_size]
            for start in range(0, len(query_rows), chunk_size)
        ):
            chunk_exclusions = leaf_exclusions[
                np.isin(excluded_rows[leaf_exclusions], rows)
            ]
            excluded_idx = rows.searchsorted(
                excluded_rows[chunk_exclusions]
            ), members.searchsorted(excluded_candidates[chunk_exclusions])
            matches = _score_candidates(
                queries[rows], top_k.bars[rows], vectors[members], excluded_idx, k
            )
            top_k.admit(rows[matches[0]], ids[members[matches[1]]], matches[2])
            top_k.n_scored += len(rows) * len(members)

    first_leaf = np.full(len(queries), -1)
    no_threshold_rows = np.flatnonzero(top_k.bars == -np.inf)
    first_leaf[no_threshold_rows] = tree.most_promising(queries[no_threshold_rows])
    for leaf in np.unique(first_leaf[no_threshold_rows]):
        score_leaf(leaf, np.flatnonzero(first_leaf == leaf))
    for leaf, rows, _ in tree.open_leaves(
        queries, top_k.bars, probes["optimism"].to_numpy()
    ):
        score_leaf(leaf, rows[first_leaf[rows] != leaf])
    return top_k


def _score_candidates(
    queries: np.ndarray,
    bars: np.ndarray,
    vectors: np.ndarray,
    excluded_idx: tuple,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, column and score of each potential top-k match. ``vectors`` must be in id order."""
    approx_scores = queries @ vectors.T
    tolerance = SCORE_MARGIN * np.abs(queries) @ np.abs(vectors).max(0)
    # Zero queries and duplicate vectors cause many ties; break them here to keep the shortlist small.
    approx_scores[~queries.any(1)] = np.arange(len(vectors), 0, -1)
    approx_scores[
        :,
        _count_prior_duplicates(vectors)
        >= k + np.bincount(excluded_idx[0], minlength=1).max(),
    ] = -np.inf
    approx_scores[excluded_idx] = -np.inf
    rows, columns = _shortlist_candidates(approx_scores, bars, tolerance, k)
    # Matmul may round identical vectors differently, so rescore the shortlist with an ordered sum.
    return (
        rows,
        columns,
        np.add.accumulate(queries[rows] * vectors[columns], axis=1)[:, -1] + 0.0,
    )


def _shortlist_candidates(
    scores: np.ndarray, bars: np.ndarray, tolerance: np.ndarray, k: int
) -> tuple:
    """Return indices of scores within ``tolerance`` of both the threshold and the row's top ``k``."""
    cutoffs = np.maximum(bars - tolerance, np.finfo(float).min)
    oversized_rows = np.flatnonzero(
        np.count_nonzero(scores >= cutoffs[:, None], axis=1) > 2 * k
    )
    if len(oversized_rows):
        kth_scores = np.partition(scores[oversized_rows], -k, axis=1)[:, -k]
        cutoffs[oversized_rows] = np.maximum(
            cutoffs[oversized_rows], kth_scores - tolerance[oversized_rows]
        )
    return np.divmod(np.flatnonzero(scores >= cutoffs[:, None]), scores.shape[1])


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count, for each row, the earlier rows that are identical to it."""
    order = np.lexsort(vectors.T)
    positions = np.arange(len(vectors))
    is_group_start = np.append(True, (vectors[order[1:]] != vectors[order[:-1]]).any(1))
    return (positions - np.maximum.accumulate(positions * is_group_start))[
        np.argsort(order)
    ]
