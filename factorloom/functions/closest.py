"""Find the most similar liked item for each recommendation, for the users in a single task."""

import numpy as np
import pyarrow as pa

from factorloom.functions.arrays import to_matrix

# ``cost`` is the negated cosine similarity, so structs sort by best match, then by lowest id.
EXPLANATION_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "item_id": pa.int64(),
        "cost": pa.float64(),
        "reason": pa.int64(),
    }
)
COMPARISONS_PER_BATCH = 2**15


def closest_liked(pairs: pa.Table, units: pa.Table) -> pa.Table:
    """Return the same user's most similar liked item for each recommendation in ``pairs``.

    Rows flagged ``offered`` are recommendations and the rest are liked items. ``units`` holds the
    unit-normalized item vectors. Pairs whose item has no vector are ignored.
    """
    item_index = pa.table({"item_id": units["item_id"], "row": np.arange(len(units))})
    pairs = pairs.join(item_index, "item_id", join_type="inner", use_threads=False)
    pairs = pairs.sort_by([("user_id", "ascending"), ("item_id", "ascending")])
    user_ids, item_ids, vector_rows, is_recommended = (
        pairs[name].to_numpy() for name in ("user_id", "item_id", "row", "offered")
    )
    rec_idx, liked_idx = np.flatnonzero(is_recommended), np.flatnonzero(~is_recommended)
    starts, ends = (
        user_ids[liked_idx].searchsorted(user_ids[rec_idx], side)
        for side in ("left", "right")
    )
    rec_idx, starts, sizes = (
        column[ends > starts] for column in (rec_idx, starts, ends - starts)
    )
    if not len(rec_idx):
        return EXPLANATION_SCHEMA.empty_table()

    vectors = to_matrix(units["unit"])
    similarities = []
    reason_ids = []
    splits = np.flatnonzero(np.diff(np.cumsum(sizes) // COMPARISONS_PER_BATCH)) + 1
    for batch_recs, batch_starts, batch_sizes in zip(
        *(np.split(column, splits) for column in (rec_idx, starts, sizes))
    ):
        batch_likes = liked_idx[batch_starts[0] : batch_starts[-1] + batch_sizes[-1]]
        similarity, best_idx = _best(
            vectors[vector_rows[batch_recs]],
            vectors[vector_rows[batch_likes]],
            batch_starts - batch_starts[0],
            batch_sizes,
        )
        similarities.append(similarity)
        reason_ids.append(item_ids[batch_likes[best_idx]])
    match_columns = -np.concatenate(similarities), np.concatenate(reason_ids)
    return pa.table(
        [user_ids[rec_idx], item_ids[rec_idx], *match_columns],
        schema=EXPLANATION_SCHEMA,
    )


def _best(
    rec_vectors: np.ndarray,
    liked_vectors: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each recommendation's maximum dot product over its slice of ``liked_vectors``.

    Also returns the first row that attains each maximum.
    """
    offsets = np.cumsum(sizes) - sizes
    rows = np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)
    # Avoid matmul, which may round identical vectors differently and so break their tie.
    scores = sum(
        x.repeat(sizes) * y.take(rows) for x, y in zip(rec_vectors.T, liked_vectors.T)
    )
    max_scores = np.fmax.reduceat(scores, offsets)
    max_idx = np.flatnonzero(
        (scores == max_scores.repeat(sizes)) | np.isnan(max_scores).repeat(sizes)
    )
    return max_scores, rows[max_idx[max_idx.searchsorted(offsets)]]
