"""Exact substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference. It is partitioned into blocks that each fit in one task and
are indexed with a suffix array. Text is greedily factorized into its longest matches elsewhere in
the block. A factor of at least ``window`` words is a duplicate. A window that crosses the boundary
between two factors may also be a duplicate, so those windows are checked separately.

Factorizing all text against all blocks would be quadratic, so blocks are partitioned by content. A
window's anchor is its minimizer (the short n-gram with the lowest hash), and a passage is a run of
consecutive windows with the same anchor. Identical windows have the same anchor, so a passage can
only match within its anchor's block, and cannot match at all if the anchor is unique. Anchor hashes
are only used for partitioning; matching compares the words.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    md5,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
)

from factorloom.functions.draws import hash_bucket
from factorloom.llm import ragged
from factorloom.llm.columns import select_id_and_text, row_hash
from factorloom.llm.suffixes import SuffixArray
from factorloom.llm.words import TokenizedTexts, slice_batches, window_hashes
from factorloom.llm.workspace import Workspace
from factorloom.session import get_parallelism

_ANCHOR_WORDS = 8
_KEY_DDL = "key struct<doc_id: long, row_hash: long>"


def remove_repeated_substrings(
    docs: DataFrame, window: int = 35, words_per_block: int = 200_000, crowd: int = 256
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Returns each row's ``doc_id, n_words, n_removed``, the removed ``spans`` (word offsets, end
    exclusive) and ``text``, the remaining words joined by spaces. All occurrences are removed, so no
    tie-breaking is needed. This also applies to duplicate rows and to repeats within one text. A null
    text has no words, a text shorter than the window keeps all its words, and long texts are not
    truncated. Null and duplicate ids are preserved. Empty input returns no rows. Other columns are
    ignored.

    An anchor with more than ``crowd`` passages is treated as skewed and partitioned by window instead,
    to avoid oversized blocks. Neither ``crowd`` nor ``words_per_block`` affects the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    key = struct("doc_id", row_hash().alias("row_hash")).alias("key")
    texts = select_id_and_text(docs).select(key, "text")
    with Workspace(docs.sparkSession) as workspace:
        candidates = _find_repeated_anchors(texts, window, crowd, workspace)
        passage_ddl = f"{_KEY_DDL}, start int, n_words int, anchor long, crowded boolean, passage string"
        passages = workspace.save(
            texts.join(candidates, "key").mapInArrow(_extract_passages, passage_ddl),
            candidates,
        )

        spans = _factorize_in_blocks(
            passages.filter("NOT crowded"), window, words_per_block
        )
        spans = spans.unionByName(
            _match_skewed_anchors(passages.filter("crowded"), window, workspace)
        )
        spans_agg = collect_set(struct("start", "end")).alias("spans")
        spans = workspace.result(spans.groupBy("key").agg(spans_agg))
    output_ddl = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
    return texts.join(spans, "key", "left").mapInArrow(
        _remove, f"{output_ddl}, text string"
    )


def find_duplicate_spans(
    passages: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize each passage against its block and return the start and end of its duplicate span.

    A passage is shorter than two windows, so its duplicate windows all overlap and form one span.
    A passage with no duplicates has ``end <= start``.
    """
    index = SuffixArray(passages.ids, passages.bounds, depth=int(passages.counts.max()))
    match_lengths = index.longest_elsewhere()
    offsets = passages.bounds[:-1]
    sizes = passages.counts
    span_starts = sizes.copy()
    span_ends = np.zeros_like(sizes)

    def extend_spans(
        passage_idx: np.ndarray, pos: np.ndarray, length: np.ndarray
    ) -> None:
        is_duplicate = length >= window
        np.minimum.at(span_starts, passage_idx[is_duplicate], pos[is_duplicate])
        np.maximum.at(
            span_ends, passage_idx[is_duplicate], (pos + length)[is_duplicate]
        )

    passage_idx, pos = np.arange(len(sizes)), np.zeros_like(sizes)
    while len(passage_idx):
        length = np.maximum(match_lengths[offsets[passage_idx] + pos], 1)
        extend_spans(passage_idx, pos, length)
        # A longer match may start inside a greedy factor and extend past its end.
        boundary = pos + length
        first_crossing = np.maximum(pos, boundary - window) + 1
        n_crossing = np.maximum(
            np.minimum(boundary, sizes[passage_idx] - window + 1) - first_crossing, 0
        )
        parent_idx = np.repeat(passage_idx, n_crossing)
        crossing_pos = ragged.concat_ranges(first_crossing, n_crossing)
        extend_spans(
            parent_idx, crossing_pos, match_lengths[offsets[parent_idx] + crossing_pos]
        )

        has_window_left = boundary + window <= sizes[passage_idx]
        passage_idx, pos = passage_idx[has_window_left], boundary[has_window_left]
    return span_starts, span_ends


def _find_repeated_anchors(
    texts: DataFrame, window: int, crowd: int, workspace: Workspace
) -> DataFrame:
    """Return each text's ``places``: the locations of passages whose anchor occurs more than once."""

    def locate_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_anchor_passages(batch, window) for batch in slice_batches(batches)
        )

    raw_locations = texts.mapInArrow(
        locate_passages, f"{_KEY_DDL}, start int, n_words int, anchor long, uses int"
    )
    locations = workspace.save(raw_locations)
    anchor_counts = (
        locations.groupBy("anchor").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    repeated_anchors = workspace.save(
        anchor_counts.select("anchor", (col("uses") > crowd).alias("crowded"))
    )
    locations_agg = sort_array(
        collect_set(struct("start", "n_words", "anchor", "crowded"))
    )
    candidates = (
        locations.join(repeated_anchors, "anchor")
        .groupBy("key")
        .agg(locations_agg.alias("places"))
    )
    return workspace.save(candidates, replacing=locations)


def _build_anchor_passages(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts.of(batch["text"])
    anchor_words = min(_ANCHOR_WORDS, window)
    hashes = window_hashes(words.hashes(), anchor_words)
    n_candidates = window - anchor_words + 1

    # Pack the position into the low 32 bits, so the sliding minimum also yields the argmin.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, n_candidates - width):
        minima[:-step], width = np.minimum(minima[:-step], minima[step:]), width + step

    n_windows = np.maximum(words.counts - window + 1, 0)
    text_idx = ragged.owners(n_windows)
    starts = ragged.concat_ranges(words.bounds[:-1], n_windows)
    anchor_pos = minima[starts].astype(np.uint32)
    anchors = hashes[anchor_pos]
    # Periodic text can keep the same anchor indefinitely, so split long runs into bounded chunks.
    run_starts, run_lengths = ragged.runs(text_idx, anchors)
    chunk_idx = (
        ragged.concat_ranges(np.zeros_like(run_starts), run_lengths) // n_candidates
    )
    run_starts, run_lengths = ragged.runs(text_idx, anchors, chunk_idx)
    has_repeated_anchor = (
        anchor_pos[run_starts] != anchor_pos[run_starts + run_lengths - 1]
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(text_idx[run_starts]),
            "start": (starts[run_starts] - words.bounds[text_idx[run_starts]]).astype(
                np.int32
            ),
            "n_words": (run_lengths + window - 1).astype(np.int32),
            "anchor": anchors[run_starts].view(np.int64),
            "uses": has_repeated_anchor.astype(np.int32) + 1,
        }
    )


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode ``places`` into one row per passage and add the passage text."""
    for batch in slice_batches(batches):
        words, locations = TokenizedTexts.of(batch["text"]), batch["places"].flatten()
        text_idx = ragged.owners(pc.list_value_length(batch["places"]).to_numpy())
        starts, sizes = (
            locations.field(name).to_numpy() for name in ("start", "n_words")
        )
        passages = words.joined(
            ragged.concat_ranges(words.bounds[text_idx] + starts, sizes), sizes
        )
        rows = pa.RecordBatch.from_struct_array(locations).append_column(
            "passage", passages
        )
        yield rows.add_column(0, "key", batch["key"].take(text_idx))


def _factorize_in_blocks(
    passages: DataFrame, window: int, words_per_block: int
) -> DataFrame:
    def factorize_block(block: pa.Table) -> pa.Table:
        span_starts, span_ends = find_duplicate_spans(
            TokenizedTexts.of(block["passage"]), window
        )
        offsets = block["start"].to_numpy()
        spans = pa.table(
            {
                "key": block["key"],
                "start": offsets + span_starts,
                "end": offsets + span_ends,
            }
        )
        return spans.filter(span_starts < span_ends)

    n_words = passages.agg(F.sum("n_words")).first()[0] or 0
    n_blocks = max(
        math.ceil(n_words / words_per_block), get_parallelism(passages.sparkSession)
    )
    blocks = passages.select(
        "key", "start", "passage", hash_bucket(n_blocks, "anchor").alias("block")
    )
    return blocks.groupBy("block").applyInArrow(
        factorize_block, f"{_KEY_DDL}, start long, end long"
    )


def _match_skewed_anchors(
    passages: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Find duplicate spans in passages with skewed anchors by counting window digests."""
    passages = passages.withColumn("variant", unhex(sha2("passage", 256)))
    distinct_passages = passages.groupBy("variant", "passage").agg(
        count("*").alias("copies")
    )
    windows = (
        distinct_passages.select(
            "variant", "copies", split("passage", " ").alias("words")
        )
        .withColumn("at", explode(sequence(lit(0), size("words") - window)))
        .withColumn("window", concat_ws(" ", F.slice("words", col("at") + 1, window)))
        .select("variant", "copies", "at", unhex(md5("window")).alias("window"))
    )
    windows = workspace.save(windows)
    window_counts = windows.groupBy("window").agg(F.sum("copies").alias("copies"))
    duplicate_windows = workspace.save(
        window_counts.filter("copies > 1").select("window")
    )
    bounds_aggs = F.min("at").alias("first"), (F.max("at") + window).alias("last")
    span_bounds = (
        windows.join(duplicate_windows, "window").groupBy("variant").agg(*bounds_aggs)
    )
    spans = passages.join(workspace.save(span_bounds, replacing=windows), "variant")
    return spans.selectExpr(
        "key", "bigint(start + first) AS start", "bigint(start + last) AS end"
    )


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, spans = TokenizedTexts.of(batch["text"]), batch["spans"].flatten()
        n_spans = pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
        starts, ends = (spans.field(name).to_numpy() for name in ("start", "end"))
        is_removed = np.zeros(len(words.ids), bool)
        is_removed[
            ragged.concat_ranges(
                np.repeat(words.bounds[:-1], n_spans) + starts, ends - starts
            )
        ] = True
        n_removed = ragged.segment_sums(is_removed, words.bounds)

        text_idx = ragged.owners(words.counts)
        run_starts, run_lengths = ragged.runs(text_idx, is_removed)
        run_starts, run_lengths = (
            run_starts[is_removed[run_starts]],
            run_lengths[is_removed[run_starts]],
        )
        starts = run_starts - words.bounds[text_idx[run_starts]]
        merged_spans = pa.StructArray.from_arrays(
            [starts, starts + run_lengths], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_words": words.counts,
                "n_removed": n_removed,
                "spans": pa.ListArray.from_arrays(
                    np.searchsorted(run_starts, words.bounds), merged_spans
                ),
                "text": words.joined(
                    np.flatnonzero(~is_removed), words.counts - n_removed
                ),
            }
        )
