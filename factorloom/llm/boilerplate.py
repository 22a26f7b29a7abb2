"""Extract the main text of web pages by removing boilerplate repeated across a host.

The token streams of a host's pages are concatenated and indexed in a suffix array, which groups
identical shingles of ``SHINGLE_TOKENS`` tokens. Shingles that occur on enough of the host's pages
form its template, and the blocks they cover are removed. Repetition cannot detect user comments,
one-off ads or the menu of a single-page host, so the remaining blocks are filtered by their markup.

Large hosts are split into shards. A shingle on a given fraction of a host's pages reaches that
fraction in at least one shard, so each shard's suffix array generates candidates, which are then
counted over the whole host. The result does not depend on how a host is sharded.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    sequence,
    xxhash64,
)

from factorloom.functions.draws import hash_bucket
from factorloom.llm import ragged
from factorloom.llm.columns import sanitize_text
from factorloom.llm.html_blocks import ARTICLE, UNMARKED, extract_blocks
from factorloom.llm.suffixes import SuffixArray
from factorloom.llm.words import TokenizedTexts, slice_batches, window_hashes
from factorloom.sources.storage import materialize

SHINGLE_TOKENS = 8

# Sentinel token appended to each block. Block whitespace is normalized, so no word can equal it.
_BLOCK_SEPARATOR = "\u2029"
_HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_HTML_BYTES_PER_SHARD = 32 * 2**20
_SHARD_KEYS = ["host", "n_shards", "shard"]


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying repeated text as part of a host's template.

    A block is template if a ``coverage`` fraction of its words lies in shingles that occur on a
    ``share`` fraction of the host's pages, and on at least two. Articles quote and copy each other,
    so article text must occur on ``article_share`` of the distinct pages, and on at least
    ``article_pages`` of them.
    """

    share: float = 0.02
    coverage: float = 0.8
    article_share: float = 0.8
    article_pages: int = 5


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    pages_per_shard: int = 400,
) -> DataFrame:
    """Return ``page_id, url, text`` and removed-word counts for each ``page_id, url, html`` row.

    ``n_template_words`` counts words removed as repeated, and ``n_marked_words`` those removed based
    on markup alone. Blocks are joined in page order by blank lines. An article shared with only a
    few other pages is kept, so copied pages and duplicate rows each return their text.

    Null or empty html yields empty text, and long html is not truncated. A page whose url is null or
    has no host is processed on its own. Null and duplicate ids are passed through. Thresholds are
    inclusive. Empty input returns no rows. Other columns are ignored.
    """
    shards = (
        _parse_pages(_assign_shards(pages, pages_per_shard))
        .repartition(*_SHARD_KEYS)
        .groupBy(*_SHARD_KEYS)
    )

    def cogroup_with_shards(shingles: DataFrame):
        shard_ids = sequence(lit(0), col("n_shards") - 1)
        return shards.cogroup(
            shingles.withColumn("shard", explode(shard_ids)).groupBy(*_SHARD_KEYS)
        )

    counts_schema = "host string, n_shards int, run long, n_pages long"
    candidates = shards.applyInArrow(
        lambda shard: _find_candidate_shingles(shard, thresholds), counts_schema
    )
    shard_counts = cogroup_with_shards(
        candidates.drop("n_pages").distinct()
    ).applyInArrow(_count_candidate_shingles, counts_schema)
    host_counts = shard_counts.groupBy("host", "n_shards", "run").agg(
        F.sum("n_pages").alias("n_pages")
    )
    return cogroup_with_shards(host_counts).applyInArrow(
        lambda shard, counts: _extract_shard_text(shard, counts, thresholds),
        "page_id long, url string, text string, n_template_words long, n_marked_words long",
    )


def _assign_shards(pages: DataFrame, pages_per_shard: int) -> DataFrame:
    """Add each page's host and shard, plus host-level page counts for multi-shard hosts."""
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias("host"),
        sanitize_text("html").alias("html"),
    ).withColumn("version", xxhash64("html"))
    shards_by_count = count("*") / pages_per_shard
    html_bytes = F.sum(octet_length("html"))
    n_shards = ceil(greatest(shards_by_count, html_bytes / _HTML_BYTES_PER_SHARD)).cast(
        "int"
    )
    page_counts = count("*").alias("host_pages"), count_distinct("version").alias(
        "n_distinct"
    )
    host_stats = pages.groupBy("host").agg(*page_counts, n_shards.alias("n_shards"))
    joined = pages.join(materialize(host_stats.filter("n_shards > 1")), "host", "left")
    joined = joined.withColumn("n_shards", coalesce("n_shards", lit(1)))
    return joined.withColumn(
        "shard", hash_bucket(col("n_shards"), "page_id", "url", "html")
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its block texts and zones, so the raw HTML is not shuffled."""

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            parsed = [extract_blocks(page) for page in batch["html"].to_pylist()]
            texts = pa.array(
                [[text for text, _ in page] for page in parsed], pa.list_(pa.string())
            )
            zones = pa.array(
                [[zone for _, zone in page] for page in parsed], pa.list_(pa.int8())
            )
            passthrough = batch.drop_columns("html")
            yield passthrough.append_column("blocks", texts).append_column(
                "zones", zones
            )

    passthrough_schema = pages.drop("html").schema.toNullable().toDDL()
    return pages.mapInArrow(
        parse_batches,
        f"{passthrough_schema}, blocks array<string>, zones array<tinyint>",
    )


class _TokenStreams:
    """The concatenated token streams of a shard's pages."""

    def __init__(self, shard: pa.Table):
        blocks = shard["blocks"].combine_chunks()
        self.blocks = blocks.flatten()
        self.page_blocks = ragged.lengths_to_bounds(
            pc.list_value_length(blocks).to_numpy()
        )
        self.tokens = TokenizedTexts.of(
            pc.binary_join_element_wise(self.blocks, _BLOCK_SEPARATOR, " ")
        )
        self._page_tokens = self.tokens.bounds[self.page_blocks]
        self._page = ragged.owners(np.diff(self._page_tokens))

    def pages_sharing(self) -> np.ndarray:
        """For each position, count the shard's pages that contain the shingle starting there."""
        groups = SuffixArray(self.tokens.ids, self._page_tokens, SHINGLE_TOKENS).groups(
            SHINGLE_TOKENS
        )
        return self.count_pages(np.arange(len(groups)), groups, len(groups))[groups]

    def count_pages(
        self, positions: np.ndarray, groups: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Count the distinct pages in each group of positions."""
        group_page_keys = np.sort(groups << 32 | self._page[positions])
        return np.bincount(
            group_page_keys[ragged.is_run_start(group_page_keys)] >> 32,
            minlength=n_groups,
        )

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each full shingle and the hash that identifies it across shards."""
        n_shingles = np.maximum(np.diff(self._page_tokens) - SHINGLE_TOKENS + 1, 0)
        starts = ragged.concat_ranges(self._page_tokens[:-1], n_shingles)
        return starts, window_hashes(self.tokens.hashes(), SHINGLE_TOKENS)[starts].view(
            np.int64
        )

    def find(self, target_hashes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each matching shingle and its index in ``target_hashes``."""
        starts, hashes = self.runs()
        indices = (
            pc.index_in(hashes, target_hashes).fill_null(-1).to_numpy().astype(np.int64)
        )
        return starts[indices >= 0], indices[indices >= 0]


def _is_partial_host(shard: pa.Table) -> bool:
    return (
        len(shard) > 0
        and shard["n_shards"][0].as_py() > 1
        and shard["host"][0].as_py() != ""
    )


def _build_shingle_counts(shard: pa.Table, shingles=(), n_pages=()) -> pa.Table:
    table = shard.select(["host", "n_shards"]).take(np.zeros(len(shingles), np.int64))
    table = table.append_column("run", pa.array(shingles, pa.int64()))
    return table.append_column("n_pages", pa.array(n_pages, pa.int64()))


def _find_candidate_shingles(
    shard: pa.Table, thresholds: TemplateThresholds
) -> pa.Table:
    if not _is_partial_host(shard):
        return _build_shingle_counts(shard)
    streams = _TokenStreams(shard)
    starts, hashes = streams.runs()
    n_pages = streams.pages_sharing()[starts]
    is_frequent = n_pages / len(shard) >= thresholds.share
    shingles, first_indices = np.unique(hashes[is_frequent], return_index=True)
    return _build_shingle_counts(shard, shingles, n_pages[is_frequent][first_indices])


def _count_candidate_shingles(shard: pa.Table, nominated: pa.Table) -> pa.Table:
    if not len(shard) or not len(nominated):
        return _build_shingle_counts(shard)
    streams = _TokenStreams(shard)
    n_pages = streams.count_pages(*streams.find(nominated["run"]), len(nominated))
    return _build_shingle_counts(
        shard, nominated["run"].to_numpy()[n_pages > 0], n_pages[n_pages > 0]
    )


def _extract_shard_text(
    shard: pa.Table, host_counts: pa.Table, thresholds: TemplateThresholds
) -> pa.Table:
    streams = _TokenStreams(shard)
    shingle_freq = np.zeros(len(streams.tokens.ids), np.int64)
    host_pages = 1
    n_distinct = 1
    if _is_partial_host(shard):
        starts, indices = streams.find(host_counts["run"])
        shingle_freq[starts] = host_counts["n_pages"].to_numpy()[indices]
        host_pages = shard["host_pages"][0].as_py()
        n_distinct = shard["n_distinct"][0].as_py()
    elif len(shard) and shard["host"][0].as_py():
        shingle_freq = streams.pages_sharing()
        host_pages = len(shard)
        n_distinct = len(shard["version"].unique())
    shingle_freq[
        (shingle_freq < 2) | (shingle_freq / host_pages < thresholds.share)
    ] = 0

    n_words = streams.tokens.counts - 1
    block_freq = _block_page_frequency(
        shingle_freq, streams.tokens.bounds[:-1], n_words, thresholds.coverage
    )
    zones = shard["zones"].combine_chunks().flatten().to_numpy()
    page_idx = ragged.owners(np.diff(streams.page_blocks))
    has_article = ragged.segment_sums(zones == ARTICLE, streams.page_blocks) > 0
    is_eligible = zones == np.where(has_article, ARTICLE, UNMARKED)[page_idx]

    # An unmarked page with no unique long block is a copy; treat its rarest text as the article.
    is_long = is_eligible & (n_words >= SHINGLE_TOKENS)
    n_copies = np.where(
        ragged.segment_sums(is_long, streams.page_blocks) > 0, host_pages, 0
    )
    np.minimum.at(n_copies, page_idx[is_long], block_freq[is_long])
    in_article = is_eligible & (
        has_article[page_idx] | (block_freq <= n_copies[page_idx])
    )
    min_distinct_pages = block_freq - (host_pages - n_distinct)
    is_sitewide = min_distinct_pages / n_distinct >= thresholds.article_share
    is_sitewide &= min_distinct_pages >= thresholds.article_pages
    is_template = np.where(in_article, is_sitewide, block_freq > 0)

    is_content = ~is_template & is_eligible
    content_bounds = ragged.lengths_to_bounds(is_content)[streams.page_blocks]
    content_blocks = pa.ListArray.from_arrays(
        content_bounds, streams.blocks.filter(is_content)
    )
    return pa.table(
        {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": pc.binary_join(content_blocks, "\n\n"),
            "n_template_words": ragged.segment_sums(
                n_words * is_template, streams.page_blocks
            ),
            "n_marked_words": ragged.segment_sums(
                n_words * ~(is_template | is_content), streams.page_blocks
            ),
        }
    )


def _block_page_frequency(
    shingle_freq: np.ndarray, starts: np.ndarray, n_words: np.ndarray, coverage: float
) -> np.ndarray:
    """Return, per block, the highest page frequency reached by ``coverage`` of its words.

    A word's page frequency is the maximum over the shingles that contain it.
    """
    token_freq = shingle_freq.copy()
    for offset in range(1, SHINGLE_TOKENS):
        np.maximum(token_freq[offset:], shingle_freq[:-offset], out=token_freq[offset:])
    sorted_keys = np.sort(
        ragged.owners(n_words) << 40 | token_freq[ragged.concat_ranges(starts, n_words)]
    )
    n_required = np.maximum(np.ceil(coverage * n_words - 1e-9).astype(np.int64), 1)
    return sorted_keys[ragged.lengths_to_bounds(n_words)[1:] - n_required] & (2**40 - 1)
