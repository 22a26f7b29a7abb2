"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

Exact duplicates are merged first. Each distinct text then gets a signature by consistent weighted
sampling, and texts that match on an entire LSH band become candidate pairs. A pair is linked by an
edge if its exact weighted Jaccard similarity meets the threshold. Clusters are the connected
components of the resulting graph.

A text in a group of near-duplicates gets two vectors: the original, and one with capped IDF so that
the size of the group does not amplify small edits. Two texts are linked if either version is
similar.

To avoid all-pairs comparison within a bucket, each member (follower) is first compared with the
bucket's leader, the text with the lowest rarity. This connects most of a group of duplicates. Only
followers left outside the leader's cluster are compared with the others, and only when an upper
bound derived from the leader comparisons allows a match. The clusters are identical to those from
verifying every candidate pair.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    struct,
)

from factorloom.functions.arrays import to_list_array
from factorloom.llm.columns import wrap_in_struct, select_id_and_text, text_digest
from factorloom.llm.components import find_connected_components
from factorloom.llm.salting import SkewedKeys
from factorloom.llm.tfidf import shingle_vectors
from factorloom.llm.weighted_minhash import WeightedSampler
from factorloom.llm.words import window_hashes
from factorloom.llm.workspace import Workspace
from factorloom.operators.graph import remap_values
from factorloom.operators.ordered import with_running_aggregates

# Ensures that a similarity equal to the threshold matches despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9
_FOLLOWERS_PER_BLOCK = 256
# Shingles in ascending order, and their weights.
_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Texts are compared on shingles of ``width`` lowercase words and match when their similarity is
    at least ``threshold``. A pair with similarity ``s`` becomes a candidate with probability
    ``1 - (1 - s^band_size)^n_bands``. By default this is 0.998 at the threshold and higher above it.
    """

    threshold: float = 0.8
    width: int = 5
    n_bands: int = 21
    band_size: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 1 <= self.n_bands <= 64):
            raise ValueError(
                "threshold must lie in (0, 1] and n_bands between 1 and 64"
            )
        if min(self.width, self.band_size) < 1:
            raise ValueError("width and band_size must be at least 1")

    def is_reached(self, overlap: Column, total_weight: Column) -> Column:
        """Return whether a pair meets the threshold, given its overlap and combined weight."""
        return overlap >= (self.threshold - _ROUNDING_TOLERANCE) * (
            total_weight - overlap
        )


def find_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns one row per input row with ``doc_id``, ``class_id`` (the smallest id in the cluster) and
    ``class_size`` (the cluster's row count).

    Document frequencies are computed over distinct texts, so exact duplicates do not affect the
    weights. A text shorter than one shingle matches texts with the same words, and all null, empty
    and blank texts form one cluster. Long texts are not truncated. The threshold is inclusive.
    Duplicate rows and null ids are preserved, and a cluster with only null ids has a null id. Empty
    input returns no rows. Other columns are ignored. ``shard_bytes`` controls task size and does
    not affect the result.
    """
    doc_digests = docs.select(col("doc_id").cast("long"), text_digest().alias("digest"))
    clusters = _cluster_by_digest(docs, config, shard_bytes)
    return doc_digests.join(clusters, "digest").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, with all its columns.

    If different texts share that id, the one with the smallest digest is kept.
    """
    clusters = _cluster_by_digest(docs, config, shard_bytes)
    join_key = struct(
        col("doc_id").cast("long").alias("class_id"), text_digest().alias("digest")
    )
    canonical_keys = clusters.filter("is_first").select(
        struct("class_id", "digest").alias("key")
    )
    return (
        wrap_in_struct(docs, key=join_key)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key")
        .select("row.*")
    )


def _cluster_by_digest(
    docs: DataFrame, config: SimilarityConfig, shard_bytes: int
) -> DataFrame:
    distinct_texts = (
        select_id_and_text(docs)
        .groupBy(text_digest())
        .agg(first("text"), F.min("doc_id"), count("*"))
        .toDF("digest", "text", "doc_id", "n")
        .withColumns(
            {"node": monotonically_increasing_id(), "n_bytes": octet_length("text")}
        )
    )
    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.save(distinct_texts)
        # A text's similarity to any other is at most the fraction of its weight in shared shingles.
        min_shared = config.threshold - _ROUNDING_TOLERANCE
        vectors = shingle_vectors(
            texts, config.width, min_shared, workspace, shard_bytes
        )
        members = remap_values(
            texts.drop("text"), "node", _cluster_vectors(vectors, config, workspace)
        )
        members = workspace.save(members, replacing=texts)

        canonical_doc = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias(
            "first"
        )
        clusters = workspace.save(
            members.groupBy("node").agg(canonical_doc, F.sum("n").alias("class_size"))
        )
        assignments = members.join(clusters, "node").selectExpr(
            "digest",
            "first.doc_id AS class_id",
            "class_size",
            "first.digest = digest AS is_first",
        )
        return workspace.result(assignments)


def _cluster_vectors(
    vectors: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return an ``(old, new)`` mapping from node ids to connected component ids."""
    is_similar = config.is_reached(col("overlap"), col("a_total") + col("b_total"))
    buckets = workspace.save(_assign_lsh_buckets(vectors, config))
    leader_node = F.min(struct("rarity", "node"))["node"].alias("b")
    leaders = buckets.groupBy("band", "key").agg(leader_node, count("*").alias("size"))
    followers = (
        buckets.join(workspace.save(leaders.filter("size > 1")), ["band", "key"])
        .filter("node != b")
        .groupBy(col("node").alias("a"), "b")
        .agg(bit_or(expr("shiftleft(1L, band)")).alias("bands"))
    )
    followers = _compute_pair_overlaps(
        workspace.save(followers, replacing=buckets), vectors, workspace
    )
    edge_exprs = [f"{_text_node_sql(side)} AS {side}" for side in "ab"]
    edges = followers.filter(is_similar).selectExpr(*edge_exprs)
    components = find_connected_components(edges, workspace)
    unresolved_pairs = workspace.save(
        _find_unresolved_pairs(followers, components, config, workspace)
    )
    if unresolved_pairs.isEmpty():
        return components
    extra_edges = (
        _compute_pair_overlaps(unresolved_pairs, vectors, workspace)
        .filter(is_similar)
        .selectExpr(*edge_exprs)
    )
    return find_connected_components(edges.union(extra_edges), workspace)


def _text_node_sql(node_col: str) -> str:
    """Return a SQL expression that maps a vector's node id to its text's node id.

    An IDF-capped vector uses the bitwise complement of the text's node id.
    """
    return f"greatest({node_col}, ~{node_col})"


def _assign_lsh_buckets(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per node and band, where ``key`` is a hash of the band's MinHash samples."""
    band_size = config.band_size
    n_samples = config.n_bands * config.band_size

    def compute_band_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sampler = None
        for batch in batches:
            sampler = sampler or WeightedSampler(n_samples, config.seed)
            samples = []
            # Shingles unique to a text never match, so one can represent their combined weight.
            private_shingles = zip(
                batch["private_shingle"].to_numpy(), batch["private"].to_numpy()
            )
            for (shingles, weights), (shingle, weight) in zip(
                _iter_vectors(batch), private_shingles
            ):
                if weight:
                    shingles = np.append(shingles, shingle)
                    weights = np.append(weights, weight)
                samples.append(sampler.sample(shingles, weights))
            keys = window_hashes(np.concatenate(samples), band_size)[::band_size].view(
                np.int64
            )
            # Complement the keys of IDF-capped vectors so they only share buckets with each other.
            keys = to_list_array(
                keys.reshape(len(batch), -1) ^ batch["node"].to_numpy()[:, None] >> 63
            )
            yield batch.select(["node", "rarity"]).append_column("keys", keys)

    band_keys = vectors.mapInArrow(
        compute_band_keys, "node long, rarity double, keys array<long>"
    )
    return band_keys.select("node", "rarity", posexplode("keys").alias("band", "key"))


def _compute_pair_overlaps(
    pairs: DataFrame, vectors: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add the weighted ``overlap`` of nodes ``a`` and ``b``, and their shared and total weights."""
    skewed_keys = SkewedKeys(pairs.select(explode(array("a", "b"))), workspace)
    for side, other_side in ("ab", "ba"):
        fields = (
            col(name).alias(f"{side}_{name}")
            for name in ("shingles", "weights", "shared")
        )
        total = (col("shared") + col("private")).alias(f"{side}_total")
        side_vectors = vectors.select(col("node").alias(side), *fields, total)
        pairs = skewed_keys.join(pairs, side_vectors, [side], spread_by=other_side)
    array_cols = [f"{side}_{name}" for side in "ab" for name in ("shingles", "weights")]

    def compute_overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlaps = map(
                _weighted_overlap,
                _iter_vectors(batch, "a_"),
                _iter_vectors(batch, "b_"),
            )
            overlaps = pa.array(overlaps, pa.float64())
            yield batch.drop_columns(array_cols).append_column("overlap", overlaps)

    passthrough_ddl = pairs.drop(*array_cols).schema.toNullable().toDDL()
    return workspace.save(
        pairs.mapInArrow(compute_overlaps, f"{passthrough_ddl}, overlap double")
    )


def _find_unresolved_pairs(
    followers: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return pairs that share a bucket, are not yet in the same cluster, and could be similar.

    The overlap of two followers is at most the smaller of their overlaps with the leader plus the
    smaller of their remaining shared weights (``beyond``).
    """
    follower_stats = followers.selectExpr(
        *(
            "a AS node",
            "b AS leader",
            f"{_text_node_sql('a')} class",
            f"{_text_node_sql('b')} leader_class",
        ),
        *("bands", "overlap", "a_shared - overlap AS beyond", "a_total AS total"),
    )
    follower_stats = workspace.save(
        remap_values(
            remap_values(follower_stats, "class", components),
            "leader_class",
            components,
        )
    )
    max_overlap = least("x.overlap", "y.overlap") + least("x.beyond", "y.beyond")
    return (
        find_candidate_pairs(follower_stats, config, workspace)
        .filter(
            "x.bands & y.bands != 0 AND (y.class = y.leader_class OR x.class < y.class)"
        )
        .filter(config.is_reached(max_overlap, col("x.total") + col("y.total")))
        .selectExpr("x.node AS a", "y.node AS b")
        .distinct()
    )


def find_candidate_pairs(
    follower_stats: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Pair each follower ``x`` outside its leader's cluster with the followers ``y`` it may match.

    A match requires an overlap of at least a fixed fraction of the two total weights combined, so
    each side has a quota proportional to its total. If the ``overlap`` of ``x`` with the leader
    falls short of its quota, the ``beyond`` weight of ``y`` must exceed its own quota by at least
    that deficit. Each leader's followers are therefore split into blocks by descending surplus, and
    ``x`` probes only the leading blocks, often none.
    """
    relaxed_threshold = config.threshold - 2 * _ROUNDING_TOLERANCE
    quota = col("total") * (relaxed_threshold / (1 + relaxed_threshold))
    row_struct = struct("*").alias("facts")
    surplus = col("beyond") - quota
    deficit = quota - col("overlap")
    surpluses = follower_stats.select(
        "leader", "node", row_struct, surplus.alias("weight"), lit(1).alias("offers")
    )
    deficits = follower_stats.filter("class != leader_class").select(
        "leader", "node", row_struct, deficit, lit(0)
    )
    order_by = [desc("weight"), desc("offers"), "node"]
    ranked = with_running_aggregates(
        surpluses.union(deficits),
        ["leader"],
        order_by,
        workspace,
        n_offers=(F.sum, "offers"),
    )
    block = expr(f"(n_offers - 1) div {_FOLLOWERS_PER_BLOCK}").alias("block")
    ranked = workspace.save(
        ranked.filter("n_offers > 0").select("leader", block, "offers", "facts")
    )

    probed_block = explode(sequence(lit(0), "block")).alias("block")
    probes = ranked.filter("offers = 0").select(
        "leader", probed_block, col("facts").alias("x")
    )
    block_members = ranked.filter("offers = 1").select(
        "leader", "block", col("facts").alias("y")
    )
    skewed_keys = SkewedKeys(probes.select("leader", "block"), workspace)
    return skewed_keys.join(
        probes, block_members, ["leader", "block"], spread_by="x.node"
    )


def _iter_vectors(batch: pa.RecordBatch, prefix: str = "") -> Iterator[_SparseVector]:
    columns = batch[f"{prefix}shingles"], batch[f"{prefix}weights"]
    end_offsets = np.cumsum(columns[0].value_lengths().to_numpy())
    return zip(
        *(np.split(column.flatten().to_numpy(), end_offsets)[:-1] for column in columns)
    )


def _weighted_overlap(a: _SparseVector, b: _SparseVector) -> float:
    (a_shingles, a_weights), (b_shingles, b_weights) = a, b
    b_indices = np.searchsorted(b_shingles[:-1], a_shingles)
    return float(
        np.minimum(a_weights, b_weights[b_indices])
        @ (b_shingles[b_indices] == a_shingles)
    )
