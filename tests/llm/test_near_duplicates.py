import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median_high

import numpy as np
import pytest

from factorloom.llm import jobs, near_duplicates
from factorloom.llm.components import find_connected_components
from factorloom.llm.near_duplicates import SimilarityConfig
from factorloom.llm.weighted_minhash import WeightedSampler
from factorloom.llm.workspace import Workspace
from factorloom.sources.storage import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)


def brute_force_clusters(rows, threshold=0.8) -> Counter:
    """Compute the expected clusters by comparing all pairs of texts that share a shingle."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for text in {text or "" for _, text in rows}:
        words = split_words(text.lower())
        shingle_counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in shingle_counts[text]:
            inverted_index[shingle].append(text)
    median_doc_freqs = {
        text: median_high(len(inverted_index[x]) for x in shingles)
        for text, shingles in shingle_counts.items()
    }
    group_doc_freqs = {
        text: median for text, median in median_doc_freqs.items() if median >= 3
    }
    clusters = {text: {text} for text in shingle_counts}
    for min_doc_freqs in (dict.fromkeys(shingle_counts, 1), group_doc_freqs):
        totals, overlaps = Counter(), Counter()
        for shingle, texts in inverted_index.items():
            weights = {}
            for text in filter(min_doc_freqs.get, texts):
                idf = 1 + math.log(
                    (1 + len(shingle_counts))
                    / (1 + max(len(texts), min_doc_freqs[text]))
                )
                weights[text] = idf * shingle_counts[text][shingle]
            totals.update(weights)
            for a, b in combinations(weights, 2):
                overlaps[a, b] += min(weights[a], weights[b])
        for (a, b), overlap in overlaps.items():
            if overlap / (totals[a] + totals[b] - overlap) >= threshold - 1e-12:
                clusters.update(
                    dict.fromkeys(merged := clusters[a] | clusters[b], merged)
                )
    result = Counter()
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        result[
            doc_id, min(set(member_ids) - {None}, default=None), len(member_ids)
        ] += 1
    return result


def collect_clusters(spark, rows, *args) -> Counter:
    clusters_df = near_duplicates.find_duplicate_clusters(
        make_documents_df(spark, rows), *args
    )
    return Counter(map(tuple, clusters_df.collect()))


@pytest.mark.parametrize("n_features", [1, 30, 1500])
def test_minhash_collision_rate_approximates_weighted_jaccard(n_features):
    rng = np.random.default_rng(0)
    sampler = WeightedSampler(4000, seed=0)
    features = rng.integers(-(2**63), 2**63, n_features)
    a, b = rng.uniform(0.1, 20, (2, n_features))
    collision_rate = np.mean(
        sampler.sample(features, a) == sampler.sample(features[::-1], b[::-1])
    )
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03
    )


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        Counter(map(tuple, jobs.near_duplicate_classes(spark, sample_dir).collect()))
        == expected
    )


def test_large_group_of_similar_texts_matches_brute_force(spark):
    # Each text is an edit of an earlier one, so many join their cluster through a single edge.
    rng = random.Random(0)
    texts = [generate_text(0, 200)]
    for n in range(1, 150):
        texts.append(apply_random_edits(rng.choice(texts), n, rng.randint(1, 4)))
    rows = list(
        enumerate(
            texts
            + [
                f"{generate_text(0, 60)} {generate_text(n, 60)}"
                for n in range(1, 600, 2)
            ]
        )
    )
    expected = brute_force_clusters(rows)
    assert {cluster_id for doc_id, cluster_id, _ in expected if doc_id < 150} == {
        0,
        108,
        112,
    }
    assert (
        collect_clusters(spark, rows, SimilarityConfig(n_bands=8, band_size=1), 10_000)
        == expected
    )


def test_group_split_into_many_clusters_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [generate_text(0, 200)]
    for n in range(1, 150):
        texts.append(apply_random_edits(rng.choice(texts), n, rng.randint(1, 7)))
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows)
    assert 5 < len({cluster_id for _, cluster_id, _ in expected}) < 140
    assert (
        collect_clusters(spark, rows, SimilarityConfig(n_bands=8, band_size=1), 10_000)
        == expected
    )


def test_prunes_candidate_pairs_that_cannot_reach_threshold(spark):
    # Half of the nodes are outside the leader's cluster. Ten nodes inside it have enough weight
    # not shared with the leader (`beyond`) to be candidates for 100 of the outside nodes.
    node_stats_df = spark.range(20_000).selectExpr(
        *(
            "id AS node",
            "-1L AS leader",
            "if(id < 10000, id, -1) AS class",
            "-1L AS leader_class",
        ),
        "double(CASE WHEN id < 100 THEN 85 WHEN id < 10000 THEN 75 ELSE 90 END) AS overlap",
        "double(if(id >= 19990, 10, 0)) AS beyond",
        "100D AS total",
    )
    with Workspace(spark) as workspace:
        candidates_df = near_duplicates.find_candidate_pairs(
            node_stats_df, SimilarityConfig(), workspace
        )
        pairs = set(map(tuple, candidates_df.select("x.node", "y.node").collect()))
    assert pairs >= {(x, y) for x in range(100) for y in range(19_990, 20_000)}
    assert len(pairs) <= 100 * 256


def test_clusters_documents_sharing_common_or_rare_passage(spark):
    rows = [(n, f"{generate_text(0, 100)} {generate_text(n, 9)}") for n in range(1, 40)]
    rows += [(n, f"{generate_text(99, 100)} {generate_text(n, 9)}") for n in (50, 51)]
    cluster_sizes = {doc_id: size for doc_id, _, size in collect_clusters(spark, rows)}
    assert cluster_sizes == dict.fromkeys(range(1, 40), 39) | {50: 2, 51: 2}


def test_finds_large_cluster_and_downweights_common_footer(spark):
    footer = generate_text(1000, 30)
    rows = [(0, generate_text(0, 120))] + [
        (n, apply_random_edits(generate_text(0, 120), n, 2)) for n in range(1, 200)
    ]
    rows += [(n, f"{generate_text(n, 100)} {footer}") for n in range(200, 300)] + [
        (300, generate_text(200, 100))
    ]
    cluster_ids = {
        doc_id: cluster_id for doc_id, cluster_id, _ in collect_clusters(spark, rows)
    }
    assert cluster_ids == dict.fromkeys(range(200), 0) | {
        n: n for n in range(200, 300)
    } | {300: 200}


@pytest.mark.parametrize("threshold", [0.8, 1.0])
def test_edge_cases_match_brute_force(spark, threshold):
    rows = make_edge_case_rows() + [
        (6, apply_random_edits(generate_text(5, 40_000), 1, 50)),
        (7, "Two words"),
        (8, "two\nwords"),
    ]
    rows += [(9, "two words more"), (10, generate_text(3, 50).upper())]
    rows += [(n, "hot copy") for n in range(100, 400)]
    assert collect_clusters(
        spark, rows, SimilarityConfig(threshold)
    ) == brute_force_clusters(rows, threshold)


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = make_edge_case_rows() + [
        (4, generate_text(2, 70).upper()),
        (6, generate_text(3, 50)),
        (None, generate_text(3, 50)),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        1: 1,
        None: 1,
        4: 2,
        -(2**62): 1,
        5: 1,
    }


def test_empty_input(spark):
    assert not collect_clusters(spark, [])


def test_finds_connected_components_spanning_many_blocks(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-5, -6)]
    )
    with Workspace(spark) as workspace:
        assignments = find_connected_components(
            create_small_df(spark, edges, "a long, b long"), workspace, 40
        ).collect()
    components = defaultdict(set)
    for node, component_id in assignments:
        components[component_id].add(node)
    expected = [{-5, -6}, set(range(1000, 1200)), set(range(301))]
    assert sorted(components.values(), key=len) == expected
