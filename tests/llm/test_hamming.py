import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from factorloom.llm import hamming, jobs
from tests.llm.corpus import make_documents_df, read_sample_rows

CODE_SCHEMA = "id long, code binary"


def brute_force_neighbors(rows, queries, k) -> list[tuple]:
    rows, queries = (
        {(i, c) for i, c in table if i is not None and c} for table in (rows, queries)
    )
    result = []
    for query_id, query in queries:
        candidates = sorted(
            (sum((a ^ b).bit_count() for a, b in zip(query, code)), row_id)
            for row_id, code in rows
            if len(code) == len(query) and row_id != query_id
        )
        result += [
            (query_id, i, d, rank) for rank, (d, i) in enumerate(candidates[:k], 1)
        ]
    return sorted(result)


def test_job_has_full_recall(spark, sample_dir):
    vectors = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows = [(i, np.packbits(np.array(vector) > 0).tobytes()) for i, vector in vectors]
    expected = brute_force_neighbors(
        rows, [row for row in rows if row[0] % 50 == 0], 10
    )
    assert (
        sorted(map(tuple, jobs.nearest_embeddings(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("rows_per_shard", [100, 10_000])
def test_handles_ties_duplicates_and_edge_cases_regardless_of_sharding(
    spark, rows_per_shard
):
    rng = random.Random(0)
    rows = [(n, rng.randbytes(rng.choice([1, 3, 8, 16]))) for n in range(-300, 300)]
    rows += [(n, b"\x0f" * 8) for n in range(300, 600)] + rows[:20]
    rows += [
        (None, b"a"),
        (700, None),
        (707, b""),
        (714, bytes(500)),
        (715, b"\xff" * 500),
    ]
    queries = [row for row in rows if (row[0] or 0) % 7 == 0]
    dfs = make_documents_df(spark, rows, CODE_SCHEMA), make_documents_df(
        spark, queries, CODE_SCHEMA
    )
    neighbors_df = hamming.find_nearest_codes(
        *dfs, 5, rows_per_shard, queries_per_block=40
    )
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force_neighbors(
        rows, queries, 5
    )


def test_search_stops_early_when_neighbors_are_close():
    codes = np.random.default_rng(0).integers(0, 2**16, (50_000, 4), np.uint16)
    codes[1:11] = codes[0] ^ np.arange(1, 11, dtype=np.uint16)[:, None]
    candidates = hamming.MultiIndex(np.arange(50_000), codes).verified(
        np.array([0]), codes[:1], 10
    )
    assert set(range(1, 11)) <= set(candidates[:, 1]) and len(candidates) < 1500


def test_sign_codes_and_empty_inputs(spark):
    vectors = [[1.0, -1.0, 0.0] * 3, None, [], [1.0, None], [float("nan")]]
    vectors_df = make_documents_df(
        spark, enumerate(vectors), "id long, vector array<float>"
    )
    codes_df = vectors_df.select("id", hamming.sign_code(col("vector")).alias("code"))
    assert [row.code for row in codes_df.collect()] == [
        b"\x92\x00",
        None,
        None,
        None,
        None,
    ]
    empty_df = make_documents_df(spark, [], CODE_SCHEMA)
    assert hamming.find_nearest_codes(codes_df, empty_df).count() == 0
    assert hamming.find_nearest_codes(empty_df, codes_df).count() == 0


def test_distance_bound_prunes_search_without_missing_neighbors_within_bound():
    codes = np.random.default_rng(1).integers(0, 2**16, (50_000, 4)).astype(np.uint16)
    codes[1:4] = codes[0] ^ np.array(
        [[1, 0, 0, 0], [3, 3, 1, 1], [3, 3, 3, 3]], np.uint16
    )
    ids = np.arange(len(codes))
    index = hamming.MultiIndex(ids, codes)
    candidates = index.verified(ids[:1], codes[:1], 10, bars=8)
    assert sorted(candidates[candidates[:, 2] <= 8, 1]) == [1, 2, 3]
    assert 10 * len(candidates) < len(index.verified(ids[:1], codes[:1], 10))
