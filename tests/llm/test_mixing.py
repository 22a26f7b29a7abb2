import math
from collections import Counter

import pytest

from factorloom.llm import jobs, mixing
from factorloom.llm.mixing import MixConfig
from factorloom.sources.storage import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    read_sample_rows,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_matches_target_mix(copy_counts, input_rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for (_, text, source), n_rows in Counter(input_rows).items():
        sizes[source] += n_rows * len(split_words(text))
        max_doc_sizes[source] = max(
            max_doc_sizes[source], n_rows * len(split_words(text))
        )
    targets = compute_expected_targets(sizes)
    expected = Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in input_rows
    )
    assert (
        Counter((row.doc_id, row.size, row.source) for row in copy_counts) == expected
    )
    for row in copy_counts:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
        rate = row.target / row.source_size if row.source_size else 0
        assert row.copies in (math.floor(rate), math.ceil(rate))
        assert row.taken == row.copies * row.size <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name]
        for name in sizes
    )


def test_job_meets_targets_without_python_udfs(spark, sample_dir):
    result_df = jobs.source_mix(spark, sample_dir)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_matches_target_mix(result_df.collect(), rows)


def test_handles_edge_cases_and_skewed_source_regardless_of_partitioning(
    spark, configure
):
    sources = ["b", None, "B", "\U0001f600", "\uffee", ""]
    rows = [(*row, sources[abs(row[0] or 0) % 6]) for row in make_edge_case_rows()] + [
        (9, None, "wordless")
    ]
    rows += [
        (n, "w " * (n % 37), sources[n % 6] if n % 5 == 0 else "hot")
        for n in range(10, 3000)
    ]
    docs_df = make_documents_df(spark, rows, SCHEMA)
    copy_counts = mixing.compute_copy_counts(docs_df, jobs.DEFAULT_MIX_CONFIG).collect()
    assert_matches_target_mix(copy_counts, rows)

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    mixed_df = mixing.mix(docs_df.repartition(5), jobs.DEFAULT_MIX_CONFIG)
    expected = Counter()
    for row in copy_counts:
        expected[row.doc_id, row.size] += row.copies
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == expected
    )


def test_weight_table_gives_exact_counts_and_seed_changes_sample(spark):
    docs_df = make_documents_df(
        spark, [(n, "w", "abc"[n % 3]) for n in range(300)], SCHEMA
    )
    weights_df = create_small_df(
        spark, [("a", 3.0), ("b", 1.0)], "source string, weight double"
    )
    mixes = [
        mixing.mix(docs_df, MixConfig(weights_df, 0.4, seed=seed)).collect()
        for seed in (1, 2)
    ]
    assert all(
        Counter(row.source for row in rows) == {"a": 90, "b": 30} for rows in mixes
    )
    assert {row.doc_id for row in mixes[0]} != {row.doc_id for row in mixes[1]}


def test_copies_are_capped_when_target_volume_is_unreachable(spark):
    docs_df = make_documents_df(spark, [(1, "w w", "a"), (2, "w", "b")], SCHEMA)
    assert [
        row.copies
        for row in mixing.compute_copy_counts(docs_df, MixConfig([9, 1], 5)).collect()
    ] == [2, 2]


def test_handles_empty_input_and_rejects_invalid_configs(spark):
    assert (
        mixing.compute_copy_counts(
            make_documents_df(spark, [], SCHEMA), jobs.DEFAULT_MIX_CONFIG
        ).count()
        == 0
    )
    for kwargs in (
        {"weights": []},
        {"weights": [-1]},
        {"weights": [1], "max_repeats": 0},
    ):
        with pytest.raises(ValueError):
            MixConfig(**kwargs)
