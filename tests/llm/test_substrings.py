import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from factorloom.llm import jobs, ragged, substrings
from factorloom.llm.suffixes import SuffixArray
from factorloom.llm.words import TokenizedTexts
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)


def brute_force_dedup(rows, window) -> Counter:
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngram_counts = Counter(
        ngram for _, words in tokenized_docs for ngram in get_ngrams(words)
    )
    result = Counter()
    for doc_id, words in tokenized_docs:
        starts = (
            start
            for start, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
        )
        removed_positions = {start + i for start in starts for i in range(window)}
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), deduplicated_text] += 1
    return result


def collect_deduplicated(spark, rows, window, **kwargs) -> Counter:
    result_rows = substrings.remove_repeated_substrings(
        make_documents_df(spark, rows), window, **kwargs
    ).collect()
    assert all(
        sum(end - start for start, end in row.spans) == row.n_removed
        for row in result_rows
    )
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, row.text) for row in result_rows
    )


@pytest.mark.parametrize("depth", [1, 3, 8, 40])
def test_suffix_array_finds_longest_common_prefix_with_any_other_suffix(depth):
    rng = np.random.default_rng(depth)
    sequences = [rng.integers(0, 2, n).tolist() for n in (0, 30, 1, 0, 25)] + [
        [1] * 20
    ] * 2
    suffixes = [
        sequence[start:][:depth]
        for sequence in sequences
        for start in range(len(sequence))
    ]
    expected = [
        max(
            len(commonprefix([suffix, other]))
            for m, other in enumerate(suffixes)
            if m != n
        )
        for n, suffix in enumerate(suffixes)
    ]
    bounds = ragged.lengths_to_bounds(list(map(len, sequences)))
    suffix_array = SuffixArray(np.array(sum(sequences, [])), bounds, depth)
    assert suffix_array.longest_elsewhere().tolist() == expected


def test_finds_duplicate_across_factor_boundary():
    # The first passage factors into "a b c", "d e" and "f", all shorter than the window.
    block = TokenizedTexts.of(pa.array(["a b c d e f", "a b c x y", "z b c d e"]))
    starts, ends = substrings.find_duplicate_spans(block, window=4)
    assert [(a, b) if a < b else None for a, b in zip(starts, ends)] == [
        (1, 5),
        None,
        (1, 5),
    ]


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 35
    )
    digests = {
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    }
    assert sorted(jobs.repeated_passages(spark, sample_dir).collect()) == sorted(
        digests
    )


@pytest.mark.parametrize("crowd", [1, 256])
def test_edge_cases_and_passages_near_window_length(spark, crowd):
    rows = make_edge_case_rows() + [
        (6, "a " * 35),
        (7, "b " * 36),
        (8, "c d e " * 200),
        (9, generate_text(5, 40)[9:]),
    ]
    for n in range(100, 160):
        shared_passage = generate_text(-(n % 3) - 20, 34 + n % 3).replace(
            " ", " \n" if n % 2 else " "
        )
        rows += [
            (
                n,
                f"{generate_text(n, n % 50)} {shared_passage} {generate_text(n + 99, 21)}",
            )
        ]
        rows += [(-n, apply_random_edits(generate_text(50, 150), n, n % 7))]
    assert collect_deduplicated(
        spark, rows, 35, crowd=crowd, words_per_block=500
    ) == brute_force_dedup(rows, 35)


@pytest.mark.parametrize("window", [1, 12])
def test_dense_repeats_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(["x", "y", str(n)], [20, 20, 1], k=n)))
        for n in range(80)
    ]
    assert collect_deduplicated(spark, rows, window, crowd=8) == brute_force_dedup(
        rows, window
    )


def test_empty_input(spark):
    assert not collect_deduplicated(spark, [], 35)
