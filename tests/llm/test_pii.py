"""Tests for PII detection and redaction. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from factorloom.llm import crf, jobs, pii, ragged
from factorloom.llm.pii_examples import SCHEMA, generate_labelled_examples
from factorloom.llm.pii_patterns import find_pattern_spans
from factorloom.sources.storage import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    for pii_type, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in reversed(re.findall("[0-9]", match[0]))]
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
            )
            if pii_type == "ip" and max(map(int, match[0].split("."))) > 255:
                continue
            if pii_type == "card" and (luhn_sum % 10 or not 12 <= len(digits) <= 19):
                continue
            if pii_type != "phone" or 9 <= len(digits) <= 15:
                yield pii_type, *match.span()


def score_all_paths(emissions, transitions):
    paths = list(product(range(len(transitions)), repeat=len(emissions)))
    transition_scores = [
        sum(transitions[label_pair] for label_pair in pairwise((0, *path, 0)))
        for path in paths
    ]
    return (
        paths,
        np.array([sum(row[label] for row, label in zip(emissions, p)) for p in paths])
        + transition_scores,
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(generate_labelled_examples(spark))


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    bounds = ragged.lengths_to_bounds(rng.integers(0, 7, 12))
    transitions = rng.normal(size=(3, 3))
    emissions = rng.normal(size=(bounds[-1], 3)) * 2 + [seed / 3, 0, 0]
    labels = crf.decode_labels(emissions, transitions, bounds)
    for start, end in pairwise(bounds):
        paths, path_scores = score_all_paths(emissions[start:end], transitions)
        assert tuple(labels[start:end]) == paths[path_scores.argmax()]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5])
    bounds = ragged.lengths_to_bounds(lengths)
    emissions = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths, path_scores = score_all_paths(emissions[start:end], transitions)
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[range(start, end), path] += probability
            np.add.at(transition_counts, ((0, *path), (*path, 0)), probability)
    actual = crf.forward_backward(emissions, transitions, bounds[:-1], lengths)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_linear_time_patterns_match_reference_patterns():
    rng = random.Random(0)
    fragments = [
        *"a@@...  -+()_é",
        "1",
        "25",
        "256",
        "007",
        "4111",
        "1111",
        "b.c",
        "1.2.",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(20_000)]
    expected = [list(find_reference_spans(text)) for text in texts]
    assert [list(find_pattern_spans(text)) for text in texts] == expected
    assert {
        span[0] for spans in expected for span in spans
    } == REFERENCE_PATTERNS.keys()
    assert (
        list(find_pattern_spans("a" * 300_000 + " @ " + "9" * 300_000 + ".1.1.1")) == []
    )


def test_job_reports_all_base_spans_and_none_for_clean_texts(spark, sample_dir):
    report = {
        row.doc_id: row for row in jobs.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        row, base_spans = report[doc_id], sorted(
            find_reference_spans(text), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        counts = Counter(span[0] for span in base_spans)
        assert all(
            row[f"n_{pii_type}"] == counts[pii_type] for pii_type in REFERENCE_PATTERNS
        )
        secret_spans = {
            f"secret:{m.start()}:{m.end()}"
            for m in re.finditer('(?<=token = ")\\w+', text)
        }
        assert {*serialized_spans, *secret_spans} <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]{3}|[0-9.]{7}|@", text)


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = generate_labelled_examples(spark, seed=1).collect()
    docs_df = make_documents_df(
        spark, [(n, row.text) for n, row in enumerate(examples)]
    )
    rows = pii.find_personal_data(docs_df, tagger).collect()
    predicted = {(row.doc_id, *span[:3]) for row in rows for span in row.spans}
    expected = {(n, *span) for n, row in enumerate(examples) for span in row.spans}
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_redacts_handwritten_examples(spark, tagger):
    clean_text = "In 1998, Oslo had 500,000 people at most; see version 2.4 or order 1234567812345678."
    expected_by_input = {
        "Ask Dr. Alma Reyes about it.": "Ask Dr. [NAME] about it.",
        "\U0001f600 write to jo [at] example [dot] org today": "\U0001f600 write to [EMAIL] today",
        "Ring us on (212) 555-0147, any day.": "Ring us on [PHONE], any day.",
        "Host 2001:db8::8a2e:7334 is down, as is 192.0.2.7.": "Host [IP] is down, as is [IP].",
        'Use password = "'
        + "0f9e8d7c" * 4
        + '" here': 'Use password = "[SECRET]" here',
        "Paid with 4111 1111 1111 1111 by jo@example.com": "Paid with [CARD] by [EMAIL]",
        "Their number is 000-12-3456 now": "Their number is [SSN] now",
        clean_text: clean_text,
    }
    redacted_df = pii.redact(
        make_documents_df(spark, enumerate(expected_by_input)), tagger
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(
        expected_by_input.values()
    )


def test_handles_edge_cases(spark, tagger):
    long_text = generate_text(9, 400_000) + " jo@example.com"
    docs_df = make_documents_df(spark, make_edge_case_rows())
    assert pii.redact(docs_df, tagger).collect() == docs_df.collect()
    rows = pii.find_personal_data(
        make_documents_df(spark, [*make_edge_case_rows(), (9, long_text)]), tagger
    ).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in make_edge_case_rows()] + [
        9
    ]
    spans = [tuple(span) for row in rows for span in row.spans]
    assert spans == [("email", len(long_text) - 14, len(long_text), True)]
    assert pii.find_personal_data(make_documents_df(spark, []), tagger).count() == 0


def test_learns_custom_pii_type_from_labelled_examples(spark):
    rows = [(f"car AB-{n} left", [("plate", 4, 10)]) for n in range(100, 140)]
    rows += [(f"{generate_text(n, 5)} {n}", None) for n in range(100, 140)] + [
        (None, [])
    ]
    tagger = pii.train_tagger(create_small_df(spark, rows, SCHEMA))
    redacted_df = pii.redact(
        make_documents_df(spark, [(1, "van XY-777 has 321")]), tagger
    )
    assert redacted_df.first().text == "van [PLATE] has 321"
