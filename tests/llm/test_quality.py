from collections import Counter

import pytest

from factorloom.llm import jobs, quality
from factorloom.llm.quality import QualityRule
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    split_words,
)

BASE_METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        doc_id,
        *counts,
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rows = make_edge_case_rows() + [
        (6, "a " * 9),
        (7, "a " * 8),
        (8, "x<y\nx<y\n \n \nx<y\r\n#"),
    ]
    actual = (
        quality.assess_quality(make_documents_df(spark, rows))
        .select(BASE_METRIC_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        compute_base_metrics(*row) for row in rows
    )


def test_job_matches_brute_force_and_quality_labels(spark, sample_dir):
    report = {
        row.doc_id: row for row in jobs.quality_report(spark, sample_dir).collect()
    }
    for row in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        assert tuple(
            report[row[0]][name] for name in BASE_METRIC_COLUMNS
        ) == compute_base_metrics(*row)
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    label_matches = [
        report[doc_id].kept == label
        for doc_id, label in labels
        if not report[doc_id].base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches) > 0
    assert not any(row.kept and row.base_failed for row in report.values())


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    words = generate_text(1, 120).split()
    lines = [" ".join(words[i : i + 6]) for i in range(0, 120, 6)]
    failing_texts = {
        "n_words": generate_text(1, 19),
        "repeat_ratio": f"{generate_text(1, 40)} {generate_text(1, 40)}",
        "mean_word_length": " ".join(
            word if len(word) < 4 else word * 4 for word in words
        ),
        "stutter_ratio": " ".join(f"{word} {word}" for word in words),
        "symbol_ratio": " | ".join(words),
        "exclamation_ratio": "!!! ".join(lines),
        "capital_ratio": " ".join(
            word if len(word) < 4 else word.upper() for word in words
        ),
        "non_letter_ratio": " ".join(f"{word} {n:09d}" for n, word in enumerate(words)),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 3),
        "dup_line_ratio": "\n".join(f"{line}\nmore\nless" for line in lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "... \n".join(lines),
    }
    assert failing_texts.keys() == {rule.measure for rule in quality.DEFAULT_RULES}
    report = (
        quality.assess_quality(
            make_documents_df(spark, enumerate(failing_texts.values()))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in report] == [
        ([name], False) for name in failing_texts
    ]


@pytest.mark.parametrize("n_others, kept", [(70, True), (69, False)])
def test_threshold_is_inclusive(spark, n_others, kept):
    text = f"{generate_text(1, 15)} {generate_text(2, n_others)} {generate_text(1, 15)}"
    row = quality.assess_quality(make_documents_df(spark, [(1, text)])).first()
    assert (row.n_repeat_words, row.kept) == (30, kept)


def test_custom_rules_filter_rows_and_preserve_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b"), (2, "a b c"), (3, None), (1, "a b")]
    )
    filtered_df = quality.keep_good(
        docs_df, [QualityRule("n_words", lowest=1, highest=2)]
    )
    assert filtered_df.collect() == docs_df.filter("doc_id = 1").collect()
    assert quality.keep_good(docs_df, []).count() == 4
    assert quality.assess_quality(make_documents_df(spark, [])).count() == 0


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(jobs.quality_report(spark, sample_dir))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_replace") == 1
