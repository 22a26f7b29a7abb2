import random
from itertools import combinations, pairwise

from factorloom.llm import jobs, licenses
from factorloom.llm.license_templates import LicenseTemplate, common_licenses
from factorloom.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def collect_license_scan(spark, texts, **kwargs) -> list:
    docs_df = make_documents_df(spark, enumerate(texts))
    return licenses.scan_licenses(docs_df, **kwargs).orderBy("doc_id").collect()


def is_strictly_increasing(pairs) -> bool:
    return all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(0)
    for size in list(range(9)) * 20:
        pairs = list(enumerate(rng.sample(range(size), size)))
        max_length = max(
            n
            for n in range(size + 1)
            for subset in combinations(pairs, n)
            if is_strictly_increasing(subset)
        )
        subsequence = longest_increasing_subsequence(pairs)
        assert is_strictly_increasing(subsequence) and len(subsequence) == max_length


def test_align_pairs_equal_words_in_order():
    rng = random.Random(0)
    for _ in range(2000):
        text, template = (
            rng.choices("abcdefgh", k=rng.randrange(16)) for _ in range(2)
        )
        pairs = align(text, template)
        assert is_strictly_increasing(pairs) and all(
            text[i] == template[j] for i, j in pairs
        )
        assert len(align(text, text)) == len(text)


def test_align_matches_words_unique_only_within_a_gap():
    assert align("A.x.B.x.C", "A-x-B-x-C") == [(n, n) for n in range(0, 9, 2)]
    assert align("CDEAB", "ABCDE") == [(0, 2), (1, 3), (2, 4)]


def test_each_template_matches_only_itself_with_correct_offsets(spark):
    templates = common_licenses()
    prefix = f"\U0001f600 İ “{generate_text(1, 33)}” "
    rows = collect_license_scan(
        spark,
        [
            f"{prefix}{template.text.upper()} {generate_text(2, 30)}"
            for template in templates
        ],
    )
    for row, template in zip(rows, templates):
        end = len(prefix + template.text.rstrip("."))
        assert row.matches == [
            (template.license, template.category, 1.0, len(prefix), end)
        ]


def test_coverage_counts_words_in_order(spark):
    words = [f"w{n}" for n in range(10)]
    template = LicenseTemplate("own", "restricted", " ".join(words), required="w9")
    texts = [
        words[2:],
        words[3:],
        words[:9],
        words[::-1],
        [*words[:5], "x", "y", *words[5:]],
    ]
    texts += [[token for word in words for token in (word, "x", "x", "x")], words * 3]
    rows = collect_license_scan(spark, map(" ".join, texts), templates=[template])
    assert [row.coverage for row in rows] == [0.8, None, None, None, 1.0, None, 1.0]


def test_document_is_labeled_with_most_restrictive_license(spark):
    text = (
        "Released under the MIT Licence. The pictures are licensed under CC BY-NC 4.0."
    )
    (row,) = collect_license_scan(spark, [text])
    assert [match.license for match in row.matches] == ["MIT", "CC-BY-NC-4.0"]
    assert (row.license, row.category) == ("CC-BY-NC-4.0", "restricted")


def test_job_detects_expected_notices_in_sample_data(spark, sample_dir):
    notices = {
        "under the GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "all-rights-reserved",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "under the Apache License, Version 2.0": "Apache-2.0",
    }
    matches_by_doc = {
        row.doc_id: row.matches
        for row in jobs.license_notices(spark, sample_dir).collect()
    }
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        expected = {name for notice, name in notices.items() if notice in text}
        assert {match.license for match in matches_by_doc[doc_id]} == expected
    assert any(matches_by_doc.values())


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (9, generate_text(9, 400_000) + " All rights reserved"),
    ]
    results = licenses.scan_licenses(make_documents_df(spark, rows)).collect()
    expected = [(row[0], None) for row in make_edge_case_rows()] + [
        (9, "all-rights-reserved")
    ]
    assert [(row.doc_id, row.license) for row in results] == expected
    assert collect_license_scan(spark, []) == []
    assert collect_license_scan(spark, ["anything"], templates=[])[0].matches == []
