"""License detection by patience alignment against templates.

Matching ignores case and punctuation. Coverage is the fraction of a template's words that are
matched, in order, within a text window of up to about twice the template's length. Word counts give
an upper bound on coverage, so windows that cannot reach the minimum are pruned before alignment.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, lit, struct, transform
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm import ragged
from factorloom.llm.columns import WORD_PATTERN, select_id_and_text
from factorloom.llm.license_templates import (
    CATEGORIES,
    LicenseTemplate,
    common_licenses,
)
from factorloom.llm.patience import align
from factorloom.llm.words import TokenizedTexts, slice_batches

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Detect the license notices in each document.

    Returns one row per input row with ``doc_id``, the ``license``, ``category`` and ``coverage`` of
    the most restrictive match, and all ``matches`` in text order, with offsets in code points.

    When matches overlap, the one with the highest count of matched minus missing words is kept.
    Ties are broken by shortest span, then earliest position, then template order. Among equally
    restrictive licenses, the highest coverage is selected, then the name that sorts last.

    Texts with no match, including null and empty texts, get nulls and an empty list. Long texts are
    not truncated. Rows are scanned independently, so duplicate rows and null ids are preserved.
    Empty input returns no rows. Other columns are ignored.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    scanner = _LicenseScanner(
        common_licenses() if templates is None else templates, min_coverage
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], scanner.scan(batch["text"])], schema=_SCAN_SCHEMA
            )

    def build_sort_key(match):
        restrictiveness = array_position(lit(list(CATEGORIES)), match["category"])
        fields = (
            match[name].alias(name) for name in ("coverage", "license", "category")
        )
        return struct(restrictiveness, *fields)

    scanned = select_id_and_text(docs).mapInArrow(
        scan_partition, from_arrow_schema(_SCAN_SCHEMA)
    )
    scanned = scanned.withColumn("top", array_max(transform("matches", build_sort_key)))
    return scanned.select(
        "doc_id", "top.license", "top.category", "top.coverage", "matches"
    )


class _Alignment(NamedTuple):
    """A candidate match, ordered so that better alignments sort first.

    ``deficit`` is the number of missing template words minus the number matched. ``first`` and
    ``n_spanned`` are the start index and length of the match in the text, in words.
    """

    deficit: int
    n_spanned: int
    first: int
    template: int
    coverage: float


class _LicenseScanner:
    """Match texts against templates encoded as word ids. Out-of-vocabulary words map to -1."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = list(templates)
        texts = [
            text
            for template in templates
            for text in (template.text, template.required)
        ]
        words = TokenizedTexts.of(_normalize_texts(pa.array(texts, pa.string())))
        id_arrays = np.split(words.ids, words.bounds[1:])[:-1]
        self._vocabulary = words.vocabulary
        self._wordings = id_arrays[::2]
        self._required = id_arrays[1::2]
        self._n_needed = [
            math.ceil(min_coverage * len(ids) - 1e-9) for ids in self._wordings
        ]
        if 0 in self._n_needed:
            raise ValueError("a template has no words")

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        texts = _normalize_texts(texts)
        words = TokenizedTexts.of(texts)
        ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        shape = len(texts), len(self._vocabulary)
        flat_indices = (ragged.owners(words.counts) * shape[1] + ids)[ids >= 0]
        counts = np.bincount(flat_indices, minlength=math.prod(shape)).reshape(shape)

        alignments_by_row: list[list[_Alignment]] = [[] for _ in range(len(texts))]
        for template_idx, template_words in enumerate(self._wordings):
            unique_ids, template_counts = np.unique(template_words, return_counts=True)
            is_candidate = (
                np.minimum(counts[:, unique_ids], template_counts).sum(1)
                >= self._n_needed[template_idx]
            )
            for row in np.flatnonzero(
                is_candidate & counts[:, self._required[template_idx]].all(1)
            ):
                alignments_by_row[row] += self._align(
                    ids[words.bounds[row] : words.bounds[row + 1]], template_idx
                )
        return [
            self._best(texts[row].as_py(), alignments) if alignments else []
            for row, alignments in enumerate(alignments_by_row)
        ]

    def _align(self, ids: np.ndarray, template_idx: int) -> Iterator[_Alignment]:
        """Align a template against sliding windows of the text.

        Windows overlap so that a notice with inserted words still fits entirely within one.
        """
        template_words = self._wordings[template_idx].tolist()
        min_matches = self._n_needed[template_idx]
        required = set(self._required[template_idx].tolist())
        starts = np.arange(0, len(ids), max(1, len(template_words) // 2))
        ends = np.minimum(starts + 2 * len(template_words), len(ids))

        def count_per_window(is_hit: np.ndarray) -> np.ndarray:
            prefix_sums = ragged.lengths_to_bounds(is_hit)
            return prefix_sums[ends] - prefix_sums[starts]

        is_candidate = count_per_window(np.isin(ids, template_words)) >= min_matches
        for word in required:
            is_candidate &= count_per_window(ids == word) > 0
        for start, end in zip(
            starts[is_candidate].tolist(), ends[is_candidate].tolist()
        ):
            pairs = align(ids[start:end].tolist(), template_words)
            if len(pairs) >= min_matches and required <= {
                template_words[j] for _, j in pairs
            }:
                first, last = pairs[0][0], pairs[-1][0]
                deficit = len(template_words) - 2 * len(pairs)
                coverage = len(pairs) / len(template_words)
                yield _Alignment(
                    deficit, last - first + 1, start + first, template_idx, coverage
                )

    def _best(self, text: str, alignments: list[_Alignment]) -> list[tuple]:
        word_spans = [word.span() for word in re.finditer(WORD_PATTERN, text)]
        is_covered = np.zeros(len(word_spans), bool)
        matches = {}
        for _, n_spanned, first, template_idx, coverage in sorted(alignments):
            if not is_covered[first : first + n_spanned].any():
                is_covered[first : first + n_spanned] = True
                start = word_spans[first][0]
                end = word_spans[first + n_spanned - 1][1]
                matches[first] = (
                    *self._templates[template_idx][:2],
                    coverage,
                    start,
                    end,
                )
        return [matches[first] for first in sorted(matches)]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase, replace punctuation with spaces and respell "licence", preserving offsets."""
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N} \n]", " ")
    return pc.replace_substring(cleaned, "licence", "license")
