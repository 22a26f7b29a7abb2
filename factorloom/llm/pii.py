"""PII detection and redaction.

A conditional random field (CRF) over word-shape features tags every word of every text. It detects
PII that regexes miss, such as credentials, obfuscated email addresses, local phone numbers and names
after a title. Matches of the strict regexes in ``pii_patterns`` are always reported as "base" spans.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm import crf, ragged
from factorloom.llm.columns import WORD_PATTERN, select_id_and_text, sanitize_text
from factorloom.llm.pii_patterns import (
    BASE_KINDS,
    PREFILTER_PATTERN,
    find_pattern_spans,
)
from factorloom.llm.word_shapes import EDGE_PUNCTUATION, extract_shape_features
from factorloom.llm.words import TokenizedTexts, slice_batches

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_()}
)
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool


def train_tagger(examples: DataFrame, max_examples: int = 5000) -> crf.Crf:
    """Train a CRF tagger on short ``text`` examples with ``spans`` of ``kind``, ``start`` and ``end``.

    At most ``max_examples`` rows, sampled by hash, are collected to the driver. A null ``spans``
    value is treated as an empty list.
    """
    rows = examples.select(sanitize_text().alias("text"), "spans")
    rows = rows.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    if not any(row.spans for row in rows):
        raise ValueError("the examples label nothing")
    labels = ("", *sorted({span.kind for row in rows for span in row.spans or ()}))

    def get_label_id(word: re.Match, spans: Iterable | None) -> int:
        overlapping_kinds = (
            s.kind for s in spans or () if s.start < word.end() and word.start() < s.end
        )
        return labels.index(next(overlapping_kinds, ""))

    targets = [
        get_label_id(word, row.spans)
        for row in rows
        for word in re.finditer(WORD_PATTERN, row.text)
    ]
    words = TokenizedTexts.of(pa.array([row.text for row in rows]))
    return crf.fit(extract_shape_features(words), np.array(targets), labels)


def find_personal_data(docs: DataFrame, tagger: crf.Crf) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` of ``kind``, ``start``, ``end`` and ``base``.

    Offsets are in code points and ``end`` is exclusive. Spans may overlap and are sorted by start,
    then by kind with the base kinds first. Null or empty texts have no spans, and long texts are not
    truncated. Rows are processed independently, so duplicate rows and null ids are preserved.
    Empty input returns no rows. Other columns are ignored.
    """

    def detect_pii(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            spans_by_row = _spans(batch["text"], tagger)
            spans = [spans_by_row.get(row, ()) for row in range(len(batch))]
            yield pa.record_batch([batch["doc_id"], spans], schema=_FINDINGS_SCHEMA)

    return select_id_and_text(docs).mapInArrow(
        detect_pii, from_arrow_schema(_FINDINGS_SCHEMA)
    )


def redact(docs: DataFrame, tagger: crf.Crf) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null texts and other columns are unchanged.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = []
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            spans_by_row = _spans(batch["text"], tagger)
            for row, text in enumerate(batch["text"]):
                redacted.append(
                    _mask_spans(text.as_py(), spans_by_row[row])
                    if spans_by_row.get(row)
                    else None
                )
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", coalesce(redact_texts(sanitize_text()), "text"))


def _spans(texts: pa.Array, tagger: crf.Crf) -> dict[int, list[Span]]:
    """Return PII spans keyed by row index. Rows without spans may be omitted."""
    words = TokenizedTexts.of(texts)
    labels = tagger.decode(extract_shape_features(words))
    spans_by_row = defaultdict(list)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        spans_by_row[row] = [
            Span(*span, base=True) for span in find_pattern_spans(texts[row].as_py())
        ]
    for row in np.flatnonzero(ragged.segment_sums(labels, words.bounds)).tolist():
        row_labels = labels[words.bounds[row] : words.bounds[row + 1]]
        spans_by_row[row] += _labels_to_spans(
            texts[row].as_py(), row_labels, tagger.labels, spans_by_row[row]
        )
    kinds = (*BASE_KINDS, *tagger.labels)
    for spans in spans_by_row.values():
        spans.sort(key=lambda span: (span.start, kinds.index(span.kind), span.end))
    return spans_by_row


def _labels_to_spans(
    text: str, labels: np.ndarray, kinds: tuple[str, ...], base_spans: list[Span]
) -> list[Span]:
    """Merge consecutive words with the same label into spans, skipping words covered by base spans."""
    is_covered = np.zeros(len(text), bool)
    for span in base_spans:
        is_covered[span.start : span.end] = True
    spans = []
    words = re.finditer(WORD_PATTERN, text)
    n_consumed = 0
    merge_key = None
    for word_idx in np.flatnonzero(labels).tolist():
        word = next(islice(words, word_idx - n_consumed, None))
        n_consumed = word_idx + 1
        start = word.end() - len(word[0].lstrip(EDGE_PUNCTUATION))
        end = word.start() + len(word[0].rstrip(EDGE_PUNCTUATION))
        if is_covered[start:end].all():
            continue
        if merge_key == (word_idx, labels[word_idx]):
            start = spans.pop().start
            # Include the opening parenthesis of an area code.
            start -= text[start - 1 : start] == "(" and ")" in text[start:end]
        spans.append(Span(kinds[labels[word_idx]], start, end, base=False))
        merge_key = word_idx + 1, labels[word_idx]
    return spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
