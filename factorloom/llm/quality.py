"""Text quality filtering with threshold rules, compiled into one projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from factorloom.llm.columns import WORD_PATTERN, split_on_whitespace, let, sanitize_text

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
the of and to a in is that it for was on with as be by are this at from have not or
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an
de la le et les des en un du une que est pour qui dans par sur au pas avec ce il ne
de la que el en y los del se las por un para con no una su al es lo como más pero
""".split()

# Maps each ratio to its (numerator, denominator) fields in the counts struct.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_ratio": ("n_repeat_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Requires a count or ratio to be between ``lowest`` and ``highest``, inclusive.

    A ratio is only checked when its denominator is at least ``min_divisor``, since ratios over a few
    words or lines are unreliable. ``base`` marks rules that apply regardless of language or genre.
    """

    measure: str
    lowest: float | None = None
    highest: float | None = None
    min_divisor: int = 1
    base: bool = False

    def is_broken(self, counts: Column) -> Column:
        value = (
            _compute_ratio(counts, self.measure)
            if self.measure in RATIOS
            else counts[self.measure]
        )
        is_violated = (value < lit(self.lowest)) | (value > lit(self.highest))
        if self.measure in RATIOS:
            is_violated &= counts[RATIOS[self.measure][1]] >= self.min_divisor
        return coalesce(is_violated, lit(False))


DEFAULT_RULES = (
    QualityRule("n_words", lowest=20, base=True),
    QualityRule("repeat_ratio", highest=0.3, base=True),
    QualityRule("mean_word_length", lowest=2.5, highest=12),
    QualityRule("stutter_ratio", highest=0.3),
    QualityRule("symbol_ratio", highest=0.1),
    QualityRule("exclamation_ratio", highest=0.3),
    QualityRule("capital_ratio", highest=0.4),
    QualityRule("non_letter_ratio", highest=0.5),
    QualityRule("stop_word_ratio", lowest=0.04, min_divisor=50),
    QualityRule("dup_line_ratio", highest=0.5),
    QualityRule("bullet_line_ratio", highest=0.9, min_divisor=5),
    QualityRule("ellipsis_line_ratio", highest=0.3, min_divisor=5),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ratios, ``failed_rules``, ``base_failed`` and ``kept``.

    A null text is treated as empty: its counts are 0 and its ratios are null. A null ratio never
    fails a rule, and thresholds are inclusive. Long texts are not truncated. Rows are evaluated
    independently, so duplicate rows and null ids are preserved, and empty input returns no rows.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    report = compile_rules(sanitize_text(), rules, stop_words)
    return docs.select("doc_id", inline(array(report)))


def keep_good(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all columns unchanged."""
    return docs.filter(compile_rules(sanitize_text(), rules, stop_words)["kept"])


def compile_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    """Build a single struct expression with a text's counts, ratios and rule results."""

    def evaluate_rules(counts: Column) -> Column:
        def get_failed_rules(selected_rules: Sequence[QualityRule]) -> Column:
            names = (
                when(rule.is_broken(counts), rule.measure) for rule in selected_rules
            )
            return array_compact(array(*names).cast("array<string>"))

        derived_fields = {name: _compute_ratio(counts, name) for name in RATIOS}
        derived_fields["failed_rules"] = get_failed_rules(rules)
        derived_fields["base_failed"] = (
            size(get_failed_rules([rule for rule in rules if rule.base])) > 0
        )
        derived_fields["kept"] = size(derived_fields["failed_rules"]) == 0
        report = counts
        for name, value in derived_fields.items():
            report = report.withField(name, value)
        return report

    return let(
        let(text, lambda bound_text: _compute_counts(bound_text, stop_words)),
        evaluate_rules,
    )


def _compute_ratio(counts: Column, name: str) -> Column:
    numerator, denominator = RATIOS[name]
    return try_divide(counts[numerator], counts[denominator])


def _compute_counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )

    def build_counts(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        non_lowercase_chars = parsed["marks"]
        counts = {
            "n_words": size(words),
            "word_chars": length(text) - parsed["n_spaces"],
            "n_symbols": _count_characters(non_lowercase_chars, "#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i + 1))
            ),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_exclamations": _count_characters(non_lowercase_chars, "!"),
            "n_capitals": _count_characters(non_lowercase_chars, r"\p{Lu}"),
            "n_non_letters": _count_characters(non_lowercase_chars, r"^\p{L}\p{M}"),
            "n_lines": size(lines),
            "n_bullet_lines": size(F.filter(lines, _is_bulleted)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def parse_text(tokens: Column) -> Column:
        return struct(
            array_remove(tokens, "").alias("words"),
            (size(tokens) - 1).alias("n_spaces"),
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            ),
            # Strip a-z and whitespace once, so each character count scans a much shorter string.
            regexp_replace(text, r"[a-z\s]+", "").alias("marks"),
        )

    return let(let(split_on_whitespace(text), parse_text), build_counts)


def _count_characters(text: Column, character_class: str) -> Column:
    matches = regexp_extract_all(text, lit(f"[{character_class}]+"), 0)
    return length(array_join(matches, ""))


def _is_bulleted(line: Column) -> Column:
    return substring(ltrim(line), 1, 2).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by ``REPEAT_WINDOW``-word n-grams that occur more than once in the text."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(get(words, start + i) for i in range(REPEAT_WINDOW))
        )
        return struct(ngram_text.alias("words"), start.alias("start"))

    def fingerprint_ngram(start: Column) -> Column:
        return xxhash64(*(get(words, start + i) for i in range(0, REPEAT_WINDOW, 2)))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_text, next_text = (
                get(sorted_ngrams, i + step)["words"] for step in (-1, 1)
            )
            return (ngram["words"] == prev_text) | (ngram["words"] == next_text)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        gaps = transform(
            positions, lambda x, i: least(get(positions, i + 1) - x, lit(REPEAT_WINDOW))
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + gap)

    # Identical n-grams have identical fingerprints, so this precheck skips the sort for most texts.
    may_repeat = size(array_distinct(transform(starts, fingerprint_ngram))) < size(
        starts
    )
    count = let(
        let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return when((size(words) > REPEAT_WINDOW) & may_repeat, count).otherwise(0)
