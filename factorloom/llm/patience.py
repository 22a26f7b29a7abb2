"""Align a word sequence with a template using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return ``(text_index, template_index)`` pairs of matching words, increasing in both indices.

    Words that occur exactly once on each side are anchors, and their longest increasing subsequence
    is kept. Each gap between anchors has its common prefix and suffix matched and is then aligned
    the same way, since a word that is common overall may be unique within the gap.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while 0 < a < a_end and b < b_end and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while (
            a < a_end < len(text)
            and b < b_end
            and text[a_end - 1] == template[b_end - 1]
        ):
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if anchors := [
            (a + i, b + j) for i, j in _find_anchors(text[a:a_end], template[b:b_end])
        ]:
            pairs += anchors
            for left, right in pairwise([(a - 1, b - 1), *anchors, (a_end, b_end)]):
                if right[0] - left[0] > 1 and right[1] - left[1] > 1:
                    gaps.append((left[0] + 1, right[0], left[1] + 1, right[1]))
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    current = pile_tops[-1] if pile_tops else None
    while current is not None:
        subsequence.append(pairs[current])
        current = predecessors[current]
    return subsequence[::-1]


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the longest increasing subsequence of index pairs for words unique on both sides.

    If there are no such words, fall back to the first occurrences of the rarest shared word.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    unique_positions = {
        word: j
        for j, word in enumerate(template)
        if text_counts[word] == template_counts[word] == 1
    }
    if unique_positions:
        return longest_increasing_subsequence(
            [
                (i, unique_positions[w])
                for i, w in enumerate(text)
                if w in unique_positions
            ]
        )
    if shared_words := [word for word in template_counts if word in text_counts]:
        rarest = min(
            shared_words, key=lambda word: text_counts[word] + template_counts[word]
        )
        return [(text.index(rarest), template.index(rarest))]
    return []
