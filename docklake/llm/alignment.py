"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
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


def _unique_word_positions(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    counts = Counter(words[start:stop])
    return {words[pos]: pos for pos in range(start, stop) if counts[words[pos]] == 1}


def _find_anchors(
    text: Sequence[Hashable], template: Sequence[Hashable], left: Pair, right: Pair
) -> list[Pair]:
    """Find the longest order-preserving match of words that occur exactly once in each sequence within a gap."""
    text_positions = _unique_word_positions(text, left[0] + 1, right[0])
    template_positions = _unique_word_positions(template, left[1] + 1, right[1])
    return longest_increasing_subsequence(
        [
            (pos, template_positions[word])
            for word, pos in text_positions.items()
            if word in template_positions
        ]
    )


def align(
    text: Sequence[Hashable],
    template: Sequence[Hashable],
    fallback: Sequence[Pair] = (),
) -> list[Pair]:
    """Return (text index, template index) pairs for matched words, increasing in both indices.

    Words that occur exactly once in each sequence are anchors. Matches extend to equal adjacent words, and remaining
    gaps are aligned the same way, since more words are unique there. ``fallback`` is used if there are no initial anchors.
    """
    start_sentinel = (-1, -1)
    end_sentinel = (len(text), len(template))
    matches = _find_anchors(text, template, start_sentinel, end_sentinel) or list(
        fallback
    )
    gaps = list(pairwise([start_sentinel, *matches, end_sentinel]))
    while gaps:
        left, right = gaps.pop()
        first = (left[0] + 1, left[1] + 1)
        last = (right[0] - 1, right[1] - 1)
        if first[0] > last[0] or first[1] > last[1]:
            continue
        if left != start_sentinel and text[first[0]] == template[first[1]]:
            new_matches = [first]
        elif right != end_sentinel and text[last[0]] == template[last[1]]:
            new_matches = [last]
        else:
            new_matches = _find_anchors(text, template, left, right)
        if new_matches:
            matches += new_matches
            gaps += pairwise([left, *new_matches, right])
    return sorted(matches)
