"""A deterministic automaton over tokens that accepts exactly the sequences which byte-pair encoding produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
It starts from a single state that accepts any byte sequence. Each merge of ``u`` and ``v`` then adds a gadget: an
arc ``uv`` parallel to every path ``u``, ``v``, with ``u`` redirected to a copy of its target that has no arc ``v``.

All arcs with the same label share a target state. Arcs are numbered so that ``v`` and the tokens that extend it in
later merges form a contiguous range, and each state is stored as the sorted boundaries of its missing arc ranges.
For 50,000 merges, this reduces the transition table from gigabytes to a few megabytes.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

Merge = tuple[bytes, bytes]

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
NO_ARC = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """DFA tables. ``gaps[gap_offsets[a]:gap_offsets[a + 1]]`` holds the arc ranges that cannot follow arc ``a``."""

    labels: list[bytes]
    gaps: array
    gap_offsets: array
    # A trie of the labels in breadth-first order. The children of node ``n`` start at ``first_child[n]``.
    first_child: array
    byte_into: bytes
    longest_arc_at: array
    next_shorter_arc: array

    def path(self, word: bytes) -> list[int]:
        """Return the arcs of the unique accepting path for a word.

        Tries the longest match first and backtracks on failure. Every prefix also has a unique accepting
        path, so no position is visited twice and the running time is linear in the word length.
        """
        labels = self.labels
        gaps = self.gaps
        gap_offsets = self.gap_offsets
        shorter_arc = self.next_shorter_arc
        find_node = self.byte_into.find
        first_child = self.first_child
        longest_arc_at = self.longest_arc_at
        arcs, position, length = [], 0, len(word)
        while position < length:
            node, cursor = 1 + word[position], position + 1
            while (
                cursor < length
                and (
                    child := find_node(
                        word[cursor], first_child[node], first_child[node + 1]
                    )
                )
                > 0
            ):
                node, cursor = child, cursor + 1
            arc = longest_arc_at[node]
            while arcs:
                gap_start = gap_offsets[arcs[-1]]
                if (
                    bisect_right(gaps, arc, gap_start, gap_offsets[arcs[-1] + 1])
                    - gap_start
                ) % 2 == 0:
                    break
                while shorter_arc[arc] == NO_ARC:
                    arc = arcs.pop()
                    position -= len(labels[arc])
                arc = shorter_arc[arc]
            arcs.append(arc)
            position += len(labels[arc])
        return arcs


def _number_arcs(merges: Sequence[Merge]) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """Return each token's arc ID (in preorder, latest merge first) and the exclusive end of its extension range."""
    extensions: dict[bytes, list[bytes]] = {token: [] for token in SINGLE_BYTES}
    for left, right in merges:
        if (
            left not in extensions
            or right not in extensions
            or left + right in extensions
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} doesn't make a new token of earlier ones."
            )
        extensions[left].append(left + right)
        extensions[left + right] = []
    arc_ids, stack = {}, SINGLE_BYTES[::-1]
    while stack:
        token = stack.pop()
        arc_ids[token] = len(arc_ids)
        stack += extensions[token]
    range_ends = {}
    for token in reversed(arc_ids):
        range_ends[token] = (
            range_ends[extensions[token][0]]
            if extensions[token]
            else arc_ids[token] + 1
        )
    return arc_ids, range_ends


def _without_arcs(state: array, start: int, stop: int) -> array:
    """Return a copy of a state with the arcs in ``[start, stop)`` removed."""
    low = bisect_left(state, start)
    high = bisect_right(state, stop)
    new_state = state[:]
    new_state[low:high] = array(
        state.typecode, [start] * (low % 2 == 0) + [stop] * (high % 2 == 0)
    )
    return new_state


def _add_gadgets(
    merges: Sequence[Merge], arc_ids: dict[bytes, int], range_ends: dict[bytes, int]
) -> dict:
    """Return the target state of each token, skipping merges that earlier merges make unreachable."""
    start_state = array("H" if len(arc_ids) < 1 << 16 else "I")
    targets = dict.fromkeys(SINGLE_BYTES, start_state)
    # Each range shrinks to cover only the token itself and its extensions that have not been merged yet.
    range_ends = dict(range_ends)
    for left, right in merges:
        if (
            left in targets
            and right in targets
            and bisect_right(targets[left], arc_ids[right]) % 2 == 0
        ):
            targets[left + right] = targets[right]
            targets[left] = _without_arcs(
                targets[left], arc_ids[right], range_ends[right]
            )
        range_ends[left] = arc_ids[left + right]
    return targets


def compile_merges(merges: Sequence[Merge]) -> TokenAutomaton:
    """Compile BPE merges, listed in descending priority order, into an automaton."""
    arc_ids, range_ends = _number_arcs(merges)
    targets = _add_gadgets(merges, arc_ids, range_ends)
    gaps = array(targets[SINGLE_BYTES[0]].typecode)
    for token in arc_ids:
        gaps.extend(targets.get(token, ()))
    gap_offsets = array(
        "i", accumulate((len(targets.get(token, ())) for token in arc_ids), initial=0)
    )

    prefixes = sorted(
        {token[:end] for token in targets for end in range(len(token) + 1)},
        key=lambda p: (len(p), p),
    )
    child_counts = Counter(prefix[:-1] for prefix in prefixes[1:])
    longest_arc = {b"": NO_ARC}
    for prefix in prefixes[1:]:
        longest_arc[prefix] = (
            arc_ids[prefix] if prefix in targets else longest_arc[prefix[:-1]]
        )
    return TokenAutomaton(
        labels=list(arc_ids),
        gaps=gaps,
        gap_offsets=gap_offsets,
        first_child=array(
            "i", accumulate((child_counts[prefix] for prefix in prefixes), initial=1)
        ),
        byte_into=b"".join(prefix[-1:] or b"\0" for prefix in prefixes),
        longest_arc_at=array("i", longest_arc.values()),
        next_shorter_arc=array(
            "i", (longest_arc.get(token[:-1], NO_ARC) for token in arc_ids)
        ),
    )
