"""Set-similarity join within one size-bounded block.

Candidates are pruned with the prefix, length, positional and suffix filters of PPJoin+ (Xiao, Wang, Lin and Yu,
2008), then verified with an exact overlap count. Each filter is vectorized over all candidates of a set.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from docklake.llm.arrays import expand_ranges, from_lists, offsets_to_row_indices

SUFFIX_PARTS = 16


class _Block:
    """A prefix index over sets sorted by ascending size. Each set has one entry per shared shingle, rarest first."""

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self._above, self._below = threshold.as_integer_ratio()
        self._size = rows["size"].to_numpy()
        tokens, self._offsets = from_lists(rows["tokens"])
        distinct_tokens, self._rank = np.unique(tokens, return_inverse=True)
        self._ranks = len(distinct_tokens)
        self._owner = offsets_to_row_indices(self._offsets)
        self._sorted_keys = self._owner * self._ranks + self._rank
        self._rest = self._offsets[self._owner + 1] - np.arange(len(tokens))
        in_prefix = self._rest >= self._overlap_needed(2 * self._size)[self._owner]
        indexed_entries = np.flatnonzero(
            in_prefix & rows["resides"].to_numpy()[self._owner]
        )
        self._index = indexed_entries[np.argsort(self._rank[indexed_entries])]
        self._index_ranks = self._rank[self._index]

    def _overlap_needed(self, size_sum: np.ndarray) -> np.ndarray:
        return -(-self._above * size_sum // (self._above + self._below))

    def _first_common_entries(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Apply the prefix filter: locate the first prefix shingle that the probe shares with each indexed set."""
        min_overlap = -(-self._above * self._size[probe] // self._below)
        prefix = np.arange(
            self._offsets[probe], self._offsets[probe + 1] - min_overlap + 1
        )
        bounds = (
            np.searchsorted(self._index_ranks, self._rank[prefix], side)
            for side in ("left", "right")
        )
        prefix_idx, postings = expand_ranges(*bounds)
        _, first_idx = np.unique(self._owner[self._index[postings]], return_index=True)
        return prefix[prefix_idx[first_idx]], self._index[postings[first_idx]]

    def _suffix_bound(
        self, probe: int, probe_entries: np.ndarray, candidate_entries: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the suffix overlap with each candidate.

        Both suffixes are split at the same pivot shingles. The overlap in each part is at most the smaller side's size.
        """
        start, stop = self._offsets[probe : probe + 2]
        pivots = self._rank[
            start + (stop - start) * np.arange(SUFFIX_PARTS) // SUFFIX_PARTS
        ]
        boundaries = np.append(pivots, self._ranks)

        def compute_part_sizes(starts: np.ndarray) -> np.ndarray:
            positions = np.searchsorted(
                self._sorted_keys, self._owner[starts, None] * self._ranks + boundaries
            )
            return np.diff(np.maximum(positions, starts[:, None]))

        return np.minimum(
            compute_part_sizes(probe_entries), compute_part_sizes(candidate_entries)
        ).sum(axis=1)

    def _overlap(self, probe: int, candidate_entries: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(self._ranks, bool)
        in_probe[self._rank[self._offsets[probe] : self._offsets[probe + 1]]] = True
        pair_idx, entries = expand_ranges(
            candidate_entries, candidate_entries + self._rest[candidate_entries]
        )
        return np.bincount(
            pair_idx[in_probe[self._rank[entries]]], minlength=len(candidate_entries)
        )

    def partners(self, probe: int, component_ids: np.ndarray) -> np.ndarray:
        """Return the indexed sets that precede the probe, belong to another component and meet the threshold."""
        probe_entries, candidate_entries = self._first_common_entries(probe)
        candidates = self._owner[candidate_entries]
        min_overlap = self._overlap_needed(self._size[probe] + self._size[candidates])
        is_eligible = (candidates < probe) & (
            component_ids[candidates] != component_ids[probe]
        )
        passes_length_filter = (
            self._size[candidates] * self._below >= self._size[probe] * self._above
        )
        passes_positional_filter = (
            np.minimum(self._rest[probe_entries], self._rest[candidate_entries])
            >= min_overlap
        )
        idx = np.flatnonzero(
            is_eligible & passes_length_filter & passes_positional_filter
        )
        if len(idx):
            idx = idx[
                self._suffix_bound(probe, probe_entries[idx], candidate_entries[idx])
                >= min_overlap[idx]
            ]
            idx = idx[self._overlap(probe, candidate_entries[idx]) >= min_overlap[idx]]
        return candidates[idx]


def link_similar_sets(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare each probe set (flagged by ``visits``) with the smaller indexed sets (flagged by ``resides``).

    Returns a spanning forest of the edges between their components, so the result has fewer rows than the block.
    """
    rows = rows.sort_by([("size", "ascending"), ("node", "ascending")])
    block = _Block(rows, threshold)
    component_ids = rows["component"].to_numpy().copy()
    sources, targets = [], []
    for probe in np.flatnonzero(rows["visits"].to_numpy()):
        for matched_component in set(
            component_ids[block.partners(probe, component_ids)].tolist()
        ):
            sources.append(component_ids[probe])
            targets.append(matched_component)
            component_ids[component_ids == matched_component] = component_ids[probe]
    return pa.table(
        {
            "source": pa.array(sources, pa.int64()),
            "target": pa.array(targets, pa.int64()),
        }
    )
