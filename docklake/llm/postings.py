"""Positional posting lists and phrase search for a single index segment."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from docklake.llm.arrays import (
    bounded_slices,
    expand_ranges,
    lengths_to_offsets,
    pack,
    offsets_to_row_indices,
    to_lists,
    unpack,
)
from docklake.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    lookup_indices,
    split_words,
)

MAX_CANDIDATES_PER_BATCH = 1 << 20
# Postings are encoded as ``term * STRIDE + position``, so one sorted array holds every term's posting list.
STRIDE = 1 << 33


def build_inverted_index(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build a single index row that maps each term to its word positions in the concatenated documents."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    postings = np.sort(
        words.codes.astype(np.int64) * STRIDE + np.arange(len(words.codes))
    )
    return pa.record_batch(
        {
            "doc_ids": to_lists(doc_ids, [0, len(doc_ids)]),
            "doc_lengths": to_lists(words.lengths, [0, len(doc_ids)]),
            "terms": to_lists(words.vocabulary, [0, len(words.vocabulary)]),
            "term_counts": pack(
                np.bincount(words.codes).astype(np.int32), [0, len(words.vocabulary)]
            ),
            "positions": pack((postings % STRIDE).astype(np.int32), [0, len(postings)]),
        }
    )


@dataclass(frozen=True)
class Phrases:
    """Query phrases. Phrase ``i`` spans ``length[i]`` words starting at ``first[i]`` and belongs to ``item[i]``."""

    item_ids: pa.Array
    words: TokenizedTexts
    item: np.ndarray
    first: np.ndarray
    length: np.ndarray

    @classmethod
    def of_items(cls, items: pa.Table, window: int | None) -> "Phrases":
        """Split items into n-grams of ``window`` words, using the whole item if it is shorter or there is no window."""
        words = split_words(items["text"], NOT_ALPHANUMERIC)
        lengths = np.clip(words.lengths, 1, window)
        item_idx, starts = expand_ranges(
            words.offsets[:-1], words.offsets[1:] - lengths + 1
        )
        return cls(
            items["item_id"].combine_chunks(),
            words,
            item_idx,
            starts,
            lengths[item_idx],
        )


def _merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


class Segment:
    """A single index row, decoded for searching."""

    def __init__(self, row: pa.RecordBatch):
        self._row = row
        self._doc_offsets = lengths_to_offsets(row["doc_lengths"].flatten().to_numpy())
        self._counts = unpack(row["term_counts"], np.int32)[0]
        self._term_offsets = lengths_to_offsets(self._counts)
        self._positions = unpack(row["positions"], np.int32)[0]
        postings = offsets_to_row_indices(self._term_offsets) * STRIDE + self._positions
        self._postings = np.append(postings, len(self._counts) * STRIDE)

    def _next_position(self, term: np.ndarray, min_position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_position``, or a position beyond the segment if none."""
        return (
            self._postings[
                np.searchsorted(self._postings, term * STRIDE + min_position)
            ]
            - term * STRIDE
        )

    def _document_at(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_offsets, position, "right") - 1

    def _intersect(
        self, terms: np.ndarray, lengths: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase indices and starts where every term occurs at its offset, or at most ``slop`` later."""
        offsets = lengths_to_offsets(lengths)
        frequency_order = np.lexsort(
            (self._counts[terms], offsets_to_row_indices(offsets))
        )
        rarest = frequency_order[offsets[:-1]]
        phrase, posting = expand_ranges(
            self._term_offsets[terms[rarest]], self._term_offsets[terms[rarest] + 1]
        )
        starts = (self._positions[posting] - (rarest - offsets[:-1])[phrase])[
            :, None
        ] - np.arange(slop + 1)
        phrase, start = np.divmod(
            (phrase[:, None] * STRIDE + starts)[starts >= 0], STRIDE
        )
        step = 1
        while (lengths[phrase] > step).any():
            word_idx = frequency_order[
                offsets[phrase] + np.minimum(step, lengths[phrase] - 1)
            ]
            expected = start + word_idx - offsets[phrase]
            is_match = self._next_position(terms[word_idx], expected) <= expected + slop
            phrase = phrase[is_match]
            start = start[is_match]
            step = step + 1
        return phrase, start

    def _occurrences(
        self, terms: np.ndarray, lengths: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the phrase index, start and end of each match that does not cross a document boundary."""
        phrase, start = self._intersect(terms, lengths, slop)
        end = start + lengths[phrase]
        if slop:
            first_word = lengths_to_offsets(lengths)[phrase]
            start = self._next_position(terms[first_word], start)
            end = start + 1
            for offset in range(1, lengths[phrase].max(initial=0)):
                active = (lengths[phrase] > offset) & (end <= len(self._positions))
                end[active] = (
                    self._next_position(terms[first_word[active] + offset], end[active])
                    + 1
                )
        valid = (end - start <= lengths[phrase] + slop) & (end <= len(self._positions))
        valid &= self._document_at(start) == self._document_at(end - 1)
        return phrase[valid], start[valid], end[valid]

    def search(self, phrases: Phrases, slop: int) -> pa.RecordBatch:
        """Return the merged word spans matched by each item's phrases in each document."""
        word_to_term = lookup_indices(
            phrases.words.vocabulary, self._row["terms"].flatten().cast(pa.string())
        )
        terms = word_to_term[phrases.words.codes].astype(np.int64)
        missing_cumsum = lengths_to_offsets(terms < 0)
        in_vocab = (
            missing_cumsum[phrases.first + phrases.length]
            == missing_cumsum[phrases.first]
        )
        item_idx = phrases.item[in_vocab]
        first_word = phrases.first[in_vocab]
        lengths = phrases.length[in_vocab]
        terms = terms[expand_ranges(first_word, first_word + lengths)[1]]
        offsets = lengths_to_offsets(lengths)
        candidate_counts = np.minimum.reduceat(
            self._counts[terms], offsets[:-1]
        ).astype(np.int64) * (slop + 1)

        starts = ends = np.empty(0, np.int64)
        for batch in bounded_slices(candidate_counts, MAX_CANDIDATES_PER_BATCH):
            phrase, start, end = self._occurrences(
                terms[offsets[batch.start] : offsets[batch.stop]], lengths[batch], slop
            )
            base = item_idx[batch][phrase] * STRIDE
            starts, ends = _merge_overlaps(
                np.append(starts, base + start), np.append(ends, base + end)
            )

        item_idx, start = np.divmod(starts, STRIDE)
        ordinal = self._document_at(start)
        return pa.record_batch(
            {
                "segment": pa.repeat(self._row["segment"][0], len(start)),
                "ordinal": ordinal.astype(np.int32),
                "doc_id": self._row["doc_ids"].flatten().take(ordinal),
                "item_id": phrases.item_ids.take(item_idx),
                "start": start - self._doc_offsets[ordinal],
                "end": ends % STRIDE - self._doc_offsets[ordinal],
            }
        )
