"""Detection of license notices in documents, including reflowed, commented-out or partly reworded notices."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from docklake.llm.alignment import align
from docklake.llm.batches import map_texts
from docklake.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from docklake.llm.words import NOT_ALPHANUMERIC, lookup_indices, split_words

WORD = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")
# Non-ASCII word separators: no-break space, copyright sign, guillemets, dashes and quotation marks.
TYPOGRAPHIC_SIGNS = r"[\x{A0}\x{A9}\x{AB}\x{BB}\x{2010}-\x{201F}]"

MATCH_FIELDS = [
    ("license", pa.string()),
    ("coverage", pa.float64()),
    ("start", pa.int64()),
    ("end", pa.int64()),
]


class _Pattern(NamedTuple):
    """A license template and its keywords, encoded as term ids."""

    license: str
    terms: list[int]
    key_terms: list[int]


class _Match(NamedTuple):
    license: str
    coverage: float
    first_word: int
    last_word: int
    matched_words: int


class LicenseScanner:
    """Finds passages that contain at least ``min_coverage`` of a template's words in order, and all its keywords."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
        min_coverage: float = 0.8,
    ):
        self._min_coverage = min_coverage
        texts = [
            text
            for template in templates
            for text in (template.text, template.key_words)
        ]
        words = split_words(
            _strip_typographic_signs(pa.array(texts, pa.string())), NOT_ALPHANUMERIC
        )
        encoded = [part.tolist() for part in np.split(words.codes, words.offsets[1:-1])]
        self._vocabulary = words.vocabulary
        self._patterns = [
            _Pattern(t.license, *codes)
            for t, *codes in zip(templates, encoded[::2], encoded[1::2])
        ]
        for pattern in self._patterns:
            if not pattern.key_terms or not set(pattern.key_terms) <= set(
                pattern.terms
            ):
                raise ValueError(
                    f"A template of {pattern.license} needs key words that its text contains."
                )

    def matches(self, text: Column | str) -> Column:
        """Return every notice in the full text, in order, as ``license``, ``coverage``, ``start`` and ``end``.

        Offsets are in code points. Overlapping matches are resolved by most matched words, then highest coverage,
        then license name in ascending order. Null and empty texts have no matches.
        """
        return map_texts(
            self._scan,
            text,
            "array<struct<license:string,coverage:double,start:bigint,end:bigint>>",
        )

    def _scan(self, texts: pa.Array) -> pa.Array:
        texts = _strip_typographic_signs(texts)
        words = split_words(texts, NOT_ALPHANUMERIC)
        word_to_term = lookup_indices(words.vocabulary, self._vocabulary)
        row, code = words.distinct_pairs()
        row = row[word_to_term[code] >= 0]
        term = word_to_term[code][word_to_term[code] >= 0]
        row_matches: list[list[_Match]] = [[] for _ in range(len(texts))]
        for pattern in self._patterns:
            # Prefilter: only align texts that contain all keywords and enough template words, in any order.
            max_hits = np.bincount(
                row,
                np.bincount(pattern.terms, minlength=len(self._vocabulary))[term],
                len(texts),
            )
            key_hits = np.bincount(
                row[np.isin(term, pattern.key_terms)], minlength=len(texts)
            )
            is_candidate = (key_hits == len(set(pattern.key_terms))) & (
                max_hits / len(pattern.terms) >= self._min_coverage
            )
            for row_idx in np.flatnonzero(is_candidate):
                terms = word_to_term[
                    words.codes[words.offsets[row_idx] : words.offsets[row_idx + 1]]
                ]
                row_matches[row_idx] += self._occurrences(terms, pattern)
        spans = [
            _resolve_match_spans(text.as_py(), matches) if matches else []
            for text, matches in zip(texts, row_matches)
        ]
        return pa.array(spans, pa.list_(pa.struct(MATCH_FIELDS)))

    def _occurrences(self, terms: np.ndarray, pattern: _Pattern) -> Iterator[_Match]:
        """Yield matches by aligning the template with a window around each occurrence of its first keyword."""
        anchor = pattern.terms.index(pattern.key_terms[0])
        padding = len(pattern.terms) // 4
        for position in np.flatnonzero(terms == pattern.key_terms[0]).tolist():
            start = max(position - anchor - padding, 0)
            window = terms[
                start : position - anchor + len(pattern.terms) + padding
            ].tolist()
            matched = [
                idx
                for idx, _ in align(
                    window, pattern.terms, fallback=[(position - start, anchor)]
                )
            ]
            coverage = len(matched) / len(pattern.terms)
            if coverage >= self._min_coverage and {
                window[idx] for idx in matched
            } >= set(pattern.key_terms):
                yield _Match(
                    pattern.license,
                    coverage,
                    start + matched[0],
                    start + matched[-1],
                    len(matched),
                )


def _strip_typographic_signs(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, TYPOGRAPHIC_SIGNS, " ")


def _resolve_match_spans(
    text: str, matches: list[_Match]
) -> list[tuple[str, float, int, int]]:
    """Return the best non-overlapping matches with their offsets in code points."""
    spans = [word.span() for word in WORD.finditer(text)]
    is_covered = np.zeros(len(spans), bool)
    selected = []
    for name, coverage, first, last, _ in sorted(
        matches, key=lambda m: (-m.matched_words, -m.coverage, m.license)
    ):
        if not is_covered[first : last + 1].any():
            is_covered[first : last + 1] = True
            selected.append((name, coverage, spans[first][0], spans[last][1]))
    return sorted(selected, key=lambda match: match[2])
