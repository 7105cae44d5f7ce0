"""Credential detection and redaction.

Regular expressions detect secrets with a known format. Other long strings are classified by two character-level
Markov models, one for random strings and one for ordinary identifiers. A string is flagged as a secret if its
likelihood is much higher under the first model.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.llm.arrays import offsets_to_row_indices, unpack
from docklake.llm.batches import map_texts

# Regex and minimum secret length for each kind. The only capture group is the secret value.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
    "random": (r"([A-Za-z0-9+/_-]{20,}={0,2})", 20),
}
MODEL_KIND = "random"
MIN_DISTINCT_CHARACTERS = 11

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-=",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# Symbol 0 represents both start-of-string padding and any byte outside the alphabet.
SYMBOL_OF_BYTE = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
CLASS_OF_SYMBOL = np.repeat(
    np.arange(len(CHARACTER_CLASSES) + 1), [1, *map(len, CHARACTER_CLASSES)]
)
SYMBOLS = len(ALPHABET) + 1
# Weight of the lower-order estimate, in pseudocounts.
SMOOTHING = 100.0

Span = tuple[str, int, int]
SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretScanner:
    """``bits[a, b, c]`` is the log2 likelihood ratio (secret to non-secret) of symbol ``c`` following ``a``, ``b``."""

    bits: np.ndarray
    min_bits_per_character: float

    def spans(self, text: Column | str) -> Column:
        """Return each secret's ``kind``, ``start`` and exclusive ``end``, with offsets in code points.

        Spans are sorted by start, then in ``SECRET_PATTERNS`` order. Each covers the full match, so an assignment's
        span starts at its keyword. Spans of one kind are leftmost and don't overlap; those of different kinds may.
        A ``random`` span is reported only if no other span contains it. Null and empty texts have no spans.
        """
        return map_texts(
            lambda texts: pa.array(self._find(texts), SPANS_TYPE),
            text,
            "array<struct<kind:string,start:bigint,end:bigint>>",
        )

    def redact(self, text: Column | str, replacement: str = "<SECRET>") -> Column:
        """Replace each secret with ``replacement``, merging overlaps. Assignment keywords and nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            findings = self._find(texts, values_only=True)
            redacted = [
                _replace_spans(texts[row].as_py(), spans, replacement)
                for row, spans in enumerate(findings)
                if spans
            ]
            return pc.replace_with_mask(
                texts,
                pa.array(map(bool, findings), pa.bool_()),
                pa.array(redacted, texts.type),
            )

        return F.when(F.isnotnull(text), map_texts(redact_batch, text, "string"))

    def looks_random(self, candidates: list[str]) -> np.ndarray:
        """Flag secrets by log-likelihood ratio. Numbers and separator lines have too few distinct characters."""
        data, offsets = unpack(
            pa.array([f"  {candidate}" for candidate in candidates], pa.string())
        )
        symbols = SYMBOL_OF_BYTE[data]
        bits = self.bits[symbols[:-2], symbols[1:-1], symbols[2:]] * (symbols[2:] > 0)
        log_ratio = np.bincount(
            offsets_to_row_indices(offsets)[2:], bits, len(candidates)
        )
        num_distinct = np.array([len(set(candidate)) for candidate in candidates])
        return (log_ratio >= self.min_bits_per_character * (np.diff(offsets) - 2)) & (
            num_distinct >= MIN_DISTINCT_CHARACTERS
        )

    def _find(self, texts: pa.Array, values_only: bool = False) -> list[list[Span]]:
        findings: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            # Prefilter with Arrow's regex engine, which is much faster but doesn't return match offsets.
            rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
            matches = [
                (row, match)
                for row, text in zip(rows.to_pylist(), texts.take(rows).to_pylist())
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[1]) >= min_length
            ]
            if kind == MODEL_KIND:
                matches = [
                    matches[i]
                    for i in np.flatnonzero(
                        self.looks_random([match[1] for _, match in matches])
                    )
                ]
            for row, match in matches:
                findings[row].append((kind, *match.span(1 if values_only else 0)))
        return [_resolve_spans(spans) for spans in findings]


def _resolve_spans(spans: list[Span]) -> list[Span]:
    resolved, max_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != MODEL_KIND or end > max_end:
            resolved.append((kind, start, end))
        max_end = max(max_end, end)
    return resolved


def _replace_spans(text: str, spans: list[Span], replacement: str) -> str:
    parts, max_end = [], 0
    for _, start, end in spans:
        if start >= max_end:
            parts += text[max_end:start], replacement
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]


def _smoothed_probabilities(
    counts: np.ndarray, prior: np.ndarray | float
) -> np.ndarray:
    return (counts + SMOOTHING * prior) / (
        counts.sum(axis=-1, keepdims=True) + SMOOTHING
    )


def _transition_probabilities(triples: np.ndarray) -> np.ndarray:
    """Interpolate trigram, bigram and character-class estimates, so unseen words are not over-penalised."""
    bigram_counts = triples.sum(axis=0)
    same_class = (CLASS_OF_SYMBOL[:, None] == CLASS_OF_SYMBOL).astype(float)
    class_probs = _smoothed_probabilities(
        same_class @ bigram_counts @ (same_class / same_class.sum(axis=0)), 1 / SYMBOLS
    )
    bigram_probs = _smoothed_probabilities(bigram_counts, class_probs)
    return (
        0.5 * _smoothed_probabilities(triples, bigram_probs)
        + 0.3 * bigram_probs
        + 0.2 * class_probs
    )


def fit_secret_scanner(
    samples: DataFrame, min_bits_per_character: float = 0.5
) -> SecretScanner:
    """Train both models on all rows of ``sample`` (a string) and ``is_secret``; see ``generate_secret_samples``.

    Character trigrams are counted in Spark, and the alphabet size bounds the collected result. Rows with a null are
    ignored. Without samples of both classes, only known-format secrets are detected.
    """
    non_alphabet_pattern = f"[^{re.escape(ALPHABET)}]"
    padded = F.concat(
        F.lit("  "), F.regexp_replace("sample", non_alphabet_pattern, " ")
    )
    trigram = F.explode(F.regexp_extract_all(padded, F.lit("(?=(..[^ ]))")))
    trigrams = samples.dropna(subset="is_secret").select(
        F.col("is_secret").cast("int"), trigram.alias("triple")
    )
    trigram_counts = trigrams.groupBy("is_secret", "triple").count().toArrow()
    counts = np.zeros((2, SYMBOLS, SYMBOLS, SYMBOLS))
    first, second, third = (
        SYMBOL_OF_BYTE[unpack(trigram_counts["triple"])[0]].reshape(-1, 3).T
    )
    counts[trigram_counts["is_secret"].to_numpy(), first, second, third] = (
        trigram_counts["count"].to_numpy()
    )
    identifier_probs, secret_probs = map(_transition_probabilities, counts)
    bits = np.log2(secret_probs / identifier_probs) * (
        counts[0].any() and counts[1].any()
    )
    return SecretScanner(bits.astype(np.float32), min_bits_per_character)
