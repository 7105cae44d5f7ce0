"""Language identification using a linear softmax classifier over mean-pooled hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Held-out texts are
used to calibrate its confidence by text length and to set the rejection thresholds.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from docklake.llm.batches import map_texts
from docklake.llm.frames import sample_training_data
from docklake.llm.learning import softmax
from docklake.llm.words import NOT_LETTERS, TokenizedTexts, split_words, subword_hashes

UNDETERMINED = "und"
LETTER = r"\p{L}"
SUBWORD_LENGTHS = range(1, 5)
BUCKET_BITS = 18
DIMENSIONS = 16

STEPS_PER_LANGUAGE = 200
PASSAGES_PER_STEP = 64
MAX_PASSAGE_WORDS = 12
LEARNING_RATE = 1.0
HOLDOUT_INTERVAL = 5
CALIBRATION_PASSAGES = 4000
MAX_CALIBRATION_WORDS = 256


def _subword_buckets(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for word_ids, hashes in subword_hashes(vocabulary, SUBWORD_LENGTHS):
        yield word_ids.astype(np.intp), (hashes >> 64 - BUCKET_BITS).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``embeddings`` has shape (dimensions, buckets); ``head`` maps their mean to logits."""

    languages: list[str]
    embeddings: np.ndarray
    head: np.ndarray
    # Logits are scaled by ``sharpness * subword_counts ** length_power``, since longer texts warrant more confidence.
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.0
    min_margin: float = 0.0

    def predict(self, text: Column | str) -> Column:
        """Return the most likely ``lang`` of the full text, its probability as ``score``, and a ``rejected`` flag.

        A prediction is rejected if its score is too low for the target precision, or if its logit margin is far
        below that of real texts. Ties resolve to the first language in sorted order. A null text or one without
        letters is ``und`` with score 0 and rejected, as is every text if the model had no training data.
        """
        return map_texts(
            self._predict, text, "lang string, score double, rejected boolean"
        )

    def logits(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated, zero-centered logits and the subword count of each text."""
        word_sums = np.zeros((len(self.embeddings) + 1, len(words.vocabulary)))
        for word_ids, bucket_ids in _subword_buckets(words.vocabulary):
            word_sums[0] += np.bincount(word_ids, minlength=len(words.vocabulary))
            for total, weights in zip(word_sums[1:], self.embeddings):
                total += np.bincount(
                    word_ids, weights[bucket_ids], len(words.vocabulary)
                )
        row_idx = offsets_to_row_indices(words.offsets)
        sums = np.stack(
            [
                np.bincount(row_idx, values[words.codes], len(words.lengths))
                for values in word_sums
            ],
            axis=1,
        )
        subword_counts = np.maximum(sums[:, :1], 1)
        logits = sums[:, 1:] / subword_counts @ self.head
        return logits - logits.mean(axis=1, keepdims=True), subword_counts

    def _predict(self, texts: pa.Array) -> pa.Array:
        logits, subword_counts = self.logits(split_words(texts, NOT_LETTERS))
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        lang = np.where(
            has_letter,
            np.array(self.languages, object)[logits.argmax(axis=1)],
            UNDETERMINED,
        )
        score = softmax(
            logits * self.sharpness * subword_counts**self.length_power
        ).max(axis=1) * (lang != UNDETERMINED)
        rejected = (
            (lang == UNDETERMINED)
            | (score < self.min_score)
            | (logits.max(axis=1) < self.min_margin)
        )
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), score, rejected],
            ["lang", "score", "rejected"],
        )


class _PassageSampler:
    """Samples contiguous word spans from a subset of the texts, balanced by language and biased toward short spans."""

    def __init__(self, words: TokenizedTexts, labels: np.ndarray, mask: np.ndarray):
        self._words = words
        self._labels = labels
        self._random = np.random.default_rng(0)
        weights = mask / np.maximum(np.bincount(labels, mask), 1)[labels]
        self._cumulative = np.cumsum(weights)

    def draw(self, count: int, max_words: int) -> tuple[TokenizedTexts, np.ndarray]:
        """Sample ``count`` passages and return them with their labels."""
        row_idx = np.searchsorted(
            self._cumulative, self._random.random(count) * self._cumulative[-1], "right"
        )
        text_start = self._words.offsets[row_idx]
        text_end = self._words.offsets[row_idx + 1]
        length = np.minimum(
            ((max_words + 1) ** self._random.random(count)).astype(np.int64),
            text_end - text_start,
        )
        start = self._random.integers(text_start, text_end - length + 1)
        codes = self._words.codes[expand_ranges(start, start + length)[1]]
        return (
            TokenizedTexts(self._words.vocabulary, codes, lengths_to_offsets(length)),
            self._labels[row_idx],
        )


def _train_sgd(
    languages: list[str], vocabulary: pa.Array, sampler: _PassageSampler
) -> LanguageModel:
    """Minimize cross-entropy on short passages with SGD, decaying the learning rate linearly to zero."""
    word_ids, bucket_ids = map(np.concatenate, zip(*_subword_buckets(vocabulary)))
    word_buckets = bucket_ids[np.argsort(word_ids, kind="stable")]
    offsets = lengths_to_offsets(np.bincount(word_ids))
    # Initialize to zero so that subwords unseen in training don't favor any language.
    embeddings = np.zeros((DIMENSIONS, 1 << BUCKET_BITS))
    head = np.random.default_rng(0).normal(
        0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))
    )
    num_steps = STEPS_PER_LANGUAGE * len(languages)
    for step in range(num_steps):
        batch, labels = sampler.draw(PASSAGES_PER_STEP, MAX_PASSAGE_WORDS)
        token_idx, subword_idx = expand_ranges(
            offsets[batch.codes], offsets[batch.codes + 1]
        )
        row_idx, batch_buckets = (
            offsets_to_row_indices(batch.offsets)[token_idx],
            word_buckets[subword_idx],
        )
        subword_counts = np.bincount(row_idx)
        hidden = np.stack(
            [
                np.bincount(row_idx, weights[batch_buckets]) / subword_counts
                for weights in embeddings
            ]
        )
        error = softmax(hidden.T @ head)
        error[np.arange(len(labels)), labels] -= 1
        error *= LEARNING_RATE * (1 - step / num_steps)
        for weights, update in zip(embeddings, head @ error.T / subword_counts):
            np.subtract.at(weights, batch_buckets, update[row_idx])
        head -= hidden @ error / len(labels) ** 0.5
    # The head's rank is at most the number of languages, so project the embeddings onto that subspace.
    basis, head = np.linalg.qr(head)
    return LanguageModel(languages, (basis.T @ embeddings).astype(np.float32), head)


def _calibrate(
    model: LanguageModel, sampler: _PassageSampler, precision: float
) -> LanguageModel:
    batch, labels = sampler.draw(CALIBRATION_PASSAGES, MAX_CALIBRATION_WORDS)
    logits, subword_counts = model.logits(batch)

    def log_likelihood(params: tuple[float, float]) -> float:
        probabilities = softmax(logits * params[0] * subword_counts ** params[1])
        return np.log(probabilities[np.arange(len(labels)), labels] + 1e-6).sum()

    sharpness, power = max(
        product(np.geomspace(0.01, 10, 19), np.linspace(0, 1, 5)), key=log_likelihood
    )
    scores = softmax(logits * sharpness * subword_counts**power).max(axis=1)
    is_correct = logits.argmax(axis=1) == labels
    descending_order = np.argsort(-scores)
    meets_precision = np.cumsum(is_correct[descending_order]) >= precision * np.arange(
        1, len(labels) + 1
    )
    min_score = scores[descending_order][meets_precision].min(initial=precision)
    min_margin = np.quantile(logits.max(axis=1), 0.5) / 4
    return replace(
        model,
        sharpness=sharpness,
        length_power=power,
        min_score=min_score,
        min_margin=min_margin,
    )


def fit_language_model(
    documents: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_bytes: int = 4 << 20,
    precision: float = 0.99,
) -> LanguageModel:
    """Train a language classifier on at most ``sample_bytes`` of whole texts, with an equal budget per language.

    ``precision`` is the target fraction of correct predictions among the held-out passages that aren't rejected.
    Rows with a null label or no letters are ignored, and duplicate texts count once.
    """
    examples = documents.filter(F.col(text_col).rlike(LETTER))
    sample = sample_training_data(
        examples, text_col, F.col(label_col).cast("string"), sample_bytes
    ).toArrow()
    if not sample.num_rows:
        return LanguageModel(
            [UNDETERMINED],
            np.zeros((0, 1 << BUCKET_BITS), np.float32),
            np.zeros((0, 1)),
        )
    sample = sample.sort_by("label")
    languages, first_idx, labels = np.unique(
        sample["label"].to_pylist(), return_index=True, return_inverse=True
    )
    words = split_words(sample["text"], NOT_LETTERS)
    is_holdout = (
        np.arange(len(labels)) - first_idx[labels] + 1
    ) % HOLDOUT_INTERVAL == 0
    model = _train_sgd(
        languages.tolist(),
        words.vocabulary,
        _PassageSampler(words, labels, ~is_holdout),
    )
    return _calibrate(
        model,
        _PassageSampler(words, labels, is_holdout if is_holdout.any() else ~is_holdout),
        precision,
    )
