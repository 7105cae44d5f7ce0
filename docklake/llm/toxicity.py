"""A toxicity classifier trained to be invariant to the identity terms in a text.

Each word gets a probability of being abusive from its character n-grams, so inflected insults are recognised by
their stems. A text's score depends on its expected number of distinct abusive words, and only weakly on its length,
so abuse isn't diluted in long documents. Document-level labels are enough to train both stages.

Training uses counterfactual logit pairing (Garg et al., 2019): labelled sentences that contain an identity term are
paired with copies that substitute another term, and any difference between their logits is penalised.
"""

import random
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.llm.batches import map_texts, release_unused_memory
from docklake.llm.frames import sample_training_data, uniform_hash
from docklake.llm.learning import Adam
from docklake.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    lookup_indices,
    split_words,
    subword_hashes,
    word_hashes,
)

# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "nonbinary",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
)

SENTENCE = re.compile(r"[^.!?\n]+")
SWAPS_PER_SENTENCE = 2
SUBWORD_LENGTHS = range(3, 7)
MAX_FEATURES = 4096
TRAINING_STEPS = 150
LEARNING_RATE = 0.1
INITIAL_WEIGHT = 2.0
L1_PENALTY = 0.002
L2_PENALTY = 0.02
NEUTRAL_WORD_LOGIT = -6.0
# Added to a text's abusive word count to avoid log(0).
COUNT_SMOOTHING = 0.4
TYPICAL_WORD_COUNT = 150
# Initial values of the log count weight, the log length weight and the intercept.
INITIAL_TEXT_WEIGHTS = (2.0, 0.0, 0.0)
# Length may offset the borderline words that a long text has by chance, but must not become a predictor on its own.
LENGTH_WEIGHT_RANGE = (-0.25, 0.0)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _feature_hashes(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield np.arange(len(vocabulary)), word_hashes(vocabulary)
    yield from subword_hashes(vocabulary, SUBWORD_LENGTHS)


def _feature_hits(
    vocabulary: pa.Array, features: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for word_idx, hashes in _feature_hashes(vocabulary):
        feature_idx = lookup_indices(hashes, features)
        yield word_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]


def _feature_groups(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition the features by hash to limit peak memory, since counting them needs many times their size."""
    for word_idx, hashes in _feature_hashes(vocabulary):
        buckets = (hashes >> 61).astype(np.uint8)
        yield from (
            (word_idx[buckets == bucket], hashes[buckets == bucket])
            for bucket in range(8)
        )


class _FeatureOccurrences:
    """A sparse mapping from model features to words, and from those words to texts."""

    def __init__(self, words: TokenizedTexts, features: pa.Array):
        word_idx, self._feature = map(
            np.concatenate, zip(*_feature_hits(words.vocabulary, features))
        )
        matched_words, self._word = np.unique(word_idx, return_inverse=True)
        self._n_words = len(matched_words)
        text_idx, codes = words.distinct_pairs()
        codes = lookup_indices(codes, pa.array(matched_words))
        self._text = text_idx[codes >= 0]
        self._code = codes[codes >= 0]
        self._log_length = np.log((words.lengths + 1) / TYPICAL_WORD_COUNT)

    def logits(
        self, weights: np.ndarray, text_weights: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return each text's toxicity logit, and a function that backpropagates logit gradients to all weights."""
        probs = _sigmoid(
            np.bincount(self._word, weights[self._feature], self._n_words)
            + NEUTRAL_WORD_LOGIT
        )
        excess_probs = probs[self._code] - _sigmoid(NEUTRAL_WORD_LOGIT)
        count = (
            np.bincount(self._text, excess_probs, len(self._log_length))
            + COUNT_SMOOTHING
        )
        inputs = np.stack([np.log(count), self._log_length, np.ones(len(count))])

        def backward(logit_grad: np.ndarray) -> np.ndarray:
            word_grad = np.bincount(
                self._code,
                (logit_grad * text_weights[0] / count)[self._text],
                self._n_words,
            )
            feature_grad = np.bincount(
                self._feature,
                (word_grad * probs * (1 - probs))[self._word],
                len(weights),
            )
            return np.append(feature_grad, inputs @ logit_grad)

        return (text_weights[:, None] * inputs).sum(axis=0), backward


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, their ``weights``, and the ``text_weights`` that map abusive word count and length to a logit."""

    features: pa.Array
    weights: np.ndarray
    text_weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. A null text is scored as empty, with no abusive words."""
        return map_texts(self._probabilities, text, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        occurrences = _FeatureOccurrences(
            split_words(texts, NOT_ALPHANUMERIC), self.features
        )
        return pa.array(
            _sigmoid(occurrences.logits(self.weights, self.text_weights)[0])
        )


def counterfactual_pairs(
    texts: Sequence[str], groups: Sequence[Sequence[str]]
) -> tuple[list[str], list[str]]:
    """Return the sentences containing identity terms, and aligned copies with each term swapped within its group."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
    }
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, substitutes)) or '(?!)'})\b")
    rng = random.Random(0)
    sentences = (
        sentence for text in texts for sentence in SENTENCE.findall(text.lower())
    )
    originals = [
        sentence for sentence in sentences if pattern.search(sentence)
    ] * SWAPS_PER_SENTENCE
    return originals, [
        pattern.sub(lambda match: rng.choice(substitutes[match[0]]), sentence)
        for sentence in originals
    ]


def _select_features(
    words: TokenizedTexts, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the features most significantly overrepresented in toxic texts, with their log-likelihood ratios."""
    text_idx, codes = words.distinct_pairs()
    toxic_freq, doc_freq = (
        np.bincount(codes, weights, len(words.vocabulary))
        for weights in (labels[text_idx], None)
    )
    base_rate = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
    features = np.empty(0, np.uint64)
    llr_scores = np.empty(0)
    for word_idx, hashes in _feature_groups(words.vocabulary):
        distinct_hashes, feature_idx = np.unique(hashes, return_inverse=True)
        n_toxic = np.bincount(feature_idx, toxic_freq[word_idx])
        n_total = np.bincount(feature_idx, doc_freq[word_idx])
        rate = (n_toxic + base_rate) / (n_total + 1)
        llr = n_toxic * np.log(rate / base_rate) + (n_total - n_toxic) * np.log(
            (1 - rate) / (1 - base_rate)
        )
        features = np.append(features, distinct_hashes[rate > base_rate])
        llr_scores = np.append(llr_scores, llr[rate > base_rate])
    top_idx = np.argsort(-llr_scores, kind="stable")[:MAX_FEATURES]
    return pa.array(features[top_idx]), llr_scores[top_idx]


def _train(
    texts: pa.Array,
    labels: np.ndarray,
    toxic_rate: float,
    groups: Sequence[Sequence[str]],
    pairing: float,
) -> ToxicityModel:
    words = split_words(texts, NOT_ALPHANUMERIC)
    release_unused_memory()
    features, llr_scores = _select_features(words, labels)
    labelled = _FeatureOccurrences(words, features)
    originals, swapped = (
        _FeatureOccurrences(
            split_words(pa.array(sentences, pa.string()), NOT_ALPHANUMERIC), features
        )
        for sentences in counterfactual_pairs(texts.to_pylist(), groups)
    )
    # Reweight the classes to correct for the oversampling of toxic texts.
    sample_weights = (
        np.where(labels, toxic_rate, 1 - toxic_rate)
        * len(labels)
        / np.bincount(labels, minlength=2)[labels]
    )
    # Less significant features get lower initial weights and stronger regularisation, so reliable words dominate.
    penalty_scale = (
        1 + (np.log(len(words.vocabulary) + 2) / np.maximum(llr_scores, 0.1)) ** 2
    ) ** 2
    parameters = np.append(INITIAL_WEIGHT / penalty_scale, INITIAL_TEXT_WEIGHTS)
    weights, text_weights = np.split(parameters, [len(features)])
    optimizer = Adam([parameters])
    for step in range(TRAINING_STEPS):
        logits, backward = labelled.logits(weights, text_weights)
        original_logits, original_backward = originals.logits(weights, text_weights)
        swapped_logits, swapped_backward = swapped.logits(weights, text_weights)
        pair_grad = pairing * (original_logits - swapped_logits) / SWAPS_PER_SENTENCE
        grad = (
            backward(sample_weights * (_sigmoid(logits) - labels))
            + original_backward(pair_grad)
            - swapped_backward(pair_grad)
        )
        grad[: len(weights)] += penalty_scale * (L1_PENALTY + L2_PENALTY * weights)
        optimizer.step([grad], LEARNING_RATE * (1 - step / TRAINING_STEPS))
        np.maximum(weights, 0, out=weights)
        text_weights[1] = np.clip(text_weights[1], *LENGTH_WEIGHT_RANGE)
    return ToxicityModel(
        features.filter(weights > 0), weights[weights > 0], text_weights
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    sample_rows: int = 40_000,
    sample_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks 1 (toxic) or 0.

    The sample is capped at ``sample_rows`` labels and ``sample_bytes`` of text, with both limits split evenly between
    the classes. ``identity_terms`` are groups of at least two lower-case terms, and ``pairing`` weights the squared
    logit difference of a counterfactual pair relative to the loss of one labelled text. Null ids and labels are
    ignored, texts are deduplicated, and an id with both labels is toxic. Without toxic examples, every text scores low.
    """
    labels = (
        labels.select(id_col, F.col(label_col).cast("int"))
        .toDF("id", "label")
        .dropna()
        .filter("label in (0, 1)")
    )
    labels = labels.groupBy("id").agg(F.max("label").alias("label"))
    n_clean, n_toxic = labels.agg(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    ).first()
    approx_rank = uniform_hash("id") * F.when(F.col("label") == 1, n_toxic).otherwise(
        n_clean
    )
    sampled_labels = (
        labels.filter(approx_rank <= sample_rows / 2)
        .orderBy(approx_rank, "id")
        .limit(sample_rows)
    )
    examples = (
        documents.select(id_col, text_col)
        .toDF("id", "text")
        .join(F.broadcast(sampled_labels), "id")
    )
    sample = sample_training_data(examples, "text", "label", sample_bytes).toArrow()
    return _train(
        sample["text"],
        sample["label"].to_numpy(),
        n_toxic / max(n_clean + n_toxic, 1),
        identity_terms,
        pairing,
    )
