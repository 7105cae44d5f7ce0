"""Vectorized word tokenization that avoids creating a Python object per word."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from docklake.llm.arrays import pack, offsets_to_row_indices, run_start_mask, unpack

# Separator sets. Non-ASCII characters are always treated as part of a word.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

ASCII_LOWER_CASE = bytes(range(256)).lower()
# 2^64 divided by the golden ratio, an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word code) pairs as two parallel arrays."""
        vocab_size = max(len(self.vocabulary), 1)
        pairs = np.sort(offsets_to_row_indices(self.offsets) * vocab_size + self.codes)
        return np.divmod(pairs[run_start_mask(pairs)], vocab_size)


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Tokenize texts into maximal runs of characters not in ``separators``, lowercasing ASCII letters."""
    data, byte_offsets = unpack(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    is_word_start = run_start_mask(in_word)
    is_word_start[byte_offsets[byte_offsets < len(data)]] = True
    is_word_start &= in_word
    word_bytes = np.frombuffer(raw.translate(ASCII_LOWER_CASE, separators), np.uint8)
    encoded = pack(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_word_start), byte_offsets)
    return TokenizedTexts(
        encoded.dictionary.view(pa.string()), encoded.indices.to_numpy(), offsets
    )


def lookup_indices(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def subword_hashes(
    words: pa.Array, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the word index and 64-bit hash of every character n-gram.

    Words are lowercased and padded with spaces to distinguish prefixes and suffixes from interior n-grams.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
    code_points = np.frombuffer(
        unpack(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    word_idx = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, lengths.stop):
        ngram_ends = slice(length - 1, None)
        hashes = (
            hashes[: len(word_idx[ngram_ends])] + code_points[ngram_ends]
        ) * HASH_MULTIPLIER
        if length in lengths:
            in_same_word = word_idx[: len(hashes)] == word_idx[ngram_ends]
            yield word_idx[ngram_ends][in_same_word], hashes[in_same_word]
