"""Byte-level BPE encoding and decoding of text columns using a compiled token automaton."""

import json
import os
from array import array
from collections.abc import Mapping, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from docklake.llm.arrays import pack, to_lists, unpack
from docklake.llm.batches import map_texts
from docklake.llm.bpe_automaton import Merge, compile_merges

# Letters and digits assigned after Unicode 16. The tokenizers library treats them as symbols.
NEWER_CHARACTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
LETTER = rf"[a-zA-Z[\p{{L}}--[{NEWER_CHARACTERS}]]]"
DIGIT = rf"[0-9[\p{{N}}--[{NEWER_CHARACTERS}]]]"
SYMBOL = rf"[[^\s\p{{L}}\p{{N}}]{NEWER_CHARACTERS}]"
# Byte-level pre-tokenization splits text into contractions, letters, digits, symbols and whitespace.
PRETOKENIZE_PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{DIGIT}+| ?{SYMBOL}+|\s+(?!\S)|\s+",
    regex.VERSION1,
)
# UTF-8 leading bytes that never start a whitespace character.
NON_WHITESPACE_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Bytes that map to the same code point in a vocabulary file. The rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = bytes([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])

# Frequent words appear early in a task, so the cache does not evict entries once full.
CACHE_ENTRIES = 170_000
MAX_CACHED_LENGTH = 32


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, without normalisation, dropout or affixes."
        )


class BpeTokenizer:
    """Byte-level BPE tokenizer that converts between text and token ID columns.

    Null text produces no tokens. Special tokens are recognized anywhere in the input
    but are never added automatically. No truncation or padding is applied.
    """

    def __init__(
        self,
        merges: Sequence[Merge],
        ids: Mapping[bytes, int],
        special_ids: Mapping[str, int],
    ):
        self._automaton = compile_merges(merges)
        self._id_of_arc = [
            array("i", [ids[label]]).tobytes() for label in self._automaton.labels
        ]
        self._special_ids = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in special_ids.items()
        }
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        labels = {token_id: label for label, token_id in ids.items()}
        labels |= {token_id: token.encode() for token, token_id in special_ids.items()}
        self._labels = pa.array(
            [labels.get(token_id, b"") for token_id in range(max(labels) + 2)],
            pa.binary(),
        )
        # A space followed by one of these bytes always starts a word, regardless of context.
        self._begins_word = np.zeros(256, bool)
        self._begins_word[list(NON_WHITESPACE_BYTES)] = True
        self._begins_word[
            [
                part[0]
                for token in special_ids
                for part in token.encode().split(b" ")
                if part
            ]
        ] = False
        self._begins_word &= not any(token.endswith(" ") for token in special_ids)
        self._cache: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, file_name: str, directory: str | None = None) -> "BpeTokenizer":
        """Load and compile a Hugging Face tokenizers JSON file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            )
        )
        _check_supported(config)
        extra_code_points = count(256)
        byte_decoder = {
            byte if byte in PRINTABLE_BYTES else next(extra_code_points): byte
            for byte in range(256)
        }

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        model = config["model"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        ids = {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_ids
        }
        return cls(
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            ids,
            special_ids,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token IDs."""
        return map_texts(self._encode_texts, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, skipping null and unknown IDs and replacing invalid UTF-8 with U+FFFD."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self._decode_lists(id_lists)

        return F.arrow_udf(decode_batch, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of ``token_ids`` and ``decoded``."""

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = self._encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_lists(ids)], ["token_ids", "decoded"]
            )

        return map_texts(round_trip_batch, text, "token_ids array<int>, decoded string")

    def _remember(self, text: str, ids: bytes) -> bytes:
        if len(text) <= MAX_CACHED_LENGTH and len(self._cache) < CACHE_ENTRIES:
            self._cache[text] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        return self._remember(
            word,
            b"".join(
                [self._id_of_arc[arc] for arc in self._automaton.path(word.encode())]
            ),
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = []
        for segment in (
            self._special.split(chunk)
            if any(map(chunk.__contains__, self._special_ids))
            else [chunk]
        ):
            if segment in self._special_ids:
                ids.append(self._special_ids[segment])
            else:
                ids += [
                    self._cache.get(word) or self._encode_word(word)
                    for word in PRETOKENIZE_PATTERN.findall(segment)
                ]
        return self._remember(chunk, b"".join(ids))

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        """Split texts at guaranteed word boundaries and deduplicate the chunks, so Python encodes each only once."""
        data, text_offsets = unpack(texts)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions[self._begins_word[data[space_positions + 1]]]] = (
            is_boundary[text_offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pack(data, boundaries).dictionary_encode()
        unique_chunks = chunks.dictionary.view(pa.string()).to_numpy(
            zero_copy_only=False
        )
        encoded = pa.array(
            [
                self._cache.get(chunk) or self._encode_chunk(chunk)
                for chunk in unique_chunks
            ],
            pa.binary(),
        )
        ids, chunk_offsets = unpack(encoded.take(chunks.indices), np.int32)
        return to_lists(ids, chunk_offsets[np.searchsorted(boundaries, text_offsets)])

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        sentinel_id = len(self._labels) - 1
        ids = id_lists.values.fill_null(sentinel_id).to_numpy()
        labels = self._labels.take(
            np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
        )
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, labels), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )
