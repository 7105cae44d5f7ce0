"""Test the BPE automaton against naive merging, and full-text encoding against the tokenizers library."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docklake.llm.bpe import PRETOKENIZE_PATTERN, BpeTokenizer
from docklake.llm.bpe_automaton import compile_merges
from docklake.llm.queries import TOKENIZER_FILE
from docklake.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_to_texts, table


@pytest.fixture(scope="module")
def tokenizer():
    return BpeTokenizer.from_file(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def reference_bpe_merge(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        position = 0
        while position < len(tokens) - 1:
            if tuple(tokens[position : position + 2]) == pair:
                tokens[position : position + 2] = [b"".join(pair)]
            position += 1
    return tokens


@settings(deadline=None, max_examples=300)
@given(
    st.randoms(use_true_random=False), st.lists(st.text("ab", max_size=25), max_size=10)
)
def test_automaton_matches_reference_bpe(rng, words):
    """Use a two-letter alphabet to produce overlapping, repeated-token and mutually exclusive merges."""
    tokens, merges = [b"a", b"b"], []
    for _ in range(14):
        pair = rng.choice(tokens), rng.choice(tokens)
        if b"".join(pair) not in tokens and len(b"".join(pair)) < 12:
            tokens.append(b"".join(pair))
            merges.append(pair)
    automaton = compile_merges(merges)
    for word in [*map(str.encode, words), *tokens]:
        assert [
            automaton.labels[arc] for arc in automaton.path(word)
        ] == reference_bpe_merge(word, merges)


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="earlier"):
        compile_merges([(b"ab", b"c"), (b"a", b"b")])
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer.from_file("word_bpe_49k.json")


def test_pretokenizer_word_boundaries_match_library(library):
    """Cover the first four Unicode planes, which contain all letters and digits as well as unassigned code points."""
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    for start in range(0, len(characters), 4096):
        text = "".join(
            f"a{character}1{character}!"
            for character in characters[start : start + 4096]
        )
        expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [
            match.span() for match in PRETOKENIZE_PATTERN.finditer(text)
        ] == expected


def test_encoding_matches_library_and_round_trips(spark, data_dir, tokenizer, library):
    rng = random.Random(1)
    fragments = [
        "<|endoftext|>",
        "<|",
        "'s",
        "'ll",
        "'",
        "the",
        "É",
        "12",
        "٣",
        "!",
        "😀",
        "語",
        "\x00",
        "\U000323b0",
    ]
    fragments += [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\u0301",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u180e",
        "\ufeff",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(5000)),
    ]
    texts += [" " * 20_001, "=" * 20_001, "".join(rng.choices("acgt", k=100_000))]
    texts += (
        read_corpus_table(spark, data_dir, "documents").toArrow()["text"].to_pylist()
    )
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for text, actual, encoding in zip(
        texts, apply_to_texts(spark, tokenizer.round_trip, texts), expected, strict=True
    ):
        assert actual == {"token_ids": encoding.ids, "decoded": text or ""}


def test_encode_and_decode_work_independently(spark, tokenizer, library):
    assert apply_to_texts(spark, tokenizer.encode, ["Hello world", None]) == [
        [15496, 995],
        [],
    ]
    partial_char_ids = library.encode("😀").ids[:1]
    token_id_lists = [
        [15496, 995, 50256],
        partial_char_ids,
        [15496, None, -1, 10**6],
        [],
        None,
    ]
    decoded_df = table(spark, zip(token_id_lists), "ids array<int>").select(
        tokenizer.decode("ids")
    )
    assert decoded_df.toArrow()[0].to_pylist() == [
        "Hello world<|endoftext|>",
        "\ufffd",
        "Hello",
        "",
        "",
    ]
