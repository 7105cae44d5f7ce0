"""Tests for secret scanning. All keys, tokens and passwords are fake test values."""

import random
import re
import string

import pytest

from docklake.llm.secret_samples import generate_secret_samples
from docklake.llm.secret_scan import fit_secret_scanner
from docklake.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_to_texts, table

KEY = "q7Zr2LxV9bTn4KwE8sYd1HfM"
HEX = "0123456789abcdef01234567"


@pytest.fixture(scope="module")
def scanner(spark, data_dir):
    return fit_secret_scanner(
        generate_secret_samples(read_corpus_table(spark, data_dir, "documents"))
    )


def reference_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_regexes(spark, scanner):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "secret=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABCD1234",
        HEX,
        HEX[:12],
        "x",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=14)) for _ in range(3000)),
        f"{'word ' * 500_000}{HEX}",
    ]
    for text, spans in zip(
        texts, apply_to_texts(spark, scanner.spans, texts), strict=True
    ):
        assert [
            tuple(span.values()) for span in spans if span["kind"] != "random"
        ] == reference_pattern_spans(text or "")


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_models_detect_unseen_random_strings(scanner, alphabet):
    rng = random.Random(2)
    assert (
        scanner.looks_random(
            ["".join(rng.choices(alphabet, k=32)) for _ in range(500)]
        ).mean()
        > 0.97
    )


def test_models_do_not_flag_ordinary_identifiers(scanner):
    non_secrets = [
        "getElementsByClassName",
        "AbstractSingletonProxyFactoryBean",
        "MAXIMUM_RETRY_ATTEMPTS_EXCEEDED",
        "internationalizations",
        "com/blog/2021/how-to-bake-sourdough-bread",
        "usr/local/lib/python3/site-packages",
        "Donaudampfschifffahrtsgesellschaft",
        "314159265358979323846264338327",
        "-" * 40,
    ]
    assert [
        word
        for word, flagged in zip(non_secrets, scanner.looks_random(non_secrets))
        if flagged
    ] == []


def test_models_only_add_spans_not_covered_by_patterns(spark, scanner):
    spans = apply_to_texts(spark, scanner.spans, [f"é {KEY} token: {KEY}"])
    assert spans == [
        [
            {"kind": "random", "start": 2, "end": 26},
            {"kind": "assign", "start": 27, "end": 58},
        ]
    ]


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark, scanner):
    texts = ['😀 "Api_Key" : "abc.def", passwd=short']
    assert apply_to_texts(spark, scanner.spans, texts) == [
        [{"kind": "assign", "start": 3, "end": 22}]
    ]
    assert apply_to_texts(spark, scanner.redact, texts) == [
        '😀 "Api_Key" : "<SECRET>", passwd=short'
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, scanner):
    texts = [f'token = "{HEX}.x" and {KEY}!', *EDGE_CASE_TEXTS]
    assert apply_to_texts(spark, scanner.redact, texts) == [
        'token = "<SECRET>" and <SECRET>!',
        *EDGE_CASE_TEXTS,
    ]


def test_falls_back_to_patterns_without_samples_of_both_classes(spark):
    samples_df = table(
        spark,
        [(KEY, True), (None, False), ("word", None)],
        "sample string, is_secret boolean",
    )
    assert apply_to_texts(
        spark, fit_secret_scanner(samples_df).redact, [f"{KEY} {HEX}"]
    ) == [f"{KEY} <SECRET>"]
