"""Tests for patience alignment and license scanning, using synthetic notices."""

import random
import textwrap
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from docklake.llm.alignment import align, longest_increasing_subsequence
from docklake.llm.license_scan import LicenseScanner
from docklake.llm.license_templates import LICENSE_TEMPLATES, MIT_GRANT, LicenseTemplate
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_to_texts, generate_text


def detect_licenses(spark, texts):
    return [
        [match["license"] for match in matches]
        for matches in apply_to_texts(spark, LicenseScanner().matches, texts)
    ]


@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        values, len(subsequence)
    )
    assert not any(
        list(longer) == sorted(longer)
        for longer in combinations(values, len(subsequence) + 1)
    )


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_pairs_equal_tokens_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


def test_aligns_repeated_tokens_between_anchors():
    assert align("A.x.B.x.C", "A-x-B-x-C") == [
        (index, index) for index in range(0, 9, 2)
    ]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"Some words before. {template.text} Some after."
        for template in LICENSE_TEMPLATES
    ]
    assert detect_licenses(spark, texts) == [
        [template.license] for template in LICENSE_TEMPLATES
    ]


def test_locates_reworded_license_comment_at_end_of_long_text(spark):
    reworded = (
        MIT_GRANT.replace("any person", "anybody")
        .replace('"Software"', "“Software”")
        .upper()
    )
    prefix = f"é {generate_text(random.Random(1), 400_000)}\n * "
    text = prefix + "\n * ".join(textwrap.wrap(reworded, 50))
    ((match,),) = apply_to_texts(spark, LicenseScanner().matches, [text])
    assert (match["license"], match["start"], match["end"]) == (
        "MIT",
        len(prefix),
        len(text),
    )
    assert 0.95 < match["coverage"] < 1


def test_detects_repeated_and_adjacent_notices(spark):
    text = (
        "Released under the MIT License. " * 3
        + "Licensed under CC BY-NC 4.0. All rights reserved."
    )
    assert detect_licenses(spark, [text]) == [
        ["MIT", "MIT", "MIT", "CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]
    ]


def test_similar_wording_causes_no_false_positives(spark):
    texts = [
        "Released under the Acme License.",
        "The license under which MIT released it",
        "reserved rights, all",
    ]
    assert not any(detect_licenses(spark, texts + EDGE_CASE_TEXTS))


def test_rejects_template_missing_its_keywords():
    with pytest.raises(ValueError, match="key words"):
        LicenseScanner([LicenseTemplate("Own", "acme", "some other words")])
