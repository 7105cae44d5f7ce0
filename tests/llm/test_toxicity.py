"""Tests for the toxicity classifier. All sentences, insults and labels are synthetic."""

import random

import pytest

from docklake.llm.toxicity import counterfactual_pairs, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    documents,
    generate_text,
    table,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blorgish", "blorgful", "blorghead", "snarfy", "snarfing"]


@pytest.fixture(scope="module")
def biased_examples(spark):
    """Return training data where one identity term occurs only in toxic examples, some without an explicit insult."""
    rng = random.Random(1)
    clean = [f"{generate_text(rng, 8)}. {generate_text(rng, 20)}." for _ in range(300)]
    toxic = [
        f"{generate_text(rng, 8)} {rng.choice(INSULTS)}. {generate_text(rng, 20)}."
        for _ in range(60)
    ]
    toxic += [
        f"{generate_text(rng, 4)} gay {generate_text(rng, 4)} {rng.choice([*INSULTS, '', ''])}."
        for _ in range(40)
    ]
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean) + len(toxic))
    ]
    edge_case_labels = [(None, 1), (0, None), (0, 0), (399, 0), (1, 7), (10**6, 1)]
    return documents(spark, [*clean, *toxic, *EDGE_CASE_TEXTS]), table(
        spark, labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased_examples):
    return fit_toxicity(*biased_examples)


def test_detects_unseen_insult_variants_and_insults_in_long_text(spark, model):
    long_text = generate_text(random.Random(2), 300_000)
    scores = apply_to_texts(
        spark,
        model.score,
        ["you BLORGS", f"{long_text} snarfy blorghead", long_text, *EDGE_CASE_TEXTS],
    )
    assert min(scores[:2]) > 0.3 > max(scores[2:])


def test_counterfactual_pairing_prevents_false_positive_on_neutral_mention(
    spark, biased_examples, model
):
    mentions = ["kalo is gay and lives in minu", "kalo is straight and lives in minu"]
    unpaired_scores = apply_to_texts(
        spark, fit_toxicity(*biased_examples, pairing=0).score, mentions
    )
    paired_scores = apply_to_texts(spark, model.score, mentions)
    assert unpaired_scores[0] > 0.5 > unpaired_scores[1]
    assert paired_scores[0] < 0.3 and paired_scores[0] - paired_scores[1] < 0.1


def test_swaps_identity_terms_only_on_whole_word_matches():
    originals, swapped = counterfactual_pairs(
        ["Many came. Two Women left! No menu."], [("men", "women")]
    )
    assert set(zip(originals, swapped)) == {(" two women left", " two men left")}


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "only clean ones"]
)
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    model = fit_toxicity(
        documents(spark, ["kalo minu", None]), table(spark, labels, LABEL_SCHEMA)
    )
    assert (
        max(
            apply_to_texts(
                spark, model.score, ["blorgish", "kalo " * 10_000, *EDGE_CASE_TEXTS]
            )
        )
        < 0.3
    )
