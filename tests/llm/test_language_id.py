"""Tests for language identification, using synthetic languages."""

import random
from statistics import mean

import pytest

from docklake.llm.language_id import fit_language_model
from tests.llm.corpus import apply_to_texts, generate_text, table

TRAINING_SCHEMA = "text string, lang string"
# Languages "aa" and "ab" share most of their syllables.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra",
    "ab": "ka lo mi nu si to",
    "cy": "да не ло ру ми",
}
UNDETERMINED = {"lang": "und", "score": 0.0, "rejected": True}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 80, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(60)
    ]
    edge_case_rows = [
        (None, "aa"),
        ("", "aa"),
        ("123", "digits"),
        ("kalo", None),
        rows[0],
    ]
    return fit_language_model(table(spark, rows + edge_case_rows, TRAINING_SCHEMA))


def predict_generated_samples(spark, model, num_words, num_samples):
    rng = random.Random(num_words)
    labels = rng.choices(list(SYLLABLES), k=num_samples)
    return list(
        zip(
            labels,
            apply_to_texts(
                spark,
                model.predict,
                [generate_text(rng, num_words, SYLLABLES[lang]) for lang in labels],
            ),
        )
    )


def test_unseen_texts_are_identified_and_accepted(spark, model):
    assert all(
        pred["lang"] == lang and not pred["rejected"]
        for lang, pred in predict_generated_samples(spark, model, 40, 300)
    )


def test_single_word_scores_are_calibrated_and_low_confidence_predictions_are_rejected(
    spark, model
):
    predictions = predict_generated_samples(spark, model, 1, 3000)
    accuracy = mean(pred["lang"] == lang for lang, pred in predictions)
    assert accuracy < 0.95
    assert mean(pred["score"] for _, pred in predictions) == pytest.approx(
        accuracy, abs=0.06
    )
    accepted_is_correct = [
        pred["lang"] == lang for lang, pred in predictions if not pred["rejected"]
    ]
    assert (
        mean(accepted_is_correct) > accuracy + 0.02
        and len(accepted_is_correct) > len(predictions) / 2
    )


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 100_000, SYLLABLES['aa'])} {generate_text(rng, 300_000, SYLLABLES['cy']).upper()}"
    assert apply_to_texts(spark, model.predict, [text])[0]["lang"] == "cy"


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    spark, model
):
    *without_letters, greek = apply_to_texts(
        spark, model.predict, [None, "", "12 + 3 😀", "αυτό είναι ένα κείμενο " * 50]
    )
    assert without_letters == [UNDETERMINED] * 3
    assert greek["lang"] in SYLLABLES and greek["rejected"]


def test_training_with_zero_or_one_language(spark):
    assert apply_to_texts(
        spark, fit_language_model(table(spark, [], TRAINING_SCHEMA)).predict, ["kalo"]
    ) == [UNDETERMINED]
    (pred,) = apply_to_texts(
        spark,
        fit_language_model(table(spark, [("x", "aa")], TRAINING_SCHEMA)).predict,
        ["kalo"],
    )
    assert (pred["lang"], pred["score"]) == ("aa", 1.0)
