"""Test phrase and proximity search against a brute-force scan."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docklake.llm.decontamination import compute_contamination, drop_contaminated
from docklake.llm.phrase_index import ITEM_BYTES_SETTING, PhraseIndex
from docklake.llm.postings import Phrases, Segment, build_inverted_index
from tests.builders import session_settings
from tests.comparison import assert_same_rows
from tests.faults import fail_first_task_attempt
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "What is the sum of the first ten odd numbers, and why?"


def reference_covered_words(text, item, window, slop):
    width = min(len(item), window or len(item))
    covered = set()
    for phrase in (
        item[offset : offset + width] for offset in range(len(item) - width + 1) if item
    ):
        for start in (
            position for position, word in enumerate(text) if word == phrase[0]
        ):
            end = start + 1
            for word in phrase[1:]:
                end = text.find(word, end) + 1 or len(text) + width + slop + 1
            if end - start <= width + slop:
                covered.update(range(start, end))
    return covered


letter_sequences = st.lists(st.text("abc", max_size=14), min_size=1, max_size=4)


@settings(deadline=None, max_examples=400)
@given(
    letter_sequences,
    letter_sequences,
    st.sampled_from([None, 1, 2, 4]),
    st.integers(0, 3),
)
def test_search_matches_brute_force_scan(texts, items, window, slop):
    """Each letter represents one word."""
    segment_table = build_inverted_index(
        pa.array(range(len(texts))), pa.array(map(" ".join, texts))
    ).append_column("segment", pa.array([0]))
    phrases = Phrases.of_items(
        pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))}),
        window,
    )
    matches = Segment(segment_table).search(phrases, slop).to_pylist()
    actual = [
        (m["doc_id"], m["item_id"], position)
        for m in matches
        for position in range(m["start"], m["end"])
    ]
    expected = [
        (doc_id, item_id, position)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for position in reference_covered_words(text, item, window, slop)
    ]
    assert sorted(actual) == sorted(expected)


def test_counts_each_matched_word_once_per_row(spark):
    nine_words = "what is the sum of the first ten odd"
    rows = [
        (1, f"So: {QUESTION.upper()} Well."),
        (2, nine_words),
        (2, f"{nine_words} numbers"),
        (None, "Forty-two"),
    ]
    rows += [(3, "numbers and why"), (4, None), (5, "")]
    items = [
        (10, QUESTION),
        (10, QUESTION),
        (9, "odd numbers"),
        (None, "forty two"),
        (11, None),
        (12, "?"),
    ]
    index = PhraseIndex.build(
        fail_first_task_attempt(table(spark, rows, "doc_id bigint, text string"))
    )
    with session_settings(spark, {ITEM_BYTES_SETTING: 200}):
        contamination_df = compute_contamination(
            index, table(spark, items, BENCHMARK_SCHEMA)
        )
    contaminated_rows = [
        (1, 14, 12, [9, 10], True),
        (2, 10, 10, [9, 10], True),
        (None, 2, 2, [], True),
    ]
    assert_same_rows(
        contamination_df,
        contaminated_rows
        + [(*row, 0, [], False) for row in [(2, 9), (3, 3), (4, 0), (5, 0)]],
    )


def test_persisted_index_finds_reworded_passage_at_end_of_long_document(
    spark, tmp_path
):
    reworded = QUESTION.replace("the sum", "the exact sum")
    texts = [
        f"{generate_text(random.Random(1), 400_000)} {reworded}",
        "ka " * 300_000,
        *EDGE_CASE_TEXTS,
    ]
    PhraseIndex.build(documents(spark, texts), path=f"{tmp_path}/index")
    index = PhraseIndex.open(spark, f"{tmp_path}/index")
    items_df = table(spark, [(1, QUESTION), (2, "ka " * 30)], BENCHMARK_SCHEMA)
    assert_same_rows(
        index.search(items_df).drop("segment", "ordinal"), [(1, 2, 0, 300_000)]
    )
    proximity_matches_df = index.search(items_df.filter("item_id = 1"), slop=1)
    assert_same_rows(
        proximity_matches_df.drop("segment", "ordinal"), [(0, 1, 400_000, 400_013)]
    )


def test_drops_only_contaminated_rows(spark):
    df = table(
        spark,
        [(None, QUESTION), (0, QUESTION), *enumerate(EDGE_CASE_TEXTS)],
        "doc_id bigint, text string",
    )
    clean_df = drop_contaminated(df, table(spark, [(1, QUESTION)], BENCHMARK_SCHEMA))
    assert clean_df.columns == df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), enumerate(EDGE_CASE_TEXTS))
