"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docklake.llm import jaccard_join
from docklake.llm.jaccard_blocks import link_similar_sets
from docklake.llm.jaccard_join import (
    BLOCK_SHINGLES_SETTING,
    drop_near_duplicates,
    jaccard_components,
)
from docklake.operators.lookup import BROADCAST_ROWS_SETTING
from tests.builders import session_settings
from tests.comparison import assert_same_rows
from tests.faults import fail_first_task_attempt
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
)


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def find_similar_pairs(sets, threshold):
    pairs = combinations([i for i, members in enumerate(sets) if members], 2)
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def brute_force_clusters(texts, n, threshold):
    words = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    shingle_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} - {()}
        for w in words
    ]
    components = reference_connected_components(
        len(shingle_sets), find_similar_pairs(shingle_sets, threshold)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component, 1)
        for doc_id, component in enumerate(components)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.integers(1, 10),
)
def test_block_filters_preserve_connected_components(sets, threshold_tenths):
    rows = [
        {
            "node": node,
            "component": node,
            "size": len(members),
            "tokens": sorted(members),
        }
        | {"resides": True, "visits": True}
        for node, members in enumerate(sets)
    ]
    forest = link_similar_sets(
        pa.Table.from_pylist(rows), Fraction(threshold_tenths, 10)
    ).to_pydict()
    expected = reference_connected_components(
        len(sets), find_similar_pairs(sets, Fraction(threshold_tenths, 10))
    )
    assert (
        reference_connected_components(
            len(sets), zip(forest["source"], forest["target"])
        )
        == expected
    )
    assert len(forest["source"]) == len(sets) - len(set(expected))


def test_clusters_edge_cases_chains_and_threshold_pairs_with_task_retries(spark):
    rng = random.Random(1)
    twelve_words = "a b c d e f g h i j k l"
    chain = [generate_text(rng, 120)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    long_text = generate_text(rng, 60_000)
    boundary_texts = [
        twelve_words,
        twelve_words.upper()[:-2],
        "m n o p q r s t u v w",
        "m n o p q r s t u v",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "x y",
        "x  Y",
        "y x",
        *boundary_texts,
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    components_df = jaccard_components(
        fail_first_task_attempt(documents(spark, texts)), n=3, similarity=0.9
    )
    assert_same_rows(components_df, brute_force_clusters(texts, 3, Fraction(9, 10)))


@pytest.mark.slow
def test_clusters_skewed_data_with_small_blocks_and_no_broadcast(spark):
    """A third of the texts are variants of one text, only some above the threshold; another third share a passage."""
    rng = random.Random(2)
    original = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    texts = [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(150)]
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 25))}" for _ in range(150)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(150)]
    rng.shuffle(texts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jaccard_join, "MAX_BROADCAST_SHINGLES", 300)
        with session_settings(
            spark, {BLOCK_SHINGLES_SETTING: 4000, BROADCAST_ROWS_SETTING: 20}
        ):
            assert_same_rows(
                jaccard_components(documents(spark, texts)),
                brute_force_clusters(texts, 5, Fraction(4, 5)),
            )


def test_dense_cluster_requires_few_block_probes(spark, monkeypatch):
    rng = random.Random(3)
    original = generate_text(rng, 200)
    probe_counts = []
    original_links = jaccard_join._links

    def count_probes(nodes, indexed_df, probes_df, threshold):
        probe_counts.append(probes_df.count())
        return original_links(nodes, indexed_df, probes_df, threshold)

    monkeypatch.setattr(jaccard_join, "_links", count_probes)
    with session_settings(spark, {BLOCK_SHINGLES_SETTING: 40_000}):
        components_df = jaccard_components(
            documents(spark, (f"{original} ending{i}" for i in range(2000)))
        )
    assert_same_rows(components_df.groupBy("component_id").count(), [(0, 2000)])
    # Probing all 60 blocks with every node would take 120,000 probes.
    assert sum(probe_counts) < 20_000


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = "one two three four five six"
    other_text = "seven eight nine ten eleven"
    rows = [
        (5, text),
        (2, text),
        (2, text),
        (None, text),
        (7, "a rival text"),
        (7, other_text),
        (8, other_text),
    ]
    df = table(
        spark,
        [*rows, (9, None), (10, None), (10, None), (11, None), (11, "")],
        "name bigint, body string",
    )
    deduplicated_df = drop_near_duplicates(df, "name", "body")
    assert deduplicated_df.columns == df.columns
    expected = [(2, text), (None, text), (7, other_text), (9, ""), (10, ""), (11, "")]
    assert_same_rows(deduplicated_df.select("name", "body").fillna(""), expected)


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        jaccard_components(documents(spark, []), similarity=0)
