"""Tests for the tokenization, batching, sharding and sampling helpers shared by all operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docklake.llm.arrays import bounded_slices
from docklake.llm.batches import map_texts
from docklake.llm.frames import sample_training_data, with_shard
from docklake.llm.words import NOT_ALPHANUMERIC, split_words, subword_hashes
from tests.llm.corpus import table


@given(st.lists(st.text("aZ9 .\n\x00É😀", max_size=12), min_size=1))
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(["not in the slice", *texts])[1:], NOT_ALPHANUMERIC)
    actual = [
        words.vocabulary.take(codes).to_pylist()
        for codes in np.split(words.codes, words.offsets[1:-1])
    ]
    assert actual == [re.findall("[az9É😀]+", text.replace("Z", "z")) for text in texts]


def test_subword_hashes_respect_word_boundaries_and_ignore_case():
    ((word_indices, hashes),) = subword_hashes(
        pa.array(["Éte", "x", "éte"]), range(4, 5)
    )
    assert word_indices.tolist() == [0, 0, 2, 2]
    assert hashes[:2].tolist() == hashes[2:].tolist() and hashes[0] != hashes[1]


@given(st.lists(st.integers(0, 30), max_size=40))
def test_bounded_slices_cover_input_and_split_at_weight_limit(weights):
    slices = bounded_slices(np.array(weights, np.int64), 10)
    assert [weight for chunk in slices for weight in weights[chunk]] == weights
    assert all(sum(weights[chunk][:-1]) < 10 for chunk in slices)


def test_replaces_invalid_utf8_bytes(spark):
    # 0xFF is deliberately invalid UTF-8.
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        malformed_df.select(map_texts(lambda texts: texts, "text", "string")).first()[0]
        == "a\ufffdb"
    )


def test_splits_hot_key_across_shards(spark):
    skewed_df = spark.range(3000).withColumn(
        "group", F.when(F.col("id") < 1000, -1).otherwise(F.col("id"))
    )
    shard_sizes_df = (
        with_shard(skewed_df, ["group"], "id", F.lit(1), 100)
        .groupBy("group", "shard")
        .count()
    )
    assert shard_sizes_df.agg(F.sum("count"), F.max("count") < 150).first() == (
        3000,
        True,
    )


def test_training_sample_is_bounded_and_does_not_downsample_rare_labels(spark):
    rows = [(f"{i:036d}", "common") for i in range(2000)] + [
        ("one", "rare"),
        ("two", "rare"),
    ] * 3
    df = table(spark, [*rows, ("unlabelled", None)], "body string, kind string")
    sample = sample_training_data(df, "body", "kind", 20_000).collect()
    assert sorted(text for text, label in sample if label != "common") == ["one", "two"]
    assert len(sample) == 102
    assert (
        sample_training_data(df.repartition(5), "body", "kind", 20_000).collect()
        == sample
    )
