"""End-to-end tests for the corpus queries and pipeline on realistic, edge-case and empty datasets."""

import html
import inspect
import random
import re
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docklake.llm import queries, sql
from docklake.llm.bpe import BpeTokenizer
from docklake.llm.frames import materialize_and_clean_shuffles
from docklake.llm.tables import read_corpus_table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    generate_text,
    write_corpus,
)

pytestmark = pytest.mark.slow

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]

# The insults, token and benchmark question are synthetic test data.
_rng = random.Random(1)
CLEAN_TEXTS = [generate_text(_rng, 60) for _ in range(60)]
TOXIC_TEXTS = [
    f"{generate_text(_rng, 30)} blorghead snarfy {generate_text(_rng, 30)}"
    for _ in range(20)
]
QUESTION = "Which of these twelve small words does not belong with the others?"
TOKEN = "0123456789abcdef01234567"
INJECTED_DOCS = {
    100: CLEAN_TEXTS[0],
    101: f"{CLEAN_TEXTS[1].upper()} more",
    102: f"{generate_text(_rng, 40)} {QUESTION}",
    103: f"token = {TOKEN}",
    104: f"snarfy {generate_text(_rng, 50)} blorghead",
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    rows = [
        *enumerate(CLEAN_TEXTS + TOXIC_TEXTS),
        *INJECTED_DOCS.items(),
        *enumerate(EDGE_CASE_TEXTS, 200),
        (2, CLEAN_TEXTS[2]),
        (None, "no id"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"),
        documents=[
            (doc_id, text, "aa" if doc_id else None, None, text and len(text) or 0)
            for doc_id, text in rows
        ],
        labels=[(doc_id, None, int(doc_id >= len(CLEAN_TEXTS))) for doc_id in range(80)]
        + [(None, 1, 1), (200,)],
        benchmark=[
            (10, QUESTION),
            (9, QUESTION),
            (9, QUESTION),
            (2, None),
            (None, "nowhere to be found"),
        ],
        pages=[(1, None, None), (1, None, None), (None, "url", "<p>text")],
        embeddings=[(0, [1.0]), (0, [1.0]), (20, None), (None, [1.0]), (1, [2.0])],
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty corpus"))


@pytest.mark.parametrize(
    ("folder", "has_rows"), [("odd_corpus", True), ("empty_corpus", False)]
)
def test_every_query_runs(spark, request, folder, has_rows):
    folder = request.getfixturevalue(folder)
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda query: query(spark, folder).toArrow(), QUERIES)
    assert [result.num_rows > 0 for result in results] == [has_rows] * 9


@pytest.mark.parametrize("folder", ["data_dir", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.decontamination, sql.CONTAMINATION_BY_DOCUMENT),
        (queries.jaccard_join, sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["decontamination", "jaccard_join"],
)
def test_query_matches_reference_sql(spark, request, folder, query, statement):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, folder), folder, statement)


def test_digests_are_sha256_of_serialized_lists(spark, odd_corpus):
    spans = "assign:0:32,hex:8:32"
    secrets_df = queries.secret_scan(spark, odd_corpus).filter("spans != ''")
    assert_same_rows(
        secrets_df, [(103, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans, 0)]
    )
    tokens_df = queries.bpe_round_trip(spark, odd_corpus).filter("doc_id is null")
    assert_same_rows(
        tokens_df,
        [(None, 2, sha256(b"3919,4686").hexdigest(), sha256(b"no id").hexdigest())],
    )


def test_language_id_accuracy_on_held_out_data(spark, data_dir):
    predictions_df = queries.language_id(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_toxicity_f1_on_held_out_data(spark, data_dir):
    scores_df = queries.toxicity(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    f1 = (
        2
        * F.sum(F.col("predicted") * F.col("toxic"))
        / F.sum(F.col("predicted") + F.col("toxic"))
    )
    assert scores_df.filter("held_out").agg(f1).first()[0] > 0.85


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, data_dir):
    ids, vectors, _ = map(
        np.array, zip(*collect_rows(read_corpus_table(spark, data_dir, "embeddings")))
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, scores)
        if query_id % 20 == 0
        for vec_id in ids[np.argsort(-row)[:20]]
    }
    actual = collect_rows(
        queries.nearest_neighbours(spark, data_dir).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_html_extraction_returns_article_element_text(spark, data_dir):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_rows(read_corpus_table(spark, data_dir, "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.html_extraction(spark, data_dir), expected)


def test_license_scan_flags_exactly_the_documents_with_license_keywords(
    spark, data_dir
):
    expected_df = read_corpus_table(spark, data_dir, "documents").filter(
        F.col("text").rlike("(?i)license|reserved")
    )
    actual_df = queries.license_scan(spark, data_dir).filter("license is not null")
    assert_same_rows(actual_df.select("doc_id"), expected_df.select("doc_id"))


def test_each_stage_affects_only_its_injected_cases(spark, odd_corpus):
    docs_df = read_corpus_table(spark, odd_corpus, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(1))
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_and_clean_shuffles(stage(spark, docs_df, odd_corpus))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = sorted(
            doc_id
            for (doc_id,) in docs_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        docs_df = output_df
    assert dropped_ids == {
        "toxicity": [*range(60, 80), 104],
        "jaccard_join": [2, 100, 101],
        "decontamination": [102],
        "secret_scan": [],
    }
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    tokens_df = materialize_and_clean_shuffles(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, odd_corpus)
    )
    decoded_df = tokens_df.select(
        "doc_id",
        BpeTokenizer.from_file(queries.TOKENIZER_FILE).decode("token_ids"),
        "is_lossless",
    )
    expected_texts = [
        *enumerate(CLEAN_TEXTS),
        (103, "token = <SECRET>"),
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, "no id"),
    ]
    assert_same_rows(
        decoded_df, [(doc_id, text or "", True) for doc_id, text in expected_texts]
    )


def test_pipeline_runs_on_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
