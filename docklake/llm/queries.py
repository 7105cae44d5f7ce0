"""Queries that apply each operator to a full table in a data directory.

Long outputs such as token ids are reported as digests, so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.llm.bpe import BpeTokenizer
from docklake.llm.decontamination import compute_contamination
from docklake.llm.html_extraction import main_text
from docklake.llm.jaccard_join import jaccard_components
from docklake.llm.language_id import fit_language_model
from docklake.llm.license_scan import LicenseScanner
from docklake.llm.neighbours import NeighbourIndex
from docklake.llm.phrase_index import PhraseIndex
from docklake.llm.secret_samples import generate_secret_samples
from docklake.llm.secret_scan import MODEL_KIND, fit_secret_scanner
from docklake.llm.tables import is_held_out, read_corpus_table
from docklake.llm.toxicity import fit_toxicity

TOXIC_FROM = 0.3
SHINGLE_WORDS = 3
MIN_SIMILARITY = 0.9
TOKENIZER_FILE = "byte_bpe_50k.json"
NEIGHBOURS = 20
QUERY_EVERY = 20


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts by kind, and a digest of known-format matches."""
    documents = read_corpus_table(spark, data_dir, "documents")
    findings = documents.select(
        "doc_id",
        fit_secret_scanner(generate_secret_samples(documents))
        .spans("text")
        .alias("found"),
    )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("found", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return findings.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        _list_digest(
            format_spans(F.filter("found", lambda span: span.kind != MODEL_KIND))
        ).alias("base_sha256"),
        F.array_join(format_spans(F.col("found")), ",").alias("spans"),
        count_spans(MODEL_KIND),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching items."""
    index = PhraseIndex.build(read_corpus_table(spark, data_dir, "documents"))
    return compute_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th vector, reporting the probe count and recall on sample queries."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    index = NeighbourIndex.build(embeddings)
    probes, recall = index.tune(queries, NEIGHBOURS)
    neighbours = index.search(queries, NEIGHBOURS, probes)
    return neighbours.withColumns(
        {"probes": F.lit(probes), "sample_recall": F.lit(recall)}
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~is_held_out()))
    predictions = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.predict("text").alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenized = documents.select(
        "doc_id",
        BpeTokenizer.from_file(TOKENIZER_FILE).round_trip("text").alias("coded"),
    )
    return tokenized.select(
        "doc_id",
        F.size("coded.token_ids").cast("bigint").alias("n_tokens"),
        _list_digest(F.col("coded.token_ids").cast("array<string>")).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and the ``license`` with the highest coverage (null if none)."""
    documents = read_corpus_table(spark, data_dir, "documents")
    findings = documents.select(
        "doc_id", LicenseScanner().matches("text").alias("found")
    )
    max_coverage = F.array_max("found.coverage")
    spans = F.transform(
        "found", lambda match: F.concat_ws(":", match.license, match.start, match.end)
    )
    return findings.select(
        "doc_id",
        F.get(F.filter("found", lambda match: match.coverage == max_coverage), 0)[
            "license"
        ].alias("license"),
        F.coalesce(max_coverage, F.lit(0.0)).alias("coverage"),
        F.size("found").cast("bigint").alias("n_notices"),
        F.array_join(spans, ",").alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard_components(
        documents, n=SHINGLE_WORDS, similarity=MIN_SIMILARITY
    ).drop("n_rows")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the labels in the training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scores = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
