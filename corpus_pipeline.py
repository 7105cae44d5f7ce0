"""From raw documents to training tokens: drop toxic, duplicate and contaminated ones, redact secrets, and encode.

Every stage takes a Spark session, the output of the previous stage, and the data directory.

    spark-submit corpus_pipeline.py --data <folder> --output <path>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.llm.batches import sanitize_text
from docklake.llm.bpe import BpeTokenizer
from docklake.llm.decontamination import drop_contaminated
from docklake.llm.frames import materialize_and_clean_shuffles
from docklake.llm.jaccard_join import drop_near_duplicates
from docklake.llm.queries import TOKENIZER_FILE, TOXIC_FROM
from docklake.llm.secret_samples import generate_secret_samples
from docklake.llm.secret_scan import fit_secret_scanner
from docklake.llm.tables import is_held_out, read_corpus_table
from docklake.llm.toxicity import fit_toxicity
from docklake.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels table. Keep all if no label is toxic."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = fit_toxicity(read_corpus_table(spark, sf_dir, "documents"), labels)
    return docs.filter(model.score("text") < TOXIC_FROM)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Documents with no words or no id are always kept."""
    return drop_near_duplicates(docs, n=5, similarity=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No documents are dropped."""
    redacted = fit_secret_scanner(generate_secret_samples(docs)).redact("text")
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether the round trip is lossless. Null text produces no tokens."""
    round_trip = BpeTokenizer.from_file(TOKENIZER_FILE).round_trip("text")
    return docs.select(
        "doc_id", "lang", "source", "text", round_trip.alias("coded")
    ).select(
        "doc_id",
        "lang",
        "source",
        "coded.token_ids",
        F.size("coded.token_ids").cast("bigint").alias("n_tokens"),
        (F.col("coded.decoded") == sanitize_text("text")).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new path for the encoded documents"
    )
    options = parser.parse_args()
    run(get_session("corpus-pipeline"), options.data).write.parquet(options.output)
