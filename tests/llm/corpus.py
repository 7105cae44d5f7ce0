"""Builders for small test corpora. All texts, labels and conversations are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docklake.llm.tables import CORPUS_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "x",
    "É É é\u00a0ß",
    "日本語のテキスト",
    "a\x00b 😀 c",
    "z" * 5000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "size count digest row label key node shard score rank id vector partition token component".split()


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame coalesced to two partitions, with extra columns to expose column name collisions."""
    df = spark.createDataFrame(_to_arrow_table(rows, schema)).coalesce(2)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def apply_to_texts(spark: SparkSession, column_fn, texts: Iterable[str | None]) -> list:
    """Apply a column function to each text and collect the results."""
    return documents(spark, texts).select(column_fn("text")).toArrow()[0].to_pylist()


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each corpus table as Parquet. Omitted tables are written empty, and short tuples are null-padded."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    """Generate text whose words are built from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to `num_edits` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            generate_text(rng, 1)
        ] * rng.randint(0, 1)
    return " ".join(words)
