"""A positional inverted index of a corpus, for exact phrase and proximity searches.

The index is partitioned by document. Each row holds the postings of one segment (about 2 MB of text), so building
and searching the index need no shuffle, and a frequent term's posting list is bounded by the segment size.
Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklake.llm.batches import ROW_OVERHEAD_BYTES, sanitize_text, text_slices
from docklake.llm.frames import materialize_and_clean_shuffles
from docklake.llm.postings import Phrases, Segment, build_inverted_index
from docklake.operators.frames import union_all
from docklake.session import get_threshold

ITEM_BYTES_SETTING = "spark.docklake.phrases.itemBytes"
DEFAULT_ITEM_BYTES = 16 << 20

# By default, Parquet checks the page size only every 100 rows, which is too infrequent for multi-megabyte rows.
WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(32 << 20),
    "parquet.enable.dictionary": "false",
}


def _invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield build_inverted_index(
                batch["doc_id"][row_slice], batch["text"][row_slice]
            )


def _search_batches(
    phrases: Phrases, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield Segment(batch.slice(row, 1)).search(phrases, slop)


def _item_blocks(items: DataFrame) -> Iterator[pa.Table]:
    """Deduplicate the items and collect them to the driver in size-bounded blocks."""
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_blocks = (
        total_bytes // get_threshold(items, ITEM_BYTES_SETTING, DEFAULT_ITEM_BYTES) + 1
    )
    for block in range(num_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index. Documents are keyed by ``segment`` and ``ordinal``, so ids may be null or duplicated."""

    segments: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        path: str | None = None,
    ) -> "PhraseIndex":
        """Index all documents at a new ``path``, or for this application only if omitted. Null text has no words."""
        texts = documents.select(id_col, sanitize_text(text_col)).toDF("doc_id", "text")
        schema = (
            f"doc_ids array<{texts.dtypes[0][1]}>, doc_lengths array<bigint>, "
            "terms array<string>, term_counts binary, positions binary"
        )
        segments = texts.mapInArrow(_invert_batches, schema).withColumn(
            "segment", F.monotonically_increasing_id()
        )
        if path is None:
            return cls(materialize_and_clean_shuffles(segments, WRITE_OPTIONS))
        segments.write.options(**WRITE_OPTIONS).parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return one row per indexed document: ``segment``, ``ordinal``, ``doc_id`` and ``n_words``."""
        pairs = F.arrays_zip(
            F.col("doc_ids").alias("doc_id"), F.col("doc_lengths").alias("n_words")
        )
        rows = self.segments.select(
            "segment", F.posexplode(pairs).alias("ordinal", "document")
        )
        return rows.select("segment", "ordinal", "document.*")

    def search(
        self,
        items: DataFrame,
        id_col: str = "item_id",
        text_col: str = "text",
        window: int | None = None,
        slop: int = 0,
    ) -> DataFrame:
        """Return matches: ``segment``, ``ordinal``, ``doc_id``, ``item_id`` and word offsets ``start`` and ``end``.

        Each item is searched as a single phrase or, if ``window`` is set, as sliding n-grams of that many words. A
        phrase matches where its words appear in order with at most ``slop`` intervening words in total. Overlapping
        matches of an item are merged into one row, whose ``end`` is exclusive. Items are deduplicated, and those
        without words never match. The index is scanned once per ``spark.docklake.phrases.itemBytes`` of items.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError(
                "A window needs at least one word, and the slop can't be negative."
            )
        items = items.select(id_col, sanitize_text(text_col)).toDF("item_id", "text")
        schema = (
            f"segment bigint, ordinal int, doc_id {dict(self.documents().dtypes)['doc_id']}, "
            f"item_id {items.dtypes[0][1]}, start bigint, end bigint"
        )
        search_fns = (
            partial(_search_batches, Phrases.of_items(block, window), slop)
            for block in _item_blocks(items)
        )
        return union_all(
            materialize_and_clean_shuffles(self.segments.mapInArrow(fn, schema))
            for fn in search_fns
        )
