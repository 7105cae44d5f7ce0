"""Detect and remove documents that overlap with a benchmark, to prevent test data from leaking into training data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklake.llm.phrase_index import PhraseIndex
from docklake.operators.lookup import lookup_join

WINDOW_WORDS = 10


def compute_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each indexed row.

    ``benchmark`` has ``item_id`` and ``text`` columns. A word counts as a hit if it is part of a match for ``window``
    consecutive words of an item, or for the whole item if it is shorter; see ``PhraseIndex.search``. ``item_ids``
    lists the distinct IDs of the matched items in ascending order. Items with a null ID count toward ``n_hit`` but
    aren't listed. Null and empty texts are never contaminated, and an empty benchmark matches nothing.
    """
    row_keys = ["segment", "ordinal"]
    preceding_window = (
        Window.partitionBy(*row_keys)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_window)),
        F.lit(0),
    )
    matches_df = index.search(benchmark, window=window, slop=slop).withColumn(
        "newly_hit", new_hit_count
    )
    hits_df = matches_df.groupBy(*row_keys).agg(
        F.sum("newly_hit").alias("n_hit"), F.collect_set("item_id").alias("item_ids")
    )
    return (
        index.documents()
        .join(hits_df, row_keys, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
            hits_df["n_hit"].isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return rows with no ``compute_contamination`` hits, unchanged. Rows are keyed by text hash and need no ID."""
    digest = F.unhex(F.sha2(text_col, 256))
    index = PhraseIndex.build(documents.select(digest, text_col).toDF("doc_id", "text"))
    contaminated_df = (
        index.search(benchmark, window=window, slop=slop)
        .select(F.col("doc_id").alias("digest"))
        .distinct()
    )
    keyed_df = documents.select(digest.alias("digest"), F.struct("*").alias("row"))
    return lookup_join(keyed_df, contaminated_df, ["digest"], "anti").select("row.*")
