"""Decoder for raw responses from the operator's paginated live API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklake.operators.strict_json import with_json_object

HTTP_OK = 200

# Keep records as variants so one invalid element can't fail its page, and missing fields stay distinct from nulls.
PAGE_FIELDS = "total_count bigint, results array<variant>"


def decode_pages(pages: DataFrame) -> DataFrame:
    """Add ``total_count`` and ``results`` for valid pages, or a ``page_fault`` of 'http_error' or 'bad_body'."""
    is_http_ok = F.col("http_status") == HTTP_OK
    content = F.when(is_http_ok, F.col("content"))
    return with_json_object(pages, "body", PAGE_FIELDS, "content").select(
        *pages.columns,
        F.when(~is_http_ok, "http_error")
        .when(content.isNull(), "bad_body")
        .alias("page_fault"),
        content["total_count"].alias("total_count"),
        content["results"].alias("results"),
    )
