"""Apply vectorized functions to text columns with bounded memory usage."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from docklake.llm.arrays import bounded_slices

SLICE_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 64


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def release_unused_memory() -> None:
    """Release freed memory to the OS. Allocators retain it, and Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch on row boundaries into even slices of about ``slice_bytes``, limiting working memory to one slice."""
    sizes = pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES
    for row_slice in bounded_slices(
        sizes, sizes.sum() // max(round(sizes.sum() / slice_bytes), 1) + 1
    ):
        release_unused_memory()
        yield row_slice


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice of complete rows at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return F.arrow_udf(process_batch, return_type)(sanitize_text(text))
