"""Format conversations as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docklake.llm.batches import ROW_OVERHEAD_BYTES, SLICE_BYTES, sanitize_text
from docklake.llm.chat_template import ChatTemplate, unescape

CHUNK_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_turns bigint, is_whole boolean, text string, "
    "loss_spans array<struct<start:bigint,end:bigint>>"
)
DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

DEFAULT_TEMPLATE_SOURCE = r"""
{%- for message in messages -%}
    {%- if message.role in ["system", "user", "assistant"] -%}
        {{ "### " ~ message.role | capitalize ~ ":\n" }}
    {%- else -%}
        {{ "### Role:" ~ message.role | escape ~ "</role>\n" }}
    {%- endif -%}
    {%- if message.role == "assistant" -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    {{ end_of_turn ~ "\n" }}
{%- endfor -%}
"""
DEFAULT_TEMPLATE = ChatTemplate(
    DEFAULT_TEMPLATE_SOURCE,
    constants={"end_of_turn": "</turn>"},
    control_strings=[
        "### System:",
        "### User:",
        "### Assistant:",
        "### Role:",
        "</role>",
        "</turn>",
    ],
)
DEFAULT_TURN_PATTERN = re.compile(
    r"### (?:(System|User|Assistant):|Role:(.*?)</role>)\n(.*?)</turn>\n", re.DOTALL
)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batch_by_text_size(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group consecutive rows into batches of about ``SLICE_BYTES``, estimated from the length of ``text``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("text", "")) + ROW_OVERHEAD_BYTES
        if size >= SLICE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _map_rows(df: DataFrame, transform, schema: str) -> DataFrame:
    """Stream the rows of each partition through a generator."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema)
            for rows in _batch_by_text_size(transform(_iter_rows(batches)))
        )

    return df.mapInArrow(map_partition, schema)


def _render_chunks(template: ChatTemplate, turns: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, offset, total), group in groupby(
        turns, itemgetter("conv_id", "first", "total")
    ):
        for batch in _batch_by_text_size(group):
            out = template.render(
                [{"role": turn["role"], "content": turn["text"]} for turn in batch],
                offset,
                total,
            )
            chunk = {
                "conv_id": conv_id,
                "first_turn": offset,
                "n_turns": len(batch),
                "is_whole": len(batch) == total,
            }
            yield chunk | {"text": out.text, "loss_spans": out.loss_spans}
            offset += len(batch)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_piece: int = 1024,
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns one row per conversation chunk: ``conv_id``, ``first_turn`` (zero-based), ``n_turns``, ``is_whole``,
    ``text``, and ``loss_spans`` as code point offsets into that text. A conversation is a single chunk unless
    its turn numbers cross a multiple of ``turns_per_piece`` or it has megabytes of text. Its chunks can then be
    rendered in parallel, and concatenating them in order gives exactly the full conversation.

    Null roles and texts are treated as empty strings. Rows are ordered by turn (nulls last), then by role and
    text; duplicates are kept. Rows with a null ``conv_id`` form a single conversation.
    """
    # Use a struct as a null-safe join key: unlike plain columns, null struct fields compare equal.
    key = F.struct(
        F.col("conv_id").cast("bigint").alias("id"),
        F.floor(F.col("turn") / turns_per_piece).alias("part"),
    )
    turns = turns.select(
        key.alias("key"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    conv_window = Window.partitionBy("key.id").orderBy(F.asc_nulls_last("key.part"))
    full_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.sum("count").over(conv_window) - F.col("count")
    total = F.sum("count").over(full_window)
    offsets_df = (
        turns.groupBy("key")
        .count()
        .select("key", offset.alias("first"), total.alias("total"))
    )
    joined_df = turns.repartition("key").join(offsets_df.hint("merge"), "key")
    sorted_df = joined_df.sortWithinPartitions("key", "turn", "role", "text")
    render_input_df = sorted_df.select(
        F.col("key.id").alias("conv_id"), "first", "total", "role", "text"
    )
    return _map_rows(render_input_df, partial(_render_chunks, template), CHUNK_SCHEMA)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Parse output of the default template, yielding the role and original text of each turn."""
    position = 0
    while position < len(text):
        if not (match := DEFAULT_TURN_PATTERN.match(text, position)):
            raise ValueError(f"No turn begins at character {position}.")
        yield match[1].lower() if match[1] else unescape(match[2]), unescape(match[3])
        position = match.end()


def _digest_chunks(pieces: Iterator[dict]) -> Iterator[dict]:
    for conv_id, chunks in groupby(pieces, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for chunk in chunks:
            counts["formatted_chars"] += len(chunk["text"])
            for role, text in parse_turns(chunk["text"]):
                counts["n_turns"] += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in chunk["loss_spans"]:
                loss_text = unescape(chunk["text"][span["start"] : span["end"]])
                counts["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """Compute checksums from output of the default template, to verify that turns and the loss mask are preserved.

    Returns one row per ``conv_id``: ``n_turns``, ``turns_sha256`` over every role and text (each followed by a
    newline), ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans, and ``formatted_chars``.
    SHA-256 is sequential, so all chunks of a split conversation stream through one task. Single-chunk
    conversations are not shuffled.
    """
    split_df = (
        pieces.where("not is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return _map_rows(pieces.where("is_whole"), _digest_chunks, DIGEST_SCHEMA).union(
        _map_rows(split_df, _digest_chunks, DIGEST_SCHEMA)
    )
