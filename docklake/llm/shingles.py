"""Hashed word shingles, and corpus-wide counts of the shingles unique to each document."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.llm.arrays import (
    lengths_to_offsets,
    pack,
    offsets_to_row_indices,
    run_start_mask,
    to_lists,
    unpack,
)
from docklake.llm.batches import sanitize_text, map_texts, text_slices
from docklake.llm.words import HASH_MULTIPLIER, WHITE_SPACE, split_words, word_hashes

# The top byte of the 64-bit hash is reserved for the shingle's frequency class.
SHINGLE_BITS = 56
STATS_SLICE_BYTES = 4 << 20
TEXT_BYTES_PER_BUCKET = 16 << 20
MIN_BUCKETS = 64

SET_SIZE_DTYPE = np.dtype([("doc_id", np.int64), ("size", np.int64)])
BUCKET_MESSAGE_SCHEMA = "bucket bigint, marks binary, owners binary, counts binary, repeated binary, set_sizes binary"


def _shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words = split_words(texts, WHITE_SPACE)
    token_hashes = word_hashes(words.vocabulary)[words.codes]
    remaining_words = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(token_hashes)
    )
    hashes = token_hashes.copy()
    for step in range(1, n):
        hashes ^= hashes >> 32
        hashes *= HASH_MULTIPLIER
        hashes[:-step] += token_hashes[step:] * (remaining_words[:-step] > step)
    width = np.clip(words.lengths, 1, n)
    hashes = (
        hashes[remaining_words >= np.repeat(width, words.lengths)] >> 64 - SHINGLE_BITS
    ).view(np.int64)
    offsets = lengths_to_offsets(words.lengths - width + 1)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[offsets < len(hashes)]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def shingle_set(text: Column | str, n: int) -> Column:
    """Return a struct of the text's distinct hashed ``n``-word ``shingles`` and a 128-bit ``digest`` of that set.

    A text with fewer than ``n`` words has one shingle, and a text without words has none.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = _shingle_sets(texts, n)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        fields = [to_lists(hashes, offsets), pa.array(digests, pa.binary())]
        return pa.StructArray.from_arrays(fields, ["shingles", "digest"])

    return map_texts(compute_shingles, text, "shingles array<bigint>, digest binary")


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    run_starts = run_start_mask(values[order])
    is_unique = np.empty(len(values), bool)
    is_unique[order] = run_starts & np.roll(run_starts, -1)
    return is_unique


def _build_bucket_messages(
    doc_ids: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Build one shuffle message per target bucket. Set sizes are included to avoid another pass over the texts."""
    keys = (hashes >> 32) % buckets << 32 | hashes & 0xFFFFFFFF
    is_unique = _occurs_once(keys)
    repeated = np.sort(keys[~is_unique])
    repeated = repeated[run_start_mask(repeated)]
    keys = keys[is_unique]
    row_idx = offsets_to_row_indices(offsets)[is_unique]
    order = np.argsort((keys >> 32).astype(np.min_scalar_type(buckets)), kind="stable")
    keys, row_idx = keys[order], row_idx[order]
    bucket_ids = keys >> 32
    run_starts = np.flatnonzero(run_start_mask(bucket_ids) | run_start_mask(row_idx))
    set_sizes = np.rec.fromarrays([doc_ids, np.diff(offsets)], dtype=SET_SIZE_DTYPE)[
        np.argsort(doc_ids % buckets)
    ]
    payloads = {
        "marks": (bucket_ids, keys.astype(np.uint32)),
        "owners": (bucket_ids[run_starts], doc_ids[row_idx[run_starts]]),
        "counts": (
            bucket_ids[run_starts],
            np.diff(run_starts, append=len(keys)).astype(np.int32),
        ),
        "repeated": (repeated >> 32, repeated.astype(np.uint32)),
        "set_sizes": (set_sizes["doc_id"] % buckets, set_sizes),
    }
    target_buckets = np.unique(
        np.concatenate([bucket_ids[run_starts], repeated >> 32, doc_ids % buckets])
    )
    bounds = np.append(target_buckets, buckets)
    packed = {
        name: pack(values, np.searchsorted(targets, bounds))
        for name, (targets, values) in payloads.items()
    }
    return pa.record_batch({"bucket": target_buckets, **packed})


def _emit_fingerprints(
    n: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"], STATS_SLICE_BYTES):
            yield _build_bucket_messages(
                batch["doc_id"][rows].to_numpy(),
                *_shingle_sets(batch["text"][rows], n),
                buckets
            )


def _aggregate_bucket(messages: pa.Table) -> pa.Table:
    fingerprints, repeated = (
        unpack(messages[name], np.uint32)[0] for name in ("marks", "repeated")
    )
    doc_ids = unpack(messages["owners"], np.int64)[0]
    counts = unpack(messages["counts"], np.int32)[0]
    n_unique = np.diff(
        lengths_to_offsets(_occurs_once(np.concatenate([fingerprints, repeated])))[
            lengths_to_offsets(counts)
        ]
    )
    set_sizes = unpack(messages["set_sizes"], SET_SIZE_DTYPE)[0]
    unique_counts = pa.table(
        {"doc_id": doc_ids[n_unique > 0], "private": n_unique[n_unique > 0]}
    )
    sizes = pa.table({name: set_sizes[name] for name in SET_SIZE_DTYPE.names})
    return pa.concat_tables([unique_counts, sizes], promote_options="default")


def compute_shingle_stats(documents: DataFrame, n: int) -> DataFrame:
    """Return each ``doc_id``'s ``rows``, shingle set ``size`` and a lower bound on its unique shingles (``private``).

    Shingles are hash-partitioned into buckets as four-byte fingerprints. Collisions only make a shingle look shared.
    A shingle that repeats within a batch slice is emitted once, without document ids, so frequent shingles don't
    cause skew. The number of buckets scales with the total text size.
    """
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, text_bytes // TEXT_BYTES_PER_BUCKET)
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    messages = texts.mapInArrow(
        partial(_emit_fingerprints, n, buckets), BUCKET_MESSAGE_SCHEMA
    )
    bucket_stats = messages.groupBy("bucket").applyInArrow(
        _aggregate_bucket, "doc_id bigint, private bigint, size bigint"
    )
    return bucket_stats.groupBy("doc_id").agg(
        F.count("size").alias("rows"),
        F.max("size").alias("size"),
        F.coalesce(F.sum("private"), F.lit(0)).alias("private"),
    )
