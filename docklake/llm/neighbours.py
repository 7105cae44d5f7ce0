"""Approximate nearest neighbour (ANN) search by inner product, using learned partitions.

Each row is assigned to the partition that the router ranks highest for it. A query probes several of its
top-ranked partitions and is scored exactly against their rows. The number of probes needed depends on the data,
so it is tuned by measuring recall against a full scan.

Rows are dropped if the id is null, or if the vector is null, all zeros, or has a null or non-finite component.
Rows are deduplicated by id, keeping the lexicographically largest vector. Short vectors are zero-padded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklake.llm.arrays import bounded_slices, from_lists, lengths_to_offsets, to_lists
from docklake.llm.frames import materialize_and_clean_shuffles, uniform_hash
from docklake.llm.partition_router import MAX_SCORES_PER_BATCH, Router, fit_router
from docklake.session import get_threshold

TILE_VALUES_SETTING = "spark.docklake.neighbours.tileValues"
DEFAULT_TILE_VALUES = 2_000_000
CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double, partition int"


class ProbeTuning(NamedTuple):
    """The number of partitions to probe and the recall it achieved on sample queries."""

    probes: int
    recall: float


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(F.col(id_col).cast("bigint"), vector_col).toDF("id", "vector")
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    df = df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return df.groupBy("id").agg(F.max("vector").alias("vector"))


def _sample(df: DataFrame, row_count: int, limit: int) -> pa.Table:
    sample_key = uniform_hash("id")
    return (
        df.filter(sample_key * row_count <= 2 * limit)
        .orderBy(sample_key, "id")
        .limit(limit)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values, offsets = from_lists(pc.list_slice(vectors, 0, dimensions))
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def _top_k_in_tile(
    queries: pa.Table, rows: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the ``k`` highest-scoring rows in a tile for each query.

    Rounding error in a matrix product varies by position, so the product is only used to select candidates. These
    are rescored by summing in component order, so identical vectors tie exactly regardless of position.
    """
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    query_matrix, row_matrix = (
        _to_matrix(table["vector"], dimensions).T.copy() for table in (queries, rows)
    )
    tolerance = (
        4
        * dimensions
        * np.finfo(float).eps
        * np.abs(query_matrix).sum(axis=0)
        * np.abs(row_matrix).max()
    )
    kth = -min(k + 1, len(row_ids))
    results = []
    for batch in bounded_slices(
        np.full(len(query_ids), len(row_ids)), MAX_SCORES_PER_BATCH
    ):
        approx = query_matrix[:, batch].T @ row_matrix
        query, row = np.nonzero(
            ~(approx < (np.partition(approx, kth)[:, kth] - tolerance[batch])[:, None])
        )
        query += batch.start
        query, row = (
            indices[query_ids[query] != row_ids[row]] for indices in (query, row)
        )
        score = sum(
            query_dim[query] * row_dim[row]
            for query_dim, row_dim in zip(query_matrix, row_matrix)
        )
        order = np.lexsort((row_ids[row], -score, query))
        top_k = order[np.arange(len(order)) - np.searchsorted(query, query[order]) < k]
        columns = [
            query_ids[query[top_k]],
            row_ids[row[top_k]],
            score[top_k],
            rows["partition"].take(row[top_k]),
        ]
        results.append(pa.table(columns, ["query_id", "vec_id", "score", "partition"]))
    return pa.concat_tables(results)


def _scan(
    queries: pa.Table, dimensions: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _top_k_in_tile(queries, pa.table(batch), dimensions, k).to_batches()


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _partitions_to_probe(
    router: Router, sizes: np.ndarray, probes: int, min_rows: int
) -> Column:
    """Select each vector's top ``probes`` partitions, adding more until they contain ``min_rows`` rows."""

    def route(vectors: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(vectors, len(router.centre)))
        counts = sizes[ranking]
        probed = (counts > 0) & (
            (np.arange(router.partitions) < probes)
            | (counts.cumsum(axis=1) - counts < min_rows)
        )
        return to_lists(ranking[probed], lengths_to_offsets(probed.sum(axis=1)))

    return F.arrow_udf(route, "array<int>")("vector")


@dataclass(frozen=True)
class NeighbourIndex:
    """An ANN index: the indexed ``rows`` (id, vector, partition), their router, and per-partition row counts."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        partitions: int = 64,
        sample_rows: int = 8192,
    ) -> "NeighbourIndex":
        """Learn the partitions from at most ``sample_rows`` rows, and index every row."""
        rows = materialize_and_clean_shuffles(
            _prepare_vectors(vectors, id_col, vector_col)
        )
        row_count, dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        router = fit_router(
            _to_matrix(
                _sample(rows, row_count, sample_rows)["vector"], dimensions or 1
            ),
            partitions,
        )
        rows = materialize_and_clean_shuffles(
            rows.withColumn(
                "partition",
                _partitions_to_probe(router, np.ones(router.partitions), 1, 0)[0],
            )
        )
        counts = dict(rows.groupBy("partition").count().collect())
        return cls(
            rows,
            router,
            np.array(
                [counts.get(partition, 0) for partition in range(router.partitions)]
            ),
        )

    def tune(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        sample_rows: int = 256,
    ) -> ProbeTuning:
        """Find the fewest probes that reach ``recall`` against a full scan, using up to ``sample_rows`` queries."""
        queries = _prepare_vectors(queries, id_col, vector_col)
        dimensions = len(self.router.centre)
        sample = _sample(queries, queries.count(), sample_rows).sort_by("id")
        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(
                partial(_scan, sample, dimensions, k), CANDIDATE_SCHEMA
            ),
            k,
        ).toArrow()
        if not ground_truth.num_rows:
            return ProbeTuning(self.router.partitions, 1.0)
        probe_rank = np.argsort(
            self.router.ranking(_to_matrix(sample["vector"], dimensions)), axis=1
        )
        query_idx = np.searchsorted(
            sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        recall_curve = (
            np.cumsum(
                np.bincount(probe_rank[query_idx, ground_truth["partition"].to_numpy()])
            )
            / ground_truth.num_rows
        )
        cutoff = int(np.searchsorted(recall_curve, min(recall, 1.0)))
        return ProbeTuning(cutoff + 1, float(recall_curve[cutoff]))

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Ties are broken by the smaller id, and the row with the query's own id is excluded. A query returns fewer
        than ``k`` rows only if the index has no more. Large partitions and large query sets are both sharded, so a
        task holds about ``spark.docklake.neighbours.tileValues`` vector components from each side.
        """
        queries = materialize_and_clean_shuffles(
            _prepare_vectors(queries, id_col, vector_col)
        )
        dimensions = len(self.router.centre)
        tile_rows = max(
            get_threshold(queries, TILE_VALUES_SETTING, DEFAULT_TILE_VALUES)
            // dimensions,
            1,
        )
        rows_per_shard = min(tile_rows, 2 * int(self.sizes.mean()) + 1)
        row_shards = F.get(
            F.lit((self.sizes // rows_per_shard + 1).tolist()), F.col("partition")
        )
        query_shards = F.lit(queries.count() // tile_rows + 1)

        def shard_and_replicate(
            df: DataFrame,
            shard_col: str,
            shards: Column,
            replica_col: str,
            replicas: Column,
        ) -> DataFrame:
            df = df.withColumn(shard_col, F.pmod(F.hash("id"), shards))
            return df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), replicas - 1))
            )

        def search_tile(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
            return (
                _top_k_in_tile(query_table, row_table, dimensions, k)
                if row_table.num_rows
                else pa.table({})
            )

        routed = queries.withColumn(
            "partition",
            F.explode(_partitions_to_probe(self.router, self.sizes, probes, k + 1)),
        )
        tile_keys = ("partition", "row_shard", "query_shard")
        query_groups = shard_and_replicate(
            routed, "query_shard", query_shards, "row_shard", row_shards
        ).groupBy(*tile_keys)
        row_groups = shard_and_replicate(
            self.rows, "row_shard", row_shards, "query_shard", query_shards
        ).groupBy(*tile_keys)
        candidates = query_groups.cogroup(row_groups).applyInArrow(
            search_tile, CANDIDATE_SCHEMA
        )
        return _top_k_per_query(candidates, k).select(
            "query_id", "rank", "vec_id", "score"
        )
