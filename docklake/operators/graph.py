"""Graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

Each algorithm iterates until convergence. Propagating one hop per iteration would take one Spark job per
edge of the longest path. Instead, each task processes its edges locally in bounded chunks, and joins
propagate the results between chunks. Edges have a numeric ``region`` that is similar for nearby edges.
It is only a locality hint for partitioning and never affects the result.
"""

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklake.operators import graph_chunks
from docklake.operators.frames import union_all
from docklake.operators.lookup import lookup_join
from docklake.operators.ranges import covering_filter
from docklake.session import materialize, get_threshold

cloudpickle.register_pickle_by_value(graph_chunks)

CHUNK_ROWS_SETTING = "spark.docklake.graph.chunkRows"
DEFAULT_CHUNK_ROWS = 500_000


def _sort_edges(edges: DataFrame) -> DataFrame:
    """Sort edges by region, then by their leading columns so that a large region can be split across tasks."""
    columns = [name for name in edges.columns if name != "region"]
    return edges.orderBy("region", *columns[:3]).select(
        [F.col(name).cast("bigint") for name in columns]
    )


def _map_chunks(
    edges: DataFrame, chunk_fn: Callable[..., graph_chunks.Columns], *output_cols: str
) -> DataFrame:
    chunk_rows = get_threshold(edges, CHUNK_ROWS_SETTING, DEFAULT_CHUNK_ROWS)
    schema = ", ".join(f"{name} bigint" for name in output_cols)
    return _sort_edges(edges).mapInArrow(
        partial(graph_chunks.apply_to_chunks, chunk_fn, chunk_rows), schema
    )


def _join_node_attributes(
    rows: DataFrame, node_col: str, node_attributes: DataFrame
) -> DataFrame:
    """Left join ``node_attributes`` on the node ID in ``node_col``."""
    return lookup_join(
        rows, node_attributes.withColumnRenamed("node", node_col), [node_col], "left"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with the minimum node ID in its component as ``component``.

    In each iteration, every chunk labels its nodes with the minimum ID in their local component. Conflicting
    labels for a node belong to the same component, so they become the next iteration's edges. Once those fit
    in one chunk, they are coalesced into a single partition for a final iteration.
    """
    edges = materialize(edges.select("source", "target", "region"))
    components = None
    while (edge_count := edges.count()) or components is None:
        if edge_count <= get_threshold(edges, CHUNK_ROWS_SETTING, DEFAULT_CHUNK_ROWS):
            edges = edges.coalesce(1)
        # A node has at most one label per chunk.
        min_label = F.min("label").over(Window.partitionBy("node"))
        chunk_labels = _map_chunks(
            edges, graph_chunks.smallest_connected, "node", "label"
        )
        labels = materialize(chunk_labels.withColumn("smallest", min_label).distinct())
        is_min_label = F.col("label") == F.col("smallest")
        merged_labels = labels.filter(is_min_label).select("node", "label")
        if components is None:
            components = merged_labels.withColumnRenamed("label", "component")
        else:
            relabelled = _join_node_attributes(components, "component", merged_labels)
            components = materialize(
                relabelled.select(
                    "node", F.coalesce("label", "component").alias("component")
                )
            )
        edges = (
            labels.filter(~is_min_label)
            .select("label", "smallest", "smallest")
            .toDF("source", "target", "region")
        )
    return components


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes`` along directed edges, with no depth limit.

    ``steps`` is the minimum hop count and ``start`` is the nearest start node, with ties broken by lowest ID.
    The edges are chunked and materialized once. Each iteration reads only the chunks with a node whose path
    has improved.
    """
    chunk_rows = get_threshold(edges, CHUNK_ROWS_SETTING, DEFAULT_CHUNK_ROWS)
    indexed = _sort_edges(edges.select("source", "target", "region")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    chunks = materialize(
        indexed.select(
            "source", "target", F.expr(f"row div {chunk_rows}").alias("chunk")
        )
    )
    node_chunks = materialize(
        chunks.select("source", "chunk").toDF("node", "entered").distinct()
    )
    paths = start_nodes.select(
        "node",
        F.lit(0).cast("bigint").alias("steps"),
        F.col("node").alias("start"),
        F.lit(True).alias("is_new"),
    )
    while not (
        frontier := materialize(node_chunks.join(paths.filter("is_new"), "node"))
    ).isEmpty():
        active_chunks = frontier.select(F.col("entered").alias("chunk")).distinct()
        pruned = chunks.filter(
            covering_filter(active_chunks, F.col("chunk"), F.col("chunk").between)
        )
        cogrouped = (
            lookup_join(pruned, active_chunks, ["chunk"], "semi")
            .groupBy("chunk")
            .cogroup(frontier.groupBy("entered"))
        )
        extended = cogrouped.applyInArrow(
            graph_chunks.extend_paths, "node bigint, steps bigint, start bigint"
        )
        # False sorts before true, so a candidate that ties with the existing path is not marked as new.
        candidates = paths.withColumn("is_new", F.lit(False)).unionByName(
            extended.withColumn("is_new", F.lit(True))
        )
        best_paths = candidates.groupBy("node").agg(
            F.min(F.struct("steps", "start", "is_new")).alias("best")
        )
        paths = materialize(best_paths.select("node", "best.*"))
    return paths.drop("is_new")


def deduct_transfers(
    rows: DataFrame, node: str, balance_col: str, transfers: DataFrame
) -> DataFrame:
    """Subtract each node's total sent or received from ``balance_col``, keeping rows with a positive balance."""
    node_amounts = transfers.select(
        F.explode(F.array("source", "target")).alias("node"), "amount"
    )
    joined = _join_node_attributes(
        rows, node, node_amounts.groupBy("node").agg(F.sum("amount").alias("moved"))
    )
    updated = joined.withColumn(
        balance_col, F.col(balance_col) - F.coalesce("moved", F.lit(0))
    ).drop("moved")
    return updated.filter(F.col(balance_col) > 0)


def greedy_transfers(edges: DataFrame) -> DataFrame:
    """Allocate transfers greedily by ``cost``, source and target, returning edges with a positive ``amount``.

    Each edge has its source's supply (``offer``) and its target's demand (``need``), and transfers the lesser
    of the two remaining balances. No node may be both a source and a target. An edge's amount depends only on
    earlier edges at its endpoints, so distant edges are processed in parallel with the same result as a
    sequential pass.
    """
    edges = edges.select("cost", "source", "target", "offer", "need", "region")
    endpoint_ranks = {
        f"{endpoint}_turn": F.row_number().over(
            Window.partitionBy(endpoint).orderBy("cost", "source", "target")
        )
        for endpoint in ("source", "target")
    }
    results = []
    while not results or not edges.isEmpty():
        ranked = edges.withColumns(endpoint_ranks)
        transfers = materialize(
            _map_chunks(
                ranked,
                graph_chunks.settle_transfers,
                "source",
                "target",
                "cost",
                "amount",
            )
        )
        edges = materialize(
            deduct_transfers(
                deduct_transfers(edges, "source", "offer", transfers),
                "target",
                "need",
                transfers,
            )
        )
        results.append(transfers)
    return union_all(results)
