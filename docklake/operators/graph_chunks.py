"""Executor-side graph routines that process one bounded chunk of edges. All columns are 64-bit integers.

This module is serialized to the executors with the job, so it imports nothing else from the library.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

Columns = dict[str, np.ndarray]

EDGES_PER_SIEVE = 1024


def apply_to_chunks(
    step: Callable[..., Columns], chunk_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``step`` to a partition's edges in chunks of at most ``chunk_rows`` rows."""

    def process_chunk(chunk: pa.Table) -> pa.RecordBatch:
        return pa.record_batch(
            step(**{name: chunk[name].to_numpy() for name in chunk.column_names})
        )

    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while buffer.num_rows >= chunk_rows:
            yield process_chunk(buffer.slice(0, chunk_rows))
            buffer = buffer.slice(chunk_rows)
    if buffer:
        yield process_chunk(buffer)


def _index_nodes(
    source: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, indices = np.unique(np.concatenate([source, target]), return_inverse=True)
    return nodes, indices[: len(source)], indices[len(source) :]


def smallest_connected(source: np.ndarray, target: np.ndarray) -> Columns:
    """Label each node with the minimum node ID in its connected component within this chunk."""
    nodes, src, dst = _index_nodes(source, target)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return {"node": nodes, "label": nodes[root]}


def extend_paths(edges: pa.Table, reached: pa.Table) -> pa.Table:
    """Extend shortest paths from the ``reached`` nodes along ``edges``, breaking ties by lowest start ID."""
    nodes, src, dst = _index_nodes(
        edges["source"].to_numpy(), edges["target"].to_numpy()
    )
    targets = dst[np.argsort(src)]
    out_degree = np.bincount(src, minlength=len(nodes))
    end_offsets = np.cumsum(out_degree)
    start_nodes, start_idx = np.unique(reached["start"].to_numpy(), return_inverse=True)
    hop_cost = len(start_nodes)
    infinity = np.iinfo(np.int64).max
    costs = np.full(len(nodes), infinity)
    frontier = np.searchsorted(nodes, reached["node"].to_numpy())
    costs[frontier] = reached["steps"].to_numpy() * hop_cost + start_idx
    while (fan_out := out_degree[frontier]).any():
        successors = targets[
            np.arange(fan_out.sum())
            + np.repeat(end_offsets[frontier] - np.cumsum(fan_out), fan_out)
        ]
        candidate_costs = np.repeat(costs[frontier] + hop_cost, fan_out)
        frontier = np.unique(successors[candidate_costs < costs[successors]])
        np.minimum.at(costs, successors, candidate_costs)
    visited = costs < infinity
    return pa.table(
        {
            "node": nodes[visited],
            "steps": costs[visited] // hop_cost,
            "start": start_nodes[costs[visited] % hop_cost],
        }
    )


def _includes_all_predecessors(end: np.ndarray, global_rank: np.ndarray) -> np.ndarray:
    """Given edges in priority order, flag those whose predecessors at endpoint ``end`` are all in this chunk."""
    order = np.argsort(end, kind="stable")
    local_rank = np.empty(len(end), np.int64)
    local_rank[order] = (
        np.arange(len(end)) - np.searchsorted(end[order], end[order]) + 1
    )
    return local_rank == global_rank


def settle_transfers(**edges: np.ndarray) -> Columns:
    """Allocate the transfers that do not depend on any edge outside this chunk.

    Each edge has a global rank at both endpoints. An edge that depends on another chunk blocks both of its
    endpoints. Most edges have one exhausted endpoint or two blocked ones, and are skipped by a vectorized filter.
    """
    order = np.lexsort((edges["target"], edges["source"], edges["cost"]))
    edges = {name: column[order] for name, column in edges.items()}
    nodes, src, dst = _index_nodes(edges["source"], edges["target"])
    is_ready = _includes_all_predecessors(
        src, edges["source_turn"]
    ) & _includes_all_predecessors(dst, edges["target_turn"])
    balances = np.zeros(len(nodes), np.int64)
    blocked = np.zeros(len(nodes), bool)
    amounts = np.zeros(len(src), np.int64)
    balances[src], balances[dst] = edges["offer"], edges["need"]
    for offset in range(0, len(src), EDGES_PER_SIEVE):
        sources = src[offset : offset + EDGES_PER_SIEVE]
        targets = dst[offset : offset + EDGES_PER_SIEVE]
        is_candidate = (
            (balances[sources] > 0)
            & (balances[targets] > 0)
            & ~(blocked[sources] & blocked[targets])
        )
        for edge in offset + np.flatnonzero(is_candidate):
            source, target = src[edge], dst[edge]
            if not (amount := min(balances[source], balances[target])):
                continue
            if is_ready[edge] and not (blocked[source] or blocked[target]):
                amounts[edge] = amount
                balances[[source, target]] -= amount
            else:
                blocked[source] = blocked[target] = True
    has_transfer = amounts > 0
    return {
        name: edges[name][has_transfer] for name in ("source", "target", "cost")
    } | {"amount": amounts[has_transfer]}
