"""Partition-local graph algorithms: connected components and shortest paths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum-rank node of its connected component within the partition."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[codes] = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    rank_order = np.argsort(ranks, kind="stable")
    src, dst = np.argsort(rank_order)[codes].reshape(2, -1)

    root = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
    yield pa.record_batch(
        {"node": nodes.take(rank_order), "root": nodes.take(rank_order[root])}
    )


def improved_routes(
    leg_km: float, radius_km: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run Dijkstra from each row's sources (``offers``) and yield ``points`` whose cost decreases.

    Both columns are lists of structs with a cost and a unit vector. Each struct in ``points`` also
    has the node ID as its first field.
    """
    for search in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        nodes, known_costs, *axes = search["points"].flatten().flatten()
        source_costs, *source_axes = search["offers"].flatten().flatten()
        previous_costs = known_costs.fill_null(np.inf).to_numpy()
        costs = np.concatenate([previous_costs, source_costs])
        vectors = np.concatenate([np.column_stack(axes), np.column_stack(source_axes)])
        by_legs = search["by_legs"][0].as_py()
        predecessors = _dijkstra(vectors, costs, len(nodes), leg_km, radius_km, by_legs)

        improved = np.flatnonzero(costs[: len(nodes)] < previous_costs)
        yield pa.record_batch(
            {
                name: pa.repeat(search[name][0], len(improved))
                for name in ("tile", "by_legs")
            }
            | {"node": nodes.take(improved), "cost": costs[improved]}
            | {f"_{axis}": values for axis, values in zip("xyz", vectors[improved].T)}
            | {
                f"via_{axis}": values
                for axis, values in zip("xyz", vectors[predecessors[improved]].T)
            }
        )


def _dijkstra(
    vectors: np.ndarray,
    costs: np.ndarray,
    target_count: int,
    leg_km: float,
    radius_km: float,
    by_legs: bool,
) -> np.ndarray:
    """Relax the first ``target_count`` costs in place and return their predecessor indices.

    The remaining points are the sources of the search.
    """
    predecessors = np.zeros(target_count, np.intp)
    frontier = np.where(np.arange(len(costs)) < target_count, np.inf, costs)
    while frontier[current := frontier.argmin()] < np.inf:
        frontier[current] = np.inf
        chords = np.linalg.norm(vectors[:target_count] - vectors[current], axis=1)
        distances_km = 2 * radius_km * np.arcsin(np.minimum(chords / 2, 1))
        new_costs = costs[current] + (
            np.ones(target_count) if by_legs else distances_km
        )
        improved = np.flatnonzero(
            (distances_km < leg_km) & (new_costs < costs[:target_count])
        )
        costs[improved] = frontier[improved] = new_costs[improved]
        predecessors[improved] = current
    return predecessors
