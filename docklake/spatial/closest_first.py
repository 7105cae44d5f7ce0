"""Greedy closest-pair matching for one bounded district, run within a task without enumerating all pairs.

This module is shipped to the executors with the job, so it imports nothing else from the library.
"""

import numpy as np
import pyarrow as pa

TRANSFER_COLUMNS = ("source", "target", "cost", "amount")


class _TransferSide:
    """Source or target stations sorted by ID, with each station's remaining bikes to transfer in ``left``."""

    def __init__(self, stations: pa.Table):
        self.ids = stations["station_id"].to_pylist()
        self.left = np.abs(stations["surplus"].to_numpy()).tolist()
        self.points = np.stack([stations[axis].to_numpy() for axis in "xyz"])

    def nearest(
        self, point: np.ndarray, thresholds: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the index and rounded distance of the nearest available station, or None if none is in range.

        Ties are broken by lowest index.
        """
        offsets = self.points - point[:, None]
        sq_distances = np.einsum("ij,ij->j", offsets, offsets)
        metres = int(
            np.searchsorted(thresholds, sq_distances.min(initial=np.inf), "right")
        )
        return (
            (int(np.argmax(sq_distances < thresholds[metres])), metres)
            if metres < len(thresholds)
            else None
        )

    def move(self, number: int, bikes: int) -> None:
        """Record a transfer. Balanced stations get infinite coordinates to exclude them from later searches."""
        self.left[number] -= bikes
        if not self.left[number]:
            self.points[:, number] = np.inf


def settle_district(
    stations: pa.Table, radius_m: int, sphere_radius_m: float
) -> pa.Table:
    """Compute the transfers of a greedy pass over all pairs ordered by distance, source and target.

    Mutual nearest neighbours sort before any other pair involving either station, so they can be matched
    immediately. Following a nearest-neighbour chain from any station quickly finds such a pair.
    """
    stations = stations.sort_by("station_id")
    has_surplus = stations["surplus"].to_numpy() > 0
    sources, targets = sides = _TransferSide(
        stations.filter(has_surplus)
    ), _TransferSide(stations.filter(~has_surplus))
    # Squared chord lengths at which the great-circle distance rounds up to the next metre.
    thresholds = (
        2
        * sphere_radius_m
        * np.sin((np.arange(radius_m + 1) + 0.5) / (2 * sphere_radius_m))
    ) ** 2
    transfers = []
    for start_idx in range(len(sources.ids)):
        chain = [start_idx] if sources.left[start_idx] else []
        while chain:
            current_side, other_side = sides if len(chain) % 2 else sides[::-1]
            if not (
                nearest := other_side.nearest(
                    current_side.points[:, chain[-1]], thresholds
                )
            ):
                chain.pop()
            elif chain[-2:-1] != [nearest[0]]:
                chain.append(nearest[0])
            else:
                source_idx, target_idx = (
                    (chain[-1], chain[-2]) if current_side is sources else chain[-2:]
                )
                bikes = min(sources.left[source_idx], targets.left[target_idx])
                transfers.append(
                    (
                        sources.ids[source_idx],
                        targets.ids[target_idx],
                        nearest[1],
                        bikes,
                    )
                )
                sources.move(source_idx, bikes)
                targets.move(target_idx, bikes)
                del chain[-1 if other_side.left[chain[-2]] else -2 :]
    return pa.table(
        list(np.array(transfers, np.int64).reshape(-1, 4).T), TRANSFER_COLUMNS
    )
