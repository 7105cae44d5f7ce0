"""Compute pairwise correlation moments for bounded tiles of stations within a single task.

This module is serialized to the executors with the job, so it imports nothing else from the library.
"""

import numpy as np
import pyarrow as pa

PAIR_COLUMNS = ("station_a", "station_b", "distance_m")
SCHEMA = "station_a bigint, station_b bigint, distance_m int, shared_hours bigint, covariance double, variances double"

# Sums of products are exact in double precision while the maximum value times the hour count is below this limit.
EXACT_IN_DOUBLES = 2**26


def pair_moments(pairs: pa.Table, series: pa.Table) -> pa.Table:
    """Compute each pair's covariance and product of variances over their shared hours in ``series``.

    Each moment is scaled by the squared number of hours to keep it integer-valued, so a constant series
    has a variance of exactly 0.
    """
    stations, row_idx = np.unique(series["station_id"].to_numpy(), return_inverse=True)
    hours, col_idx = np.unique(series["hour"].to_numpy(), return_inverse=True)
    mask, values = np.zeros((2, len(stations), len(hours)))
    mask[row_idx, col_idx], values[row_idx, col_idx] = 1, series["bikes"].to_numpy()

    a, b = (
        np.searchsorted(stations, pairs[name].to_numpy())
        for name in ("station_a", "station_b")
    )
    n_shared = (mask @ mask.T)[a, b]
    sums = values @ mask.T
    sum_squares = values**2 @ mask.T
    covariance = n_shared * (values @ values.T)[a, b] - sums[a, b] * sums[b, a]
    variances = (n_shared * sum_squares[a, b] - sums[a, b] ** 2) * (
        n_shared * sum_squares[b, a] - sums[b, a] ** 2
    )

    # Extreme counts cause catastrophic cancellation above, so recompute only the affected pairs from centered values.
    for station_idx in np.flatnonzero(
        np.abs(values).max(axis=1) * len(hours) >= EXACT_IN_DOUBLES
    ):
        pair_idx = np.flatnonzero((a == station_idx) | (b == station_idx))
        shared_mask = mask[a[pair_idx]] * mask[b[pair_idx]]
        centered_a, centered_b = (
            _center_rows(values[side[pair_idx]], shared_mask) for side in (a, b)
        )
        covariance[pair_idx] = n_shared[pair_idx] * (centered_a * centered_b).sum(
            axis=1
        )
        variances[pair_idx] = (
            n_shared[pair_idx] ** 2
            * (centered_a**2).sum(axis=1)
            * (centered_b**2).sum(axis=1)
        )
    moments = {
        "shared_hours": n_shared.astype(np.int64),
        "covariance": covariance,
        "variances": variances,
    }
    return pa.table({name: pairs[name] for name in PAIR_COLUMNS} | moments)


def _center_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-center each row's values where ``mask`` is 1. Shifting by one of them first makes constant rows exactly 0."""
    shifted = (
        values - np.take_along_axis(values, mask.argmax(axis=1)[:, None], axis=1)
    ) * mask
    return (
        shifted
        - shifted.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True).clip(1)
    ) * mask
