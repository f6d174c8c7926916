"""Task-local chaining of one block's trips into stints, linked by cab handovers."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

STINTS_SCHEMA = (
    "trip_date date, node bigint, "
    "cab struct<free_minute: bigint, free_place: bigint, free_turn: bigint>, "
    "free_minute bigint, free_place bigint, free_turn bigint, "
    "nodes array<bigint>, drive_minutes array<bigint>, drive_is_assumed array<boolean>"
)

_PICKUP_CELL_KEY = ("pickup_minute", "pickup_place")
_CAB_KEY = ("free_minute", "free_place", "free_turn")


def chain_block(trips: pa.Table, handovers: pa.Table) -> pa.Table:
    """Return one row per stint (a cab's consecutive trips), with ordered `nodes` and empty drives.

    `node` identifies the first trip. `cab` holds the minute, location and rank at which a trip in
    another block released the cab, or null for a new vehicle. The `free_` columns hold the same
    key for the stint's last trip.
    """
    trips = trips.sort_by(
        [(name, "ascending") for name in (*_PICKUP_CELL_KEY, "salt", "node")]
    )
    rank = (
        trips.select(_PICKUP_CELL_KEY)
        .to_pandas()
        .groupby(list(_PICKUP_CELL_KEY))
        .cumcount()
        + 1
    )
    trips = trips.append_column("pickup_turn", pa.array(rank))
    cabs = _explode_handovers(handovers)

    trip_idx = _lookup_indices(cabs, trips, (*_PICKUP_CELL_KEY, "pickup_turn"))
    cab_idx, prev = np.full((2, len(trips)), -1)
    cab_idx[trip_idx], prev[trip_idx] = np.arange(len(cabs)), _lookup_indices(
        cabs, trips, _CAB_KEY
    )
    order = _chain_order(prev)
    offsets = np.append(np.flatnonzero(prev[order] < 0), len(order))
    cab_idx = pa.array(cab_idx[order], mask=cab_idx[order] < 0)
    first_cab_idx = cab_idx.take(offsets[:-1])
    last_trips = trips.take(order[offsets[1:] - 1])

    def group_by_stint(values: pa.ChunkedArray) -> pa.ListArray:
        return pa.ListArray.from_arrays(offsets, values.combine_chunks())

    cab_fields = [cabs[name].take(first_cab_idx).combine_chunks() for name in _CAB_KEY]
    return pa.table(
        {
            "trip_date": last_trips["trip_date"],
            "node": trips["node"].take(order[offsets[:-1]]),
            "cab": pa.StructArray.from_arrays(
                cab_fields, _CAB_KEY, mask=first_cab_idx.is_null()
            ),
            **{name: last_trips[name] for name in _CAB_KEY},
            "nodes": group_by_stint(trips["node"].take(order)),
            "drive_minutes": group_by_stint(
                cabs["drive_minutes"].take(cab_idx).fill_null(0)
            ),
            "drive_is_assumed": group_by_stint(
                cabs["drive_is_assumed"].take(cab_idx).fill_null(False)
            ),
        }
    )


def _explode_handovers(handovers: pa.Table) -> pa.Table:
    """Explode handovers into one row per cab, with its rank in the source and pickup cells."""
    counts = handovers["cabs"].to_numpy()
    handover_idx = np.repeat(np.arange(len(counts)), counts)
    rank = np.arange(len(handover_idx)) - (np.cumsum(counts) - counts)[handover_idx] + 1
    columns = (
        *_PICKUP_CELL_KEY,
        "free_minute",
        "free_place",
        "drive_minutes",
        "drive_is_assumed",
    )
    cabs = handovers.select(columns).take(handover_idx)
    for name in ("free_turn", "pickup_turn"):
        cabs = cabs.append_column(
            name, pa.array(handovers[name].to_numpy()[handover_idx] + rank)
        )
    return cabs


def _lookup_indices(
    queries: pa.Table, table: pa.Table, key: Sequence[str]
) -> np.ndarray:
    """Return the row index in `table` of each key in `queries`, or -1 if there is no match."""
    index, targets = (
        pd.MultiIndex.from_frame(t.select(key).to_pandas()) for t in (table, queries)
    )
    return index.get_indexer(targets)


def _chain_order(prev: np.ndarray) -> np.ndarray:
    """Return indices sorted by chain, then by distance from its head (where `prev` is -1)."""
    head = np.where(prev < 0, np.arange(len(prev)), prev)
    depth = (prev >= 0).astype(np.int64)
    for _ in range(len(prev).bit_length() + 1):
        if (prev[head] < 0).all():
            return np.lexsort((depth, head))
        head, depth = head[head], depth + depth[head]
    raise ValueError("Handovers form a cycle; every trip must end after it begins")
