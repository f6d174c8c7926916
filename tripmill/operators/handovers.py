"""Match one day's freed cabs to later pickups within a task, using counts per (place, minute)."""

from bisect import bisect_right
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

_UNREACHABLE = 2**40


class Cells(NamedTuple):
    """Cab counts per (place, minute) cell, sorted by place and then minute."""

    place: np.ndarray
    minute: np.ndarray
    cabs: np.ndarray

    def at(self, indexes: np.ndarray, cabs: np.ndarray) -> "Cells":
        """Return the cells at `indexes`, with their counts replaced by `cabs`."""
        return Cells(self.place[indexes], self.minute[indexes], cabs)


def match_cabs(freed: Cells, pickups: Cells, drive_times: np.ndarray) -> np.ndarray:
    """Return a maximum matching as three rows: freed cell index, pickup cell index and cab count.

    Runs push-relabel in phases. An unserved pickup takes the cab of a pickup that is one
    reassignment closer to an idle cab, and the displaced pickup does the same. The first phase
    dispatches the nearest idle cabs, which finds most of the matching and keeps empty drives short.
    """
    idle = len(pickups.cabs)
    cells = np.arange(len(freed.cabs))
    # Idle cabs are assigned to a dummy pickup with no demand.
    links = np.array([cells, np.full_like(cells, idle), freed.cabs])
    unserved = np.append(pickups.cabs, 0)
    while True:
        levels = _steps_to_idle_cab(freed, pickups, drive_times, links)
        max_level = levels[(unserved > 0) & (levels < _UNREACHABLE)].max(initial=0)
        if not max_level:
            return links[:, links[1] != idle]
        for level in range(max_level, 0, -1):
            active = np.flatnonzero((unserved > 0) & (levels == level))
            admissible = np.flatnonzero(levels[links[1]] == level - 1)
            admissible = admissible[np.argsort(links[0, admissible], kind="stable")]
            supply = freed.at(links[0, admissible], links[2, admissible])
            supply_idx, demand_idx, cabs = _dispatch_greedily(
                supply, pickups.at(active, unserved[active]), drive_times
            )
            reassigned = admissible[supply_idx]
            recipients = active[demand_idx]
            np.subtract.at(links[2], reassigned, cabs)
            np.subtract.at(unserved, recipients, cabs)
            np.add.at(unserved, links[1, reassigned], cabs)
            links = np.hstack(
                [links[:, links[2] > 0], [links[0, reassigned], recipients, cabs]]
            )


def _steps_to_idle_cab(
    freed: Cells, pickups: Cells, drive_times: np.ndarray, links: np.ndarray
) -> np.ndarray:
    """Return the minimum number of reassignments each pickup cell needs to get one more cab.

    A cab that can reach a pickup can reach any later one at that place, so each level of the
    breadth-first search needs only the earliest cab per place.
    """
    levels = np.append(np.full(len(pickups.cabs), _UNREACHABLE), 0)
    for level in count(1):
        frontier = links[0, levels[links[1]] == level - 1]
        if not len(frontier):
            return levels
        earliest = np.full(len(drive_times), _UNREACHABLE)
        np.minimum.at(earliest, freed.place[frontier], freed.minute[frontier])
        arrival = (earliest[:, None] + drive_times).min(axis=0)
        reachable = np.flatnonzero(pickups.minute >= arrival[pickups.place])
        levels[reachable] = np.minimum(levels[reachable], level)


def _dispatch_greedily(
    supply: Cells, demand: Cells, drive_times: np.ndarray
) -> np.ndarray:
    """Serve pickups in time order, each from the nearest place with a cab that can arrive in time.

    Of those cabs, the most recently freed is dispatched, because the others can reach more pickups.
    """
    freed_at = supply.minute.tolist()
    available = supply.cabs.tolist()
    bounds = np.searchsorted(supply.place, np.arange(len(drive_times) + 1))
    queues = [list(range(start, end)) for start, end in pairwise(bounds)]
    earliest = np.array(
        [freed_at[queue[0]] if queue else _UNREACHABLE for queue in queues]
    )
    inbound_times, links = drive_times.T.copy(), []
    for demand_idx in np.argsort(demand.minute, kind="stable").tolist():
        durations = inbound_times[demand.place[demand_idx]]
        unserved = int(demand.cabs[demand_idx])
        leave_by = demand.minute[demand_idx] - durations
        while unserved:
            place = np.where(earliest <= leave_by, durations, _UNREACHABLE).argmin()
            queue = queues[place]
            n_feasible = bisect_right(
                queue, int(leave_by[place]), key=freed_at.__getitem__
            )
            if not n_feasible:
                break
            supply_idx = queue[n_feasible - 1]
            cabs = min(available[supply_idx], unserved)
            links.append((supply_idx, demand_idx, cabs))
            available[supply_idx] -= cabs
            unserved -= cabs
            if not available[supply_idx]:
                del queue[n_feasible - 1]
                earliest[place] = freed_at[queue[0]] if queue else _UNREACHABLE
    return np.array(links, dtype=np.int64).reshape(-1, 3).T
