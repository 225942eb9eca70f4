"""Index a group of machines by free capacity so that placement rarely needs a full scan."""

import math
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

from fleetfit.functions.resources import HIGH_LOAD_THRESHOLD, USABLE_STATES

ResourceAmounts = Sequence[int]
NOTHING = (0, 0, 0)

# Probe the best candidates individually, then scan the rest with NumPy in growing batches.
PROBE_LENGTH = 48
SCAN_GROWTH = 6


def negate_amounts(amounts: ResourceAmounts) -> ResourceAmounts:
    return -amounts[0], -amounts[1], -amounts[2]


def subtract_amounts(left: ResourceAmounts, right: ResourceAmounts) -> ResourceAmounts:
    return left[0] - right[0], left[1] - right[1], left[2] - right[2]


def has_capacity(available: ResourceAmounts, demand: ResourceAmounts) -> bool:
    return (
        available[0] >= demand[0]
        and available[1] >= demand[1]
        and available[2] >= demand[2]
    )


def _max_load_below_threshold(threshold: float, size: int) -> float:
    if size <= 0:
        return math.inf
    load = math.ceil(threshold * size)
    while load / size >= threshold:
        load -= 1
    return load


class Machine:
    """A host or VM, built from a row of id, state, three sizes and three free amounts.

    ``room`` is the largest demand that fits its free capacity and passes the index's load guard.
    """

    def __init__(self, row: tuple, index: int = 0):
        self.id = row[0]
        self.state = row[1]
        self.size = row[2:5]
        self.free = row[5:8]
        self.index, self.room = index, self.free

    def utilisation(self) -> dict[int, float]:
        """Return utilisation by resource index, for resources with positive capacity only."""
        amounts = enumerate(zip(self.size, self.free))
        return {
            index: (size - free) / size for index, (size, free) in amounts if size > 0
        }


class _FreeCapacityIndex:
    """Machine indices, sorted by free capacity in one resource and then by index."""

    def __init__(self, entries: Iterable[tuple[int, int]] = ()):
        self.entries = sorted(entries)
        self.indices = array("q", [index for _, index in self.entries])

    def add(self, free: int, index: int) -> None:
        position = bisect_left(self.entries, (free, index))
        self.entries.insert(position, (free, index))
        self.indices.insert(position, index)

    def remove(self, free: int, index: int) -> None:
        position = bisect_left(self.entries, (free, index))
        del self.entries[position], self.indices[position]


class MachineIndex:
    """Machines sorted by id, with a free-capacity index per state and resource."""

    def __init__(
        self,
        rows: Iterable[tuple],
        guard: str | None = None,
        high: float = HIGH_LOAD_THRESHOLD,
    ):
        self.machines = [Machine(row, index) for index, row in enumerate(sorted(rows))]
        self._guard, self._high = guard, high
        self._orders: dict[str, dict[int, _FreeCapacityIndex]] = defaultdict(dict)
        self._matrices: dict[str, np.ndarray] = {}
        for machine in self.machines if guard else ():
            machine.room = self._room(machine)

    def reset(self, machine: Machine, free: ResourceAmounts, state: str) -> None:
        for resource, free_index in self._orders[machine.state].items():
            free_index.remove(machine.free[resource], machine.index)
        for resource, free_index in self._orders[state].items():
            free_index.add(free[resource], machine.index)
        machine.free, machine.state = free, state
        machine.room = self._room(machine) if self._guard else free
        for capacity_attr, matrix in self._matrices.items():
            matrix[:, machine.index] = getattr(machine, capacity_attr)

    def charge(
        self, machine: Machine, amounts: ResourceAmounts, state: str | None = None
    ) -> None:
        self.reset(
            machine, subtract_amounts(machine.free, amounts), state or machine.state
        )

    def tightest(
        self,
        demand: ResourceAmounts,
        resource: int,
        exclude: object = None,
        states: Sequence[str] = USABLE_STATES,
    ) -> tuple[Machine | None, bool]:
        """Return the best fit in the first state with capacity, and whether the guard blocks it."""
        for state in states:
            if best := self._first(state, "room", demand, resource, exclude):
                return best, False
            if self._guard and (
                best := self._first(state, "free", demand, resource, exclude)
            ):
                return best, True
        return None, False

    def emptiest(
        self, demand: ResourceAmounts, resource: int, exclude: object = None
    ) -> Machine | None:
        """Return the worst fit (most free ``resource``) in the first state with capacity."""
        for state in USABLE_STATES:
            if most_free := self._first(
                state, "free", demand, resource, exclude, direction=-1
            ):
                required = [
                    *demand[:resource],
                    most_free.free[resource],
                    *demand[resource + 1 :],
                ]
                return self._first(state, "free", required, resource, exclude)
        return None

    def _room(self, machine: Machine) -> ResourceAmounts:
        base_load = (
            subtract_amounts(machine.size, machine.free)
            if self._guard == "projected"
            else NOTHING
        )
        headroom = subtract_amounts(
            [_max_load_below_threshold(self._high, size) for size in machine.size],
            base_load,
        )
        return tuple(map(min, machine.free, headroom))

    def _first(
        self,
        state: str,
        capacity_attr: str,
        demand: ResourceAmounts,
        resource: int,
        exclude: object,
        direction: int = 1,
    ) -> Machine | None:
        """Scan for the first machine whose ``capacity_attr`` (free or room) covers ``demand``."""
        free_index = self._order(state, resource)
        positions = range(
            bisect_left(free_index.entries, (demand[resource],)),
            len(free_index.entries),
        )
        for position in positions[::direction][:PROBE_LENGTH]:
            machine = self.machines[free_index.indices[position]]
            if (
                has_capacity(getattr(machine, capacity_attr), demand)
                and machine.id != exclude
            ):
                return machine
        scanned = PROBE_LENGTH
        while scanned < len(positions):
            scan_order = np.frombuffer(free_index.indices, np.int64)[positions.start :][
                ::direction
            ]
            candidates = scan_order[scanned : scanned * SCAN_GROWTH]
            scanned = scanned * SCAN_GROWTH
            for available, required in zip(self._matrix(capacity_attr), demand):
                candidates = candidates[available[candidates] >= required]
            for index in candidates:
                if self.machines[index].id != exclude:
                    return self.machines[index]
        return None

    def _order(self, state: str, resource: int) -> _FreeCapacityIndex:
        indexes = self._orders[state]
        if resource not in indexes:
            members = (machine for machine in self.machines if machine.state == state)
            indexes[resource] = _FreeCapacityIndex(
                (member.free[resource], member.index) for member in members
            )
        return indexes[resource]

    def _matrix(self, capacity_attr: str) -> np.ndarray:
        if capacity_attr not in self._matrices:
            rows = [getattr(machine, capacity_attr) for machine in self.machines]
            self._matrices[capacity_attr] = np.array(rows).T.copy()
        return self._matrices[capacity_attr]
