"""In-memory host pool state for placements and migrations that depend on earlier ones."""

from collections.abc import Iterable
from typing import NamedTuple

from fleetfit.functions.resources import (
    EXHAUSTED_IMPORTANCE,
    HIGH_LOAD_THRESHOLD,
    LOW_LOAD_THRESHOLD,
)
from fleetfit.kernels.rack import (
    NOTHING,
    ResourceAmounts,
    Machine,
    MachineIndex,
    subtract_amounts,
    negate_amounts,
)


class GuestVm(NamedTuple):
    """A VM on a host. Only busy VMs consume host capacity."""

    id: object
    size: ResourceAmounts
    busy: bool = True


def bottleneck(machine: Machine) -> int:
    """Return the index of the most utilised resource, or 0 if none has positive capacity."""
    utilisation = machine.utilisation()
    return max(utilisation, key=utilisation.get, default=0)


def sort_for_migration(guests: Iterable[GuestVm], resource: int) -> list[GuestVm]:
    """Sort busy VMs first, then by ascending size in ``resource``, then by id."""
    return sorted(
        guests, key=lambda guest: (not guest.busy, guest.size[resource], guest.id)
    )


class HostPool:
    """A pool's hosts sorted by id, with their capacity aggregated into the machine ``total``."""

    def __init__(
        self,
        hosts: list[tuple],
        guard: str | None = None,
        low: float = LOW_LOAD_THRESHOLD,
        high: float = HIGH_LOAD_THRESHOLD,
    ):
        self.rack = MachineIndex(hosts, guard, high)
        self.low = low
        self.high = high
        self.hosts = {host.id: host for host in self.rack.machines}
        self.total = Machine(
            (None, None, *(sum(host[i] for host in hosts) for i in range(2, 8)))
        )

    def is_overloaded(self, host: Machine) -> bool:
        return any(ratio > self.high for ratio in host.utilisation().values())

    def is_underloaded(self, host: Machine) -> bool:
        return any(ratio < self.low for ratio in host.utilisation().values())

    def place(
        self, demand: ResourceAmounts, exclude: object = None
    ) -> tuple[str, Machine | None]:
        """Return a request's placement status and, if it is PLACED, the selected host."""
        if None in demand or min(demand) < 0:
            return "INVALID", None
        importance = [
            amount / free if free else EXHAUSTED_IMPORTANCE
            for amount, free in zip(demand, self.total.free)
        ]
        dominant = importance.index(max(importance))
        host, blocked = self.rack.tightest(demand, dominant, exclude)
        if host and not blocked:
            return "PLACED", host
        return "GUARDED" if blocked else "NO_CAPACITY", None

    def charge(
        self, host: Machine, amounts: ResourceAmounts, state: str | None = None
    ) -> None:
        """Deduct ``amounts`` from the host and pool, deriving ``state`` from load if omitted."""
        remaining = subtract_amounts(host.free, amounts)
        derived_state = (
            "DEAD"
            if host.state == "DEAD"
            else "IDLE" if remaining == host.size else "ACTIVE"
        )
        self.rack.reset(host, remaining, state or derived_state)
        self.total.free = subtract_amounts(self.total.free, amounts)

    def move(self, guest: GuestVm, source: Machine, target: Machine) -> None:
        amounts = guest.size if guest.busy else NOTHING
        self.charge(source, negate_amounts(amounts))
        self.charge(target, amounts)

    def plan_emptying(
        self,
        source_id: object,
        guests: Iterable[GuestVm],
        resource: int,
        fit: str = "most_free",
    ) -> tuple[str, list[tuple[GuestVm, Machine]]]:
        """Plan to migrate all ``guests`` in order. Return a status, and the moves if all fit.

        This is a dry run: the pool is restored before returning.
        """
        moves, status, snapshot = [], None, {}
        for guest in guests:
            if fit == "most_free":
                target = self.rack.emptiest(guest.size, resource, source_id)
            else:
                target, _ = self.rack.tightest(guest.size, resource, source_id)
            if target is None:
                moves, status = [], "NO_FIT"
                break
            snapshot.setdefault(target, target.free)
            self.rack.charge(target, guest.size)
            moves.append((guest, target))
        if status is None:
            out_of_band = any(
                self.is_overloaded(host) or self.is_underloaded(host)
                for host in snapshot
            )
            status = (
                "OUT_OF_BAND"
                if out_of_band
                else "ACCEPT" if moves else "NOTHING_TO_MOVE"
            )
        for target, free in snapshot.items():
            self.rack.reset(target, free, target.state)
        return status, moves
