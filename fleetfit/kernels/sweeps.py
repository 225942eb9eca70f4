"""Rebalance a pool by sweeping its hosts until convergence, applying each migration immediately.

Both algorithms take VMs as ``(host_id, vm_id, busy, *size)`` and yield moves as
``(move_no, sweep, vm_id, source_id, target_id)``.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

from fleetfit.kernels.pool import GuestVm, HostPool, bottleneck, sort_for_migration


def _group_guests_by_host(vms: Iterator[tuple]) -> dict[object, list[GuestVm]]:
    guests = defaultdict(list)
    for vm in vms:
        guests[vm[0]].append(GuestVm(vm[1], vm[3:], vm[2]))
    return guests


def relieve(hosts: list[tuple], vms: Iterator[tuple], high: float) -> Iterator[tuple]:
    """Migrate up to one VM per overloaded host per sweep. Terminates because no VM moves twice."""
    pool = HostPool(hosts, "projected", high=high)
    guests = _group_guests_by_host(vms)
    sources = [
        host
        for host in pool.hosts.values()
        if host.id in guests and host.state != "DEAD"
    ]
    queues, moved_ids = {}, set()
    for sweep in count(1):
        prev_moved_count = len(moved_ids)
        # The projected guard keeps targets below the threshold, so no host becomes a source.
        sources = [host for host in sources if pool.is_overloaded(host)]
        for source in sources:
            resource = bottleneck(source)
            if (source.id, resource) not in queues:
                queues[source.id, resource] = sort_for_migration(
                    guests[source.id], resource
                )[::-1]
            queue = queues[source.id, resource]
            while queue and queue[-1].id in moved_ids:
                queue.pop()
            if queue and (target := pool.place(queue[-1].size, source.id)[1]):
                guest = queue.pop()
                pool.move(guest, source, target)
                moved_ids.add(guest.id)
                yield len(moved_ids), sweep, guest.id, source.id, target.id
        if len(moved_ids) == prev_moved_count:
            return


def consolidate(
    hosts: list[tuple], vms: Iterator[tuple], low: float, high: float
) -> Iterator[tuple]:
    """Drain underloaded hosts whose plan is accepted. Terminates because no host drains twice."""
    pool = HostPool(hosts, low=low, high=high)
    guests = _group_guests_by_host(vms)
    resource = bottleneck(pool.total)
    drained_ids, move_numbers = set(), count(1)
    for sweep in count(1):
        prev_drained_count = len(drained_ids)
        for source in pool.hosts.values():
            if (
                source.id in drained_ids
                or source.state == "DEAD"
                or not pool.is_underloaded(source)
            ):
                continue
            source_guests = sort_for_migration(guests[source.id], resource)
            status, moves = pool.plan_emptying(source.id, source_guests, resource)
            if status == "ACCEPT":
                drained_ids.add(source.id)
                for guest, target in moves:
                    pool.move(guest, source, target)
                    guests[target.id].append(guest)
                    yield next(move_numbers), sweep, guest.id, source.id, target.id
        if len(drained_ids) == prev_drained_count:
            return
