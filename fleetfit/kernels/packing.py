"""Sequential bin packing of VMs onto one pool's hosts, deducting capacity after each placement."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np

from fleetfit.kernels.pool import GuestVm, HostPool
from fleetfit.kernels.rack import negate_amounts


def reserve_in_order(
    hosts: list[tuple], requests: Iterator[tuple], high: float
) -> Iterator[tuple]:
    """Place requests ``(request_id, *demand)`` in order, assuming every new VM stays busy."""
    pool = HostPool(hosts, "size", high=high)
    for position, (request_id, *demand) in enumerate(requests, 1):
        status, host = pool.place(demand)
        yield request_id, position, status, host and host.id, bool(
            host and host.state == "IDLE"
        )
        if host:
            pool.charge(host, demand, "ACTIVE")


def empty_each_source(
    hosts: list[tuple], vms: Iterator[tuple], fit: str
) -> Iterator[tuple]:
    """Plan to drain each source independently, from VMs ``(source_id, resource, vm_id, *size)``."""
    pool = HostPool(hosts)
    for (source_id, resource), source_vms in groupby(vms, itemgetter(0, 1)):
        guests = (GuestVm(vm[2], vm[3:]) for vm in source_vms)
        _, moves = pool.plan_emptying(source_id, guests, resource, fit)
        for step, (guest, target) in enumerate(moves, 1):
            yield source_id, step, guest.id, target.id, target.state, *guest.size


def evacuate_each_host(
    hosts: list[tuple], vms: Iterator[tuple], high: float
) -> Iterator[tuple]:
    """Place VMs ``(host_id, vm_id, *size)`` on other hosts, restoring the pool after each host."""
    pool = HostPool(hosts, "size", high=high)
    for host_id, host_vms in groupby(vms, itemgetter(0)):
        snapshot = {}
        for _, vm_id, *size in host_vms:
            _, target = pool.place(size, exclude=host_id)
            yield host_id, vm_id, target is not None, bool(
                target and target.state == "IDLE"
            )
            if target:
                snapshot.setdefault(target, (target.free, target.state))
                pool.rack.charge(target, size, "ACTIVE")
        for target, (free, state) in snapshot.items():
            pool.rack.reset(target, free, state)


def first_fit(hosts: list[tuple], vms: Iterator[tuple], high: float) -> Iterator[tuple]:
    """Place each VM ``(vm_id, source_id, *size)`` on the largest host ``(id, *size)`` it fits."""
    hosts.sort(key=lambda host: (negate_amounts(host[1:]), host[0]))
    ratio = Fraction(str(high))
    limits = [
        [size * ratio.numerator // ratio.denominator for size in host[1:]]
        for host in hosts
    ]
    headroom = np.array(limits, np.int64).T.copy()
    last_size, host_idx = None, 0
    for vm in vms:
        size = vm[2:]
        # If the previous VM had the same size, skip the hosts that could not fit it.
        host_idx = host_idx if size == last_size else 0
        last_size = size
        cpu, ram, disk = headroom[:, host_idx:]
        fits = (cpu >= size[0]) & (ram >= size[1]) & (disk >= size[2])
        offset = fits.argmax()
        if fits[offset]:
            host_idx += offset
            headroom[:, host_idx] -= size
        yield *vm[:2], hosts[host_idx][0] if fits[offset] else None
