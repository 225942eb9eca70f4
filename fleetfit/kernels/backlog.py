"""Schedule one owner's pending tasks on their VMs, deducting capacity after each assignment."""

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

from fleetfit.kernels.rack import ResourceAmounts, Machine, MachineIndex


class Sizes:
    """A k-d tree of task sizes. Each leaf queues the ``(seq_no, task_id, position)`` of one size.

    Each node stores its subtree's minimum demand per resource (``least``) and lowest sequence
    number (``first``), so a wave can visit tasks in order while pruning subtrees that cannot fit.
    """

    def __init__(
        self, queues: list[tuple], parent: "Sizes | None" = None, depth: int = 0
    ):
        self.parent, self.halves = parent, []
        if len(queues) == 1:
            (self.least, self.dominant), self.queue = queues[0]
        else:
            queues.sort(key=lambda entry: entry[0][0][depth % 3])
            halves = queues[: len(queues) // 2], queues[len(queues) // 2 :]
            self.halves = [Sizes(half, self, depth + 1) for half in halves]
            self.least = tuple(map(min, *(child.least for child in self.halves)))
            self.dominant = self.halves[0].dominant
        self.first = self._first_turn()

    def queue_changed(self) -> None:
        node = self
        while node:
            node.first, node = node._first_turn(), node.parent

    def _first_turn(self) -> float:
        if self.halves:
            return min(self.halves[0].first, self.halves[1].first)
        return self.queue[0][0] if self.queue else math.inf


def assign_backlog(
    vms: list[tuple], tasks: Iterator[tuple], drain: bool
) -> Iterator[tuple]:
    """Yield ``(task_id, position, wave, vm_id)`` per ``(task_id, position, dominant, *demand)``.

    With ``drain``, tasks that cannot start immediately are retried in later waves on empty VMs.
    """
    vm_index = MachineIndex(vms)
    queues = defaultdict(deque)
    for seq_no, task in enumerate(tasks):
        if vm := _start(vm_index, task[3:], task[2]):
            yield *task[:2], 1, vm.id
        elif drain and vms:
            queues[task[3:], task[2]].append((seq_no, *task[:2]))
        else:
            yield *task[:2], None, None
    if queues:
        idle_vm_index = MachineIndex((vm[0], "IDLE", *vm[2:5], *vm[2:5]) for vm in vms)
        yield from _schedule_later_waves(idle_vm_index, Sizes(list(queues.items())))
        yield from (
            (*task[1:], None, None) for queue in queues.values() for task in queue
        )


def _start(
    vm_index: MachineIndex, demand: ResourceAmounts, dominant: int
) -> Machine | None:
    vm, _ = vm_index.tightest(demand, dominant)
    if vm:
        vm_index.charge(vm, demand, "ACTIVE")
    return vm


def _schedule_later_waves(vm_index: MachineIndex, root: Sizes) -> Iterator[tuple]:
    for wave in count(2):
        busy_vms = set()
        for task, vm in _schedule_wave(vm_index, root):
            busy_vms.add(vm)
            yield *task, wave, vm.id
        if not busy_vms:
            return
        for vm in busy_vms:
            vm_index.reset(vm, vm.size, "IDLE")


def _schedule_wave(
    vm_index: MachineIndex, root: Sizes
) -> Iterator[tuple[list, Machine]]:
    heap = [(root.first, root)]
    last_seq_no = -1
    deferred = defaultdict(list)
    while heap and heap[0][0] < math.inf:
        seq_no, node = heappop(heap)
        vm, _ = vm_index.tightest(node.least, node.dominant)
        if vm is None:
            continue
        if not node.halves:
            if seq_no < last_seq_no:
                deferred[node].append(node.queue.popleft())
            else:
                last_seq_no, *task = node.queue.popleft()
                vm_index.charge(vm, node.least, "ACTIVE")
                yield task, vm
            node.queue_changed()
            if seq_no == last_seq_no and min(node.least) < 0:
                # A negative demand frees capacity, so recheck pruned subtrees for later tasks.
                heap, node = [], root
        for subtree in node.halves or [node]:
            if subtree.first < math.inf:
                heappush(heap, (subtree.first, subtree))
    for node, tasks in deferred.items():
        node.queue.extendleft(reversed(tasks))
        node.queue_changed()
