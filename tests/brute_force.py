"""Brute-force Python reference implementations of the order-dependent jobs: no index or pruning."""

import sys
from copy import deepcopy
from itertools import count

R = ("cpu", "ram", "disk")


def has_capacity(machine, demand):
    return all(machine[f"free_{r}"] >= demand[r] for r in R)


def take(machine, demand, sign=1):
    for r in R:
        machine[f"free_{r}"] -= sign * demand[r]


def in_use(machine):
    return any(machine[f"free_{r}"] != machine[r] for r in R)


def utilisation(host):
    return {r: (host[r] - host[f"free_{r}"]) / host[r] for r in R if host[r] > 0}


def is_over(host):
    return any(ratio > 0.9 for ratio in utilisation(host).values())


def is_under(host):
    return any(ratio < 0.7 for ratio in utilisation(host).values())


def bottleneck(host):
    return max(utilisation(host), key=utilisation(host).get, default="cpu")


def where(rows, **wanted):
    return [
        row
        for row in rows
        if all(row[column] == value for column, value in wanted.items())
    ]


def dominant(demand, machines):
    total_free = {r: sum(machine[f"free_{r}"] for machine in machines) for r in R}
    return max(
        R,
        key=lambda r: (
            demand[r] / total_free[r] if total_free[r] else sys.float_info.max
        ),
    )


def find_candidates(demand, machines):
    feasible = [machine for machine in machines if has_capacity(machine, demand)]
    return where(feasible, state="ACTIVE") or where(feasible, state="IDLE")


def place(demand, pool, exclude=None, projected=False, sums_from=None):
    if any(demand[r] is None or demand[r] < 0 for r in R):
        return "INVALID", None
    candidates = find_candidates(
        demand, [host for host in pool if host["host_id"] != exclude]
    )
    if not candidates:
        return "NO_CAPACITY", None

    def get_load(host, r):
        return demand[r] + (host[r] - host[f"free_{r}"] if projected else 0)

    candidates = [
        h
        for h in candidates
        if not any(h[r] > 0 and get_load(h, r) / h[r] >= 0.9 for r in R)
    ]
    if not candidates:
        return "GUARDED", None
    resource = dominant(demand, sums_from or pool)
    return "PLACED", min(
        candidates, key=lambda host: (host[f"free_{resource}"], host["host_id"])
    )


def group_hosts_by_pool(hosts):
    sorted_hosts = sorted(deepcopy(hosts), key=lambda host: host["host_id"])
    return {
        pool_id: where(sorted_hosts, pool_id=pool_id)
        for pool_id in {h["pool_id"] for h in hosts}
    }


def vm_placement_reserving(hosts, vm_requests):
    hosts_by_pool = group_hosts_by_pool(hosts)
    for pool_id in {request["pool_id"] for request in vm_requests}:
        queue = where(vm_requests, pool_id=pool_id)
        queue.sort(key=lambda request: (request["ts"], request["request_id"]))
        for position, request in enumerate(queue, 1):
            status, host = place(request, hosts_by_pool.get(pool_id, []))
            was_idle = bool(host) and host["state"] == "IDLE"
            yield request["request_id"], pool_id, position, status, host and host[
                "host_id"
            ], was_idle
            if host:
                take(host, request)
                host["state"] = "ACTIVE"


def _get_queued_tasks(tasks):
    return sorted(
        where(tasks, vm_id=None), key=lambda task: (task["seq"], task["task_id"])
    )


def _start_tasks(queue, vms, initial_vms):
    started = {}
    for task in queue:
        resource = dominant(task, where(initial_vms, pool_id=task["pool_id"]))
        if candidates := find_candidates(
            task, where(vms, pool_id=task["pool_id"], user_id=task["user_id"])
        ):
            vm = min(candidates, key=lambda vm: (vm[f"free_{resource}"], vm["vm_id"]))
            take(vm, task)
            vm["state"], started[task["task_id"]] = "ACTIVE", vm["vm_id"]
    return started


def backlog_plan(tasks, vms):
    started = _start_tasks(_get_queued_tasks(tasks), deepcopy(vms), vms)
    for user_id in {task["user_id"] for task in tasks}:
        for position, task in enumerate(
            where(_get_queued_tasks(tasks), user_id=user_id), 1
        ):
            yield task["task_id"], user_id, position, started.get(task["task_id"])


def backlog_drain_waves(tasks, vms):
    pending, current_vms, assignments = _get_queued_tasks(tasks), deepcopy(vms), {}
    for wave in count(1):
        started = _start_tasks(pending, current_vms, vms)
        if wave > 1 and not started:
            break
        assignments |= {task_id: (wave, vm_id) for task_id, vm_id in started.items()}
        pending = [task for task in pending if task["task_id"] not in started]
        for vm in where(current_vms, state="ACTIVE") + where(current_vms, state="IDLE"):
            vm.update({f"free_{r}": vm[r] for r in R}, state="IDLE")
    for task in _get_queued_tasks(tasks):
        assignment = assignments.get(task["task_id"], (None, None))
        yield task["task_id"], task["pool_id"], task["user_id"], *assignment


def backlog_start(tasks, vms):
    started = _start_tasks(_get_queued_tasks(tasks), deepcopy(vms), vms)
    for task in _get_queued_tasks(tasks):
        user_vms = where(vms, pool_id=task["pool_id"], user_id=task["user_id"])
        can_queue = find_candidates(task, user_vms) or any(
            all(vm[r] >= task[r] for r in R) for vm in user_vms
        )
        outcome = (
            "STARTED"
            if task["task_id"] in started
            else "QUEUED" if can_queue else "REJECTED"
        )
        yield task["task_id"], task["user_id"], outcome, started.get(task["task_id"])


def task_completion(tasks, task_events, vms):
    finished_keys = {
        (event["task_id"], event["user_id"])
        for event in where(task_events, kind="FINISHED")
    }
    finished = [
        t
        for t in tasks
        if t["vm_id"] is not None and (t["task_id"], t["user_id"]) in finished_keys
    ]
    updated_vms = deepcopy(vms)
    for vm in updated_vms:
        for task in where(finished, vm_id=vm["vm_id"]):
            take(vm, task, -1)
        if (
            where(finished, vm_id=vm["vm_id"])
            and vm["state"] == "ACTIVE"
            and not in_use(vm)
        ):
            vm["state"] = "IDLE"
    owners = {(task["pool_id"], task["user_id"]) for task in finished}
    queue = [
        task
        for task in _get_queued_tasks(tasks)
        if (task["pool_id"], task["user_id"]) in owners
    ]
    assigned_vm_ids = list(
        _start_tasks(queue, updated_vms, deepcopy(updated_vms)).values()
    )
    effects = {("ACTIVE", "IDLE"): "RELEASE", ("IDLE", "ACTIVE"): "RESERVE"}
    for before, vm in zip(vms, updated_vms):
        task_counts = len(where(finished, vm_id=vm["vm_id"])), assigned_vm_ids.count(
            vm["vm_id"]
        )
        effect = effects.get((before["state"], vm["state"]), "NONE")
        yield vm["vm_id"], vm["state"], *(
            vm[f"free_{r}"] for r in R
        ), *task_counts, effect


def plan_host_consolidation(source, pool, vms, sign=-1):
    """Plan draining one host. Return the status and the moves as (VM, target host copy) pairs."""
    pool_totals = {
        column: sum(host[column] for host in pool)
        for r in R
        for column in (r, f"free_{r}")
    }
    resource, moves = bottleneck(pool_totals), []
    other_hosts = deepcopy([host for host in pool if host is not source])
    active_vms = where(vms, host_id=source["host_id"], state="ACTIVE")
    for vm in sorted(active_vms, key=lambda vm: (vm[resource], vm["vm_id"])):
        if not (candidates := find_candidates(vm, other_hosts)):
            return "NO_FIT", []
        target = min(
            candidates,
            key=lambda host: (sign * host[f"free_{resource}"], host["host_id"]),
        )
        take(target, vm)
        moves.append((vm, target))
    if any(is_over(target) or is_under(target) for _, target in moves):
        return "OUT_OF_BAND", moves
    return "ACCEPT" if moves else "NOTHING_TO_MOVE", moves


def _plan_consolidations(hosts, vms, sign=-1):
    for pool in group_hosts_by_pool(hosts).values():
        for source in pool:
            if source["state"] != "DEAD" and is_under(source):
                yield source, *plan_host_consolidation(source, pool, vms, sign)


def consolidation_plan(hosts, vms):
    for source, _, moves in _plan_consolidations(hosts, vms):
        for step, (vm, target) in enumerate(moves, 1):
            yield source["host_id"], step, vm["vm_id"], target["host_id"], target[
                "state"
            ]


def consolidation_tightest_fit(hosts, vms):
    for source, status, moves in _plan_consolidations(hosts, vms, sign=1):
        for step, (vm, target) in enumerate(moves, 1):
            yield source["host_id"], step, vm["vm_id"], target["host_id"], status


def consolidation_verdict(hosts, vms):
    for source, status, moves in _plan_consolidations(hosts, vms):
        target_states = list(
            {target["host_id"]: target["state"] for _, target in moves}.values()
        )
        n_vms = len(where(vms, host_id=source["host_id"], state="ACTIVE"))
        target_counts = len(target_states), target_states.count("IDLE")
        yield source["host_id"], source["pool_id"], n_vms, status, *target_counts


def plan_host_relief(source, pool, vms, projected=False):
    source_vms = where(vms, host_id=source["host_id"])
    if not (
        candidates := where(source_vms, state="ACTIVE")
        or where(source_vms, state="IDLE")
    ):
        return "NO_VM", []
    vm = min(candidates, key=lambda vm: (vm[bottleneck(source)], vm["vm_id"]))
    status, target = place(vm, pool, source["host_id"], projected)
    return status, [(vm, target)] if target else []


def _generate_plans(hosts, vms):
    for source, status, moves in _plan_consolidations(hosts, vms):
        if status == "ACCEPT":
            yield "CONSOLIDATION", source, moves
    for pool in group_hosts_by_pool(hosts).values():
        for source in pool:
            if source["state"] != "DEAD" and is_over(source):
                if moves := plan_host_relief(source, pool, vms)[1]:
                    yield "RELIEF", source, moves


def plan_conflicts(hosts, vms):
    plans = [
        (kind, source, {source["host_id"], *(target["host_id"] for _, target in moves)})
        for kind, source, moves in _generate_plans(hosts, vms)
    ]
    for kind, source, host_ids in plans:
        shared_ids = sorted(
            h for h in host_ids if sum(h in other_ids for _, _, other_ids in plans) > 1
        )
        yield kind, source["host_id"], source["pool_id"], len(host_ids), bool(
            shared_ids
        ), shared_ids


def conflict_free_moves(hosts, vms):
    reserved_host_ids = set()
    plans = sorted(
        _generate_plans(hosts, vms),
        key=lambda plan: (plan[0] != "RELIEF", plan[1]["host_id"]),
    )
    for kind, source, moves in plans:
        host_ids = {source["host_id"], *(target["host_id"] for _, target in moves)}
        if not host_ids & reserved_host_ids:
            reserved_host_ids |= host_ids
            for vm, target in moves:
                yield kind, source["host_id"], source["pool_id"], vm["vm_id"], target[
                    "host_id"
                ]


def _move_vm(vm, source, target):
    vm["host_id"] = target["host_id"]
    if vm["state"] == "ACTIVE":
        take(source, vm, -1)
        take(target, vm)
    for host in (source, target):
        host["state"] = "ACTIVE" if in_use(host) else "IDLE"


def rebalance_round(hosts, vms):
    moves = {
        vm["vm_id"]: (vm, source, target)
        for _, source, plan in _generate_plans(hosts, vms)
        for vm, target in plan
    }
    updated_hosts = {host["host_id"]: host for host in deepcopy(hosts)}
    for vm, source, target in moves.values():
        _move_vm(
            dict(vm), updated_hosts[source["host_id"]], updated_hosts[target["host_id"]]
        )
    for pool_id in group_hosts_by_pool(hosts):
        counts = [
            sum(
                host["state"] != "DEAD" and predicate(host)
                for host in where(snapshot, pool_id=pool_id)
            )
            for predicate in (in_use, is_over, is_under)
            for snapshot in (hosts, updated_hosts.values())
        ]
        yield pool_id, sum(
            source["pool_id"] == pool_id for _, source, _ in moves.values()
        ), *counts


def _run_until_stable(hosts, plan_moves):
    for pool_id, pool in group_hosts_by_pool(hosts).items():
        applied_moves = []
        for sweep in count(1):
            n_moves_before = len(applied_moves)
            for source in pool:
                for vm, target in (
                    plan_moves(source, pool, applied_moves)
                    if source["state"] != "DEAD"
                    else []
                ):
                    _move_vm(vm, source, where(pool, host_id=target["host_id"])[0])
                    applied_moves.append(
                        (sweep, vm["vm_id"], source["host_id"], target["host_id"])
                    )
            if len(applied_moves) == n_moves_before:
                break
        yield from (
            (pool_id, step, *move) for step, move in enumerate(applied_moves, 1)
        )


def overload_relief_until_stable(hosts, vms):
    def plan_moves(source, pool, applied_moves):
        unmoved_vms = [
            vm for vm in vms if vm["vm_id"] not in {move[1] for move in applied_moves}
        ]
        return (
            plan_host_relief(source, pool, unmoved_vms, projected=True)[1]
            if is_over(source)
            else []
        )

    vms = deepcopy(vms)
    return _run_until_stable(hosts, plan_moves)


def consolidation_until_stable(hosts, vms):
    def plan_moves(source, pool, applied_moves):
        if source["host_id"] in {move[2] for move in applied_moves} or not is_under(
            source
        ):
            return []
        status, moves = plan_host_consolidation(source, pool, vms)
        return moves if status == "ACCEPT" else []

    vms = deepcopy(vms)
    return _run_until_stable(hosts, plan_moves)


def host_evacuation_check(hosts, vms):
    for host in hosts:
        active_vms = where(vms, host_id=host["host_id"], state="ACTIVE")
        if host["state"] == "DEAD" or not active_vms:
            continue
        initial_pool = where(hosts, pool_id=host["pool_id"])
        pool = deepcopy(initial_pool)
        unplaced = []
        n_activated = 0
        for vm in sorted(active_vms, key=lambda vm: vm["vm_id"]):
            if target := place(vm, pool, host["host_id"], sums_from=initial_pool)[1]:
                take(target, vm)
                n_activated += target["state"] == "IDLE"
                target["state"] = "ACTIVE"
            else:
                unplaced.append(vm["vm_id"])
        yield host["host_id"], host["pool_id"], len(
            active_vms
        ), n_activated, unplaced, not unplaced


def pool_repack(hosts, vms):
    for pool_id, pool in group_hosts_by_pool(hosts).items():
        usable_hosts = where(pool, state="ACTIVE") + where(pool, state="IDLE")
        usable_hosts.sort(key=lambda host: (*(-host[r] for r in R), host["host_id"]))
        active_vms = [
            vm
            for host in usable_hosts
            for vm in where(vms, host_id=host["host_id"], state="ACTIVE")
        ]
        vms_by_host = {host["host_id"]: [] for host in usable_hosts}

        def fits_load_limit(host, vm):
            projected_vms = [vm, *vms_by_host[host["host_id"]]]
            return all(
                10 * sum(other[r] for other in projected_vms) <= 9 * host[r] for r in R
            )

        for vm in sorted(
            active_vms, key=lambda vm: (*(-vm[r] for r in R), vm["vm_id"])
        ):
            if min(vm[r] for r in R) >= 0:
                target_id = next(
                    (
                        host["host_id"]
                        for host in usable_hosts
                        if fits_load_limit(host, vm)
                    ),
                    None,
                )
                vms_by_host.setdefault(target_id, []).append(vm)
                yield vm["vm_id"], pool_id, vm["host_id"], target_id
