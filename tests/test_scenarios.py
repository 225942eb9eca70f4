"""Scenario tests on small fleets whose expected results can be calculated by hand.

Independent cases share one table and are isolated by pool.
"""

import pytest

from fleetfit.functions.sql import with_column_exprs
from fleetfit.operators import (
    changes,
    consolidation,
    dispatch,
    failures,
    load,
    migration,
    placement,
    rebalance,
    relief,
    search,
    usage,
)
from fleetfit.schemas import Inventory
from tests.tables import (
    amounts,
    timestamp_at,
    event,
    make_df,
    host,
    order,
    report,
    request,
    task,
    values,
    vm,
)


@pytest.fixture
def inventory(spark):
    def build_inventory(hosts=(), vms=(), tasks=()):
        tables = zip(Inventory._fields, (hosts, vms, tasks))
        return Inventory(*(make_df(spark, name, list(rows)) for name, rows in tables))

    return build_inventory


def test_placement_uses_best_fit_then_falls_back_to_idle_host_or_fails(spark):
    larger_size = (11, 12, 13)
    hosts = [host(11, 10), host(12, larger_size)]
    hosts += [host(21, 10, free=2, pool=2), host(22, larger_size, pool=2)]
    hosts += [
        host(31, 10, free=2, pool=3),
        host(32, larger_size, free=(3, 4, 5), pool=3),
    ]
    requests = [
        request(1, 5),
        request(2, 8),
        request(3, 8, pool=2),
        request(4, 8, pool=3),
    ]
    requests += [
        request(5, 1, pool=9),
        request(6, (1, None, 1)),
        request(7, (1, 1, -1)),
    ]
    placements = placement.recommend_host(
        make_df(spark, "vm_requests", requests), make_df(spark, "hosts", hosts)
    )
    assert values(placements, "request_id", "status", "host_id") == [
        (1, "PLACED", 11),
        (2, "PLACED", 11),
        (3, "PLACED", 22),
        (4, "NO_CAPACITY", None),
        (5, "NO_CAPACITY", None),
        (6, "INVALID", None),
        (7, "INVALID", None),
    ]


@pytest.mark.parametrize(
    "guard, statuses",
    [
        ("size", ["GUARDED", "PLACED", "GUARDED"]),
        ("projected", ["GUARDED", "GUARDED", "GUARDED"]),
        (None, ["PLACED", "PLACED", "PLACED"]),
    ],
)
def test_overload_guard_applies_after_tier_selection(spark, guard, statuses):
    hosts = [host(11, 10), host(21, 100, free=10, pool=2)]
    hosts += [host(31, 100, free=95, pool=3), host(32, 200, pool=3)]
    requests = [request(1, (9, 1, 1)), request(2, 10, pool=2), request(3, 90, pool=3)]
    placements = placement.recommend_host(
        make_df(spark, "vm_requests", requests), make_df(spark, "hosts", hosts), guard
    )
    assert values(placements, "request_id", "status") == list(enumerate(statuses, 1))


def test_exhausted_resource_is_dominant_even_with_zero_demand(spark):
    result_df = placement.request_dominant_resource(
        make_df(spark, "vm_requests", [request(1, (1, 0, 1))]),
        make_df(spark, "hosts", [host(1, 10, free=(5, 0, 5))]),
    )
    assert values(result_df, "dominant") == [("ram",)]


def test_dispatch_runs_queues_or_rejects_tasks(inventory):
    _, vms, tasks = inventory(
        vms=[vm(1, 5, 1), vm(2, 8, 1, free=0), vm(3, 8, 1, state="DEAD", user=2)],
        tasks=[task(1, 1), task(2, (100, 1, 1)), task(3, 7)]
        + [task(4, 1, user=2), task(5, 1, user=3)],
    )
    assert values(
        dispatch.recommend_vm(tasks, vms), "task_id", "decision", "vm_id"
    ) == [
        (1, "RUN", 1),
        (2, "REJECT", None),
        (3, "QUEUE", None),
        (4, "QUEUE", None),
        (5, "REJECT", None),
    ]
    admitted_tasks = dispatch.decide_task_admission(tasks, vms).where(
        "decision <> 'REJECT'"
    )
    assert values(admitted_tasks, "task_id") == [(1,), (3,), (4,)]


def test_backlog_avoids_head_of_line_blocking(inventory):
    queue = [task(1, 4), task(2, 3), task(3, 1), task(4, 5), task(5, 6)]
    _, vms, tasks = inventory(vms=[vm(1, 5, 1)], tasks=queue)
    assignments = dispatch.plan_backlog(tasks, vms).where("vm_id IS NOT NULL")
    assert values(assignments, "task_id") == [(1,), (3,)]
    waves = values(dispatch.plan_backlog_drain_waves(tasks, vms), "task_id", "wave")
    assert waves == [(1, 1), (2, 2), (3, 1), (4, 3), (5, None)]


def test_host_load_counts_full_size_of_active_vms_even_beyond_capacity(inventory):
    hosts, vms, tasks = inventory(
        [host(1, 10)],
        [vm(1, 5, 1), vm(2, 8, 1), vm(3, 9, 1)],
        [task(1, 1, 1), task(2, 8, 2)],
    )
    host_loads = load.host_load(hosts, load.vm_load(vms, tasks))
    assert values(host_loads, "state", "free_cpu", "active_vms", "drifted") == [
        ("ACTIVE", -3, 2, True)
    ]


def test_load_thresholds_are_exclusive_and_both_flags_can_be_set(inventory):
    hosts = [
        host(1, 10, free=1),
        host(2, 10, free=3),
        host(3, 10, free=(0, 9, 2)),
        host(4, 0),
    ]
    classified_hosts = load.with_host_bottleneck(
        load.classify_host_load(inventory(hosts).hosts)
    )
    assert values(
        classified_hosts, "host_id", "overloaded", "underloaded", "bottleneck"
    ) == [
        (1, False, False, "cpu"),
        (2, False, False, "cpu"),
        (3, True, True, "cpu"),
        (4, False, False, None),
    ]


@pytest.mark.parametrize("pick, third_victim", [("smallest", 5), ("largest", 6)])
def test_overload_relief_requires_free_capacity(inventory, pick, third_victim):
    hosts = [host(11, 13, free=-7), host(12, 14), host(21, 13, free=-3, pool=2)]
    hosts += [host(31, 10, free=0, pool=3), host(41, 10, free=0, pool=4)]
    sizes_and_hosts = [(10, 11), (10, 11), (8, 21), (8, 21), (3, 31), (7, 31)]
    vms = [
        vm(n, *size_and_host, free=0)
        for n, size_and_host in enumerate(sizes_and_hosts, 1)
    ]
    plan = relief.overload_relief_plan(*inventory(hosts, vms)[:2], pick=pick)
    assert values(plan, "source_id", "vm_id", "status", "target_id") == [
        (11, 1, "PLACED", 12),
        (21, 3, "NO_CAPACITY", None),
        (31, third_victim, "NO_CAPACITY", None),
        (41, None, "NO_VM", None),
    ]


def test_consolidation_is_accepted_only_within_utilisation_band(inventory):
    hosts, vms, _ = inventory(
        [host(11, 10, free=6), host(12, 11, free=7)]
        + [host(21, 10, free=6, pool=2), host(22, 11, free=5, pool=2)]
        + [host(31, 10, free=6, pool=3), host(32, 3, pool=3)],
        [vm(1, 4, 11, free=0), vm(2, 4, 11), vm(3, 4, 12, free=0)]
        + [vm(4, 4, 21, free=0), vm(5, 6, 22, free=0), vm(6, 4, 31, free=0)],
    )
    plan = consolidation.plan_consolidation(hosts, vms)
    verdicts = consolidation.consolidation_verdict(plan, hosts, vms)
    assert values(verdicts, "source_id", "verdict") == [
        (11, "ACCEPT"),
        (12, "ACCEPT"),
        (21, "OUT_OF_BAND"),
        (22, "OUT_OF_BAND"),
        (31, "NO_FIT"),
        (32, "NOTHING_TO_MOVE"),
    ]
    conflicts = rebalance.plan_conflicts(rebalance.plan_rebalance_moves(hosts, vms))
    assert values(conflicts, "source_id", "shared_host_ids") == [
        (11, [11, 12]),
        (12, [11, 12]),
    ]


@pytest.mark.parametrize(
    "fit, target", [("most_free", "host-3"), ("least_free", "host-2")]
)
def test_consolidation_supports_fit_strategies_and_string_ids(inventory, fit, target):
    hosts, vms, _ = inventory(
        [host(1, 10, free=8), host(2, 20, free=3), host(3, 20, free=6)],
        [vm(1, 2, 1, free=0)],
    )
    id_exprs = {"host_id": "'host-' || host_id", "pool_id": "'east'"}
    hosts = with_column_exprs(hosts, **id_exprs)
    vms = with_column_exprs(vms, **id_exprs, vm_id="'vm-' || vm_id")
    plan = consolidation.plan_consolidation(hosts, vms, fit)
    assert values(plan, "pool_id", "vm_id", "target_id") == [("east", "vm-1", target)]


def test_migration_transfers_reservation_to_target_host(inventory):
    hosts, vms, _ = inventory(
        [host(1, 10, free=-6), host(2, 12)],
        [vm(n, 8, 1, free=(7, 7, 0)) for n in (1, 2)],
    )
    after, _ = migration.apply_moves(
        relief.overload_relief_plan(hosts, vms), hosts, vms
    )
    host_loads = values(after.hosts, "host_id", "state", "free_cpu")
    assert host_loads == [(1, "ACTIVE", 2), (2, "ACTIVE", 4)]
    assert values(after.vms, "vm_id", "host_id") == [(1, 2), (2, 1)]


@pytest.mark.parametrize(
    "dead_hosts, outcome, end",
    [
        ([1], "MOVED", (2, "ACTIVE")),
        ([1, 2], "STRANDED", (3, "ACTIVE")),
        ([1, 2, 3], "STRANDED", (None, "DEAD")),
    ],
)
def test_host_failures_during_migration(spark, inventory, dead_hosts, outcome, end):
    before = inventory(
        [host(1, 10, free=2), host(2, 12), host(3, 13)],
        [vm(1, 8, None, free=7, state="MIGRATING"), vm(2, 8, 1, free=7)],
        [task(1, 1, 1), task(2, 1, 2)],
    )
    reports = make_df(
        spark, "failure_reports", [report(n, host_id=n) for n in dead_hosts]
    )
    (hosts, vms, tasks), losses = failures.host_failure_impact(reports, before)
    assert values(losses, "vm_id", "lost_task_ids") == [(2, [2])]
    assert values(tasks, "task_id") == [(1,)]

    orders = make_df(spark, "migration_orders", [order(1, vm_id=1, target_id=2)])
    migrated, outcomes = migration.apply_moves(orders, hosts, vms)
    assert values(outcomes, "outcome") == [(outcome,)]
    recovered = migration.apply_recovery(
        migration.plan_recovery(migrated.vms, hosts), migrated
    )
    assert values(recovered.vms, "vm_id", "host_id", "state") == [
        (1, *end),
        (2, 1, "DEAD"),
    ]


def test_search_combines_filters(inventory):
    hosts, vms, tasks = inventory(
        [host(1, 10), host(2, 10), host(3, 4), host(4, 10, free=9)],
        [vm(1, 4, 1), vm(2, 4, 1, user=2), vm(3, 4, None), vm(4, 4, 1, free=1)],
        [task(1, 1), task(2, 1, vm_id=4), task(3, 1, user=2)],
    )
    matches = search.find_hosts(hosts, state="IDLE", min_free=(5, 5, 5), exclude_id=1)
    assert values(matches, "host_id") == [(2,)]
    matches = search.find_vms(vms, user_id=1, host_id=[1, 2], min_free=(2, 2, 2))
    assert values(matches, "vm_id") == [(1,)]
    assert values(search.find_tasks(tasks, user_id=1, waiting=True), "task_id") == [
        (1,)
    ]


def test_registration_sets_initial_values(spark, inventory):
    def make_insert(change_seq, entity, **overrides):
        metadata = {
            "change_seq": change_seq,
            "ts": timestamp_at(0),
            "op": "INSERT",
            "entity": entity,
        }
        return (
            metadata
            | {"pool_id": 1, "user_id": 1, "duration_s": 5}
            | amounts(4)
            | overrides
        )

    change_log = [
        make_insert(1, "host", host_id=1),
        make_insert(2, "host", host_id=2, state="DEAD"),
    ]
    change_log += [
        make_insert(3, "vm", vm_id=1),
        make_insert(4, "task", task_id=1),
        make_insert(5, "task"),
    ]
    before = inventory([host(1, 9, free=0)], tasks=[task(7, 1)])
    after, rejects = changes.register_inventory(
        before, make_df(spark, "inventory_changes", change_log)
    )
    assert values(after.hosts, "host_id", "state", "free_cpu") == [
        (1, "ACTIVE", 0),
        (2, "IDLE", 4),
    ]
    assert values(after.vms, "state", "free_ram") == [("CREATED", 4)]
    assert values(after.tasks, "task_id", "seq") == [(1, 8), (7, 7)]
    assert values(rejects, "change_seq", "outcome") == [
        (1, "DUPLICATE"),
        (5, "INVALID"),
    ]


def test_only_first_terminal_event_of_open_task_reduces_demand(spark):
    events = [event(1, "SUBMITTED", 2, task_id=1), event(2, "SUBMITTED", 3, task_id=2)]
    events += [event(3, "FINISHED", task_id=1), event(4, "FINISHED", task_id=1)]
    events += [event(5, "FINISHED", task_id=9), event(6, "LOST", task_id=2)]
    samples = usage.usage_timeline(make_df(spark, "task_events", events)).where(
        "resource = 'cpu'"
    )
    assert values(samples, "seq", "usage") == [(1, 2.0), (2, 5.0), (3, 3.0), (6, 0.0)]
