"""Test the tables that jobs publish and verify that reruns are idempotent."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from fleetfit.plans import (
    cycle,
    dispatch,
    history,
    inventory,
    migration,
    rebalancing,
    reports,
)
from fleetfit.plans.history_sql import USAGE_HISTORY_BUILD, USAGE_HISTORY_INCREMENTAL
from fleetfit.runtime import map_concurrently
from fleetfit.schemas import SchemaError
from fleetfit.sources.store import Store
from fleetfit.sources.workspace import Workspace
from tests import brute_force
from tests.compare import assert_same_table, run_duckdb_query
from tests.tables import (
    timestamp_at,
    event,
    host,
    order,
    report,
    request,
    count_last_written_rows,
    usage_series,
    task,
    values,
    vm,
    write_tables,
)

# Host 1 is overloaded, host 3 and VM 2 have failure reports, and VMs 5 and 6 are migrating.
FLEET = {
    "hosts": [host(1, 10, free=0), host(2, 20), host(3, 10, free=8)],
    "vms": [
        vm(1, 4, 1, free=0),
        vm(2, 6, 1, free=5),
        vm(3, 2, 3, free=1),
        vm(4, 8, 2),
        vm(5, 3, None, free=2, state="MIGRATING"),
        vm(6, 50, None, free=49, state="MIGRATING", user=2),
    ],
    "tasks": [
        task(1, 4, 1),
        *(task(n, 1, n) for n in (2, 3, 5, 6)),
        task(7, 7),
        task(8, 99),
    ],
    "vm_requests": [request(1, 12), request(1, 12), request(2, 99), request(3, None)],
    "failure_reports": [report(1, host_id=3), report(2, vm_id=2)],
    "migration_orders": [
        order(1, vm_id=1, target_id=2),
        order(2, vm_id=3, target_id=9),
    ],
    "task_events": [
        event(1, "FINISHED", task_id=1),
        event(2, "FINISHED", task_id=7),
        event(3, "SUBMITTED", 5, task_id=20),
        event(4, "SUBMITTED", 2, task_id=21),
        event(5, "LOST", task_id=20),
    ],
    "vm_events": [
        event(1, "DEAD", minute=4, vm_id=9, lost_task_ids=[21, None, 7, 20, 21])
    ],
    "host_events": [
        event(seq, kind, size, minute=60 * hour, host_id=1, vm_id=vm_id)
        for seq, (hour, kind, size, vm_id) in enumerate(
            [
                (23, "ALLOCATE", 4, 1),
                (24, "ALLOCATE", 9, 1),
                (24.5, "FREE", 1, 1),
                (36, "ALLOCATE", 2, 1),
                (37, "ALLOCATE", 2, 99),
            ]
        )
    ],
    "inventory_changes": [
        {"change_seq": n, "ts": timestamp_at(n), "entity": entity, "op": op} | row
        for n, entity, op, row in [
            (1, "task", "INSERT", task(9, 1)),
            (2, "task", "DELETE", task(9, 1)),
            (3, "task", "INSERT", task(9, 2)),
            (4, "host", "UPDATE", host(4, 1)),
            (5, "host", "INSERT", host(4, 5)),
            (6, "host", "INSERT", host(5, None)),
        ]
    ],
    "usage_samples": usage_series([1, 2]),
    "history_files": [
        {
            "file_name": "cpu_1_history.txt",
            "content": "2025-03-01T00:01;9.0\n2025-03-01T00:00;1.0\n2025-02-01T00:00;3.0\n",
        },
        # Synthetic malformed record.
        {"file_name": "ram_lua1_history.txt", "content": "torn"},
        {"file_name": "notes", "content": None},
    ],
}

HOST_LOAD_QUERY = ("hosts", "host_id", "state", "free_cpu")
DEAD_VMS_QUERY = ("vms WHERE state = 'DEAD'", "vm_id")


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("fleet"), **FLEET)


@pytest.fixture(scope="module")
def double_runs(run_ahead, spark, fleet_dir, tmp_path_factory):
    stores_dir = tmp_path_factory.mktemp("stores")

    def run_twice(job):
        out_dir = str(stores_dir / job.__name__)
        job(spark, fleet_dir, out_dir)
        job(spark, fleet_dir, out_dir)
        return Store(spark, out_dir)

    return run_ahead(run_twice, "double_runs")


def test_corrected_event_log_reconciles_without_discrepancies(
    tight_spark, odd_dir, tmp_path
):
    reports.reservation_reconciliation(tight_spark, odd_dir, str(tmp_path))
    workspace = Workspace(tight_spark, odd_dir, str(tmp_path))
    with workspace.publish() as draft:
        workspace.extend(
            draft, {"host_events": workspace.table("reservation_corrections")}
        )
    findings = reports.reservation_reconciliation(tight_spark, odd_dir, str(tmp_path))
    active_vms = workspace.table("vms").where(
        "state = 'ACTIVE' AND host_id IS NOT NULL"
    )
    expected = values(active_vms.selectExpr("host_id", "vm_id", "'OK'"))
    assert values(findings, "host_id", "vm_id", "finding") == expected
    assert Store(tight_spark, tmp_path).table("reservation_corrections").isEmpty()


def test_replanning_reuses_migration_order_until_applied(spark, fleet_dir, tmp_path):
    def plan_relief_order():
        rebalancing.overload_relief_plan(spark, fleet_dir, str(tmp_path))
        return Store(spark, tmp_path).table("relief_orders").first()

    first_order = plan_relief_order()
    assert plan_relief_order() == first_order
    # The target host is down, so the VM returns to its source and the same move is planned again.
    migration.migration_apply(spark, fleet_dir, str(tmp_path), orders="relief_orders")
    new_order = plan_relief_order()
    assert (
        new_order[2:] == first_order[2:]
        and new_order.order_id != first_order.order_id
        and new_order.ts > first_order.ts
    )


def test_migration_orders_are_published_only_for_complete_plans(spark, tmp_path):
    # Host 1's VMs bring host 2 into the target utilisation band. In pool 2, no host can fit one of
    # host 3's VMs or the only VM on the overloaded host 4.
    tables = {
        "hosts": [
            host(1, 10, 7),
            host(2, 10, 5),
            host(3, 20, 10, pool=2),
            host(4, 40, 2, pool=2),
        ],
        "vms": [
            vm(vm_id, size, host_id, free=0, pool=1 if host_id < 3 else 2)
            for vm_id, size, host_id in [
                (1, 1, 1),
                (2, 2, 1),
                (3, 1, 3),
                (4, 9, 3),
                (5, 38, 4),
            ]
        ],
        "tasks": [task(1, 2)],
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    expected_moves = [(1, 2), (2, 2)]
    expected_rejections = [(2, "NOTHING_TO_MOVE"), (3, "NO_FIT")]
    expected = {
        rebalancing.consolidation_verdict: {
            ("consolidation_orders", "vm_id", "target_id"): expected_moves,
            ("refused_consolidations", "source_id", "verdict"): expected_rejections,
        },
        rebalancing.conflict_free_moves: {
            ("conflict_free_orders", "vm_id", "target_id"): expected_moves,
        },
        rebalancing.overload_relief_plan: {
            ("unrelieved_hosts", "source_id", "vm_id"): [(4, 5)]
        },
        rebalancing.consolidation_until_stable: {
            ("consolidated_hosts", "host_id", "free_cpu"): [
                (1, 10),
                (2, 2),
                (3, 10),
                (4, 2),
            ],
            ("consolidated_vms", "vm_id", "host_id"): [
                *expected_moves,
                (3, 3),
                (4, 3),
                (5, 4),
            ],
        },
        dispatch.task_dispatch: {("queued_tasks", "task_id"): [(1,)]},
    }
    map_concurrently(
        spark, lambda job: job(spark, data_dir, str(tmp_path / job.__name__)), expected
    )
    for job, expected_tables in expected.items():
        for (table, *columns), rows in expected_tables.items():
            assert (
                values(Store(spark, tmp_path / job.__name__).table(table), *columns)
                == rows
            )


def test_planned_orders_can_be_applied_in_the_same_store(spark, fleet_dir, tmp_path):
    rebalancing.overload_relief_plan(spark, fleet_dir, str(tmp_path))
    outcomes = migration.migration_apply(
        spark, fleet_dir, str(tmp_path), orders="relief_orders"
    )
    assert values(outcomes, "vm_id", "target_id", "outcome") == [(1, 3, "RETURNED")]


def test_incremental_load_resumes_and_matches_full_rebuild(spark, odd_dir, tmp_path):
    history.usage_history_incremental(
        spark, odd_dir, str(tmp_path), until=date(2025, 3, 9)
    )
    loads = history.usage_history_incremental(spark, odd_dir, str(tmp_path))
    assert_same_table(
        loads.toArrow(), run_duckdb_query(odd_dir, USAGE_HISTORY_INCREMENTAL)
    )
    store = Store(spark, tmp_path)
    assert_same_table(
        store.table("usage_by_day").toArrow(),
        run_duckdb_query(odd_dir, USAGE_HISTORY_BUILD),
    )
    history.usage_history_incremental(spark, odd_dir, str(tmp_path))
    assert Store(spark, tmp_path).version == store.version


def test_late_event_reprocesses_only_affected_user_and_skips_old_closed_runs(
    spark, tmp_path, capsys
):
    events = [event(n, "SUBMITTED", 1, task_id=n, user_id=n % 4) for n in range(8)]
    events += [event(10 + n, "FINISHED", task_id=n, user_id=n % 4) for n in range(8)]
    events += [event(20, "LOST", minute=12, delay=3_000, task_id=5)]
    data_dir = write_tables(tmp_path / "data", task_events=events)
    out_dir = str(tmp_path / "out")
    loads = history.usage_history_incremental(spark, data_dir, out_dir)
    assert values(loads)[-1] == (date(2025, 3, 3), 1, 4, 0, 0, 0, 0)
    store = Store(spark, out_dir)
    # Expect the new end record for task 5 and a tombstone for its previous one.
    assert count_last_written_rows(store, "closed_runs") == 2
    assert count_last_written_rows(store, "usage_by_day") == 2 * 3
    store.table("closed_runs").where("ended_on >= '2025-03-02'").explain("formatted")
    pushed_filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert pushed_filters and all(
        "GreaterThanOrEqual(ended_on" in line for line in pushed_filters
    )


def test_capacity_cycle_writes_nothing_on_schema_error(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **FLEET)
    vms_path = Path(data_dir, "vms.parquet")
    pq.write_table(pq.read_table(vms_path).drop_columns("host_id"), vms_path)
    with pytest.raises(SchemaError, match="vms.host_id is missing"):
        cycle.capacity_cycle_run(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
