"""Jobs that apply migration orders. Hosts listed in a failure report are treated as down."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.resources import FREE
from fleetfit.operators import migration
from fleetfit.operators.failures import mark_vms_dead, mark_dead, with_lost_tasks
from fleetfit.operators.load import classify_host_load
from fleetfit.runtime import materialize
from fleetfit.sources.orders import build_migration_orders, get_pending_orders
from fleetfit.sources.workspace import DataLocation, Workspace


def _read_hosts_with_failures(tables: Workspace) -> DataFrame:
    return mark_dead(tables.table("hosts"), tables.table("failure_reports"), "host_id")


def migration_apply(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    orders: str = "migration_orders",
) -> DataFrame:
    """Apply each VM's latest order, falling back to its source host when the target is down.

    ``orders`` may also name a planner's table, such as ``relief_orders``. An order is applied only
    if it is newer than the last one applied to its VM, so reruns never reserve capacity twice.
    """
    tables = Workspace(spark, data_dir, out_dir)
    fleet = migration.Fleet(tables.table("hosts"), tables.table("vms"))
    pending_orders = get_pending_orders(
        tables, migration.get_latest_orders(tables.table(orders))
    )
    outcomes = materialize(
        migration.resolve_move_outcomes(
            pending_orders, _read_hosts_with_failures(tables), fleet.vms
        )
    )
    updated_fleet = migration.relocate_vms(fleet, outcomes)
    with tables.publish() as draft:
        draft.write(
            replace=updated_fleet._asdict(),
            append={"stranded_vms": outcomes.where("outcome = 'STRANDED'")},
        )
        draft.upsert("migration_outcomes", outcomes, ["vm_id"])
    outcomes = tables.table("migration_outcomes")
    return outcomes.select(
        "vm_id", "source_id", "target_id", "outcome", "host_id", "state"
    )


def migration_recovery(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    ordered_at: datetime | None = None,
) -> DataFrame:
    """Create migration orders for VMs without a host, and mark unplaceable VMs as dead."""
    tables = Workspace(spark, data_dir, out_dir)
    inventory = tables.inventory()
    plan = migration.plan_recovery(inventory.vms, _read_hosts_with_failures(tables))
    plan = materialize(plan.select("vm_id", "user_id", "status", "target_id"))
    placed_vms = plan.where("status = 'PLACED'")
    lost_vms = plan.where("status = 'LOST'")
    updated_inventory = mark_vms_dead(inventory, lost_vms)
    notices = materialize(
        with_lost_tasks(lost_vms, inventory.tasks).select(
            *plan.columns, "lost_task_ids"
        )
    )
    orders = build_migration_orders(tables, "recovery_orders", placed_vms, ordered_at)
    with tables.publish() as draft:
        draft.write(
            replace={
                "vms": updated_inventory.vms,
                "tasks": updated_inventory.tasks,
                "recovery_orders": orders,
            },
            append={
                "lost_vm_notices": notices.select("vm_id", "user_id", "lost_task_ids")
            },
        )
    return notices.unionByName(placed_vms.selectExpr("*", "array() AS lost_task_ids"))


def migration_wave_load(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Return each host's load after applying all migration orders and reassigning stranded VMs.

    This is a preview: its tables are published as ``wave_hosts`` and ``wave_vms``.
    """
    tables = Workspace(spark, data_dir, out_dir)
    initial_fleet = migration.Fleet(
        _read_hosts_with_failures(tables), tables.table("vms")
    )
    updated_fleet = migration.apply_migration_wave(
        tables.table("migration_orders"), initial_fleet
    )
    with tables.publish() as draft:
        draft.write(
            replace={"wave_hosts": updated_fleet.hosts, "wave_vms": updated_fleet.vms}
        )
    hosts = classify_host_load(tables.table("wave_hosts"))
    hosts = migration.with_migration_counts(
        hosts, initial_fleet.vms, tables.table("wave_vms")
    )
    return hosts.select("host_id", "state", *FREE, "vms_in", "vms_out", "overloaded")
