"""Apply failure reports to the inventory and generate loss notices for the affected owners."""

from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.resources import FREE
from fleetfit.functions.sql import to_aliased_columns
from fleetfit.operators import failures
from fleetfit.runtime import materialize
from fleetfit.sources.workspace import DataLocation, Workspace


def host_failure_impact(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Mark unreachable hosts and their VMs as dead, and list the tasks lost on each VM."""
    tables = Workspace(spark, data_dir, out_dir)
    impact = failures.host_failure_impact(
        tables.table("failure_reports"), tables.inventory()
    )
    return _publish_impact(tables, impact, "host_failure_notices")


def vm_failure_impact(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Mark unreachable VMs as dead, delete their tasks and release their host capacity."""
    tables = Workspace(spark, data_dir, out_dir)
    impact = failures.vm_failure_impact(
        tables.table("failure_reports"), tables.inventory()
    )
    return _publish_impact(tables, impact, "vm_failure_notices")


def _publish_impact(
    tables: Workspace, impact: failures.FailureImpact, notices_table: str
) -> DataFrame:
    """Publish the updated inventory, append notices for VMs without one, and return all notices."""
    with tables.publish() as draft:
        draft.write(
            replace=impact.inventory._asdict(),
            append={
                notices_table: tables.unseen(impact.losses, notices_table, ["vm_id"])
            },
        )
    return tables.table(notices_table)


def restart_reconciliation(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the inventory: mark unreachable hosts and VMs as dead and recompute all counters."""
    tables = Workspace(spark, data_dir, out_dir)
    inventory = tables.inventory()
    updated_inventory, losses = failures.reconcile_inventory(
        tables.table("failure_reports"), inventory
    )
    losses = materialize(losses)
    with tables.publish() as draft:
        draft.write(
            replace=updated_inventory._asdict(),
            append={
                "reconciliation_notices": losses.where("newly_dead").drop("newly_dead"),
                "deleted_tasks": failures.get_tasks_on_vms(inventory.tasks, losses),
            },
        )
    losses_by_host = losses.groupBy("host_id").agg(
        *to_aliased_columns(
            newly_dead_vms="count_if(newly_dead)", deleted_tasks="sum(deleted_tasks)"
        )
    )
    hosts = tables.table("hosts").select("host_id", "pool_id", "state", *FREE)
    return hosts.join(losses_by_host, "host_id", "left").fillna(0)


def host_blast_radius(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Rank hosts by potential failure impact: lost VMs, lost tasks and users left with no live VM."""
    return failures.compute_blast_radius(
        Workspace(spark, data_dir, out_dir).inventory()
    )
