"""Propagate host and VM failures. DEAD is a terminal state, and lost tasks are not requeued."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    IS_ALIVE,
    IS_IN_USE,
    RESOURCES,
    expand_per_resource,
    named_resource_exprs,
)
from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.operators.load import charge, host_load, vm_load
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.timeline import Timeline, position
from fleetfit.runtime import materialize
from fleetfit.schemas import Inventory


class FailureImpact(NamedTuple):
    """The inventory after a failure, and one row per affected VM."""

    inventory: Inventory
    losses: DataFrame


def get_first_failure_times(reports: DataFrame, key: str) -> DataFrame:
    """Return the earliest failure report time for each ``host_id`` or ``vm_id``."""
    return (
        reports.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*to_aliased_columns(failed_at="min(ts)"))
    )


def mark_dead(machines: DataFrame, failed: DataFrame, key: str) -> DataFrame:
    """Set the state to DEAD for machines whose ``key`` appears in ``failed``."""
    failed_ids = with_column_exprs(failed.select(key).distinct(), _failed="true")
    marked = with_column_exprs(
        skew_join(machines, failed_ids, [key]), state="IF(_failed, 'DEAD', state)"
    )
    return marked.select(*machines.columns)


def drop_tasks_on_vms(tasks: DataFrame, vms: DataFrame) -> DataFrame:
    """Drop the tasks on the given VMs. Pending tasks all have a null join key and bypass the join."""
    running_tasks = skew_join(
        tasks.where("vm_id IS NOT NULL"), vms.select("vm_id"), ["vm_id"], "anti"
    )
    return tasks.where("vm_id IS NULL").unionByName(running_tasks)


def get_tasks_on_vms(tasks: DataFrame, vms: DataFrame) -> DataFrame:
    return skew_join(
        tasks.where("vm_id IS NOT NULL"), vms.select("vm_id"), ["vm_id"], "semi"
    )


def with_lost_tasks(vms: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add ``lost_task_ids`` (ascending, never null) and those tasks' total demand, ``lost_<r>``."""
    losses_per_vm = (
        get_tasks_on_vms(tasks, vms)
        .groupBy("vm_id")
        .agg(
            *to_aliased_columns(
                lost_task_ids="sort_array(collect_list(task_id))",
                **named_resource_exprs("lost_$r", "sum($r)"),
            )
        )
    )
    return with_column_exprs(
        vms.join(losses_per_vm, "vm_id", "left"),
        lost_task_ids="coalesce(lost_task_ids, array())",
        **named_resource_exprs("lost_$r", "coalesce(lost_$r, 0)"),
    )


def mark_vms_dead(inventory: Inventory, lost_vms: DataFrame) -> Inventory:
    """Mark the given VMs DEAD and delete their tasks."""
    return inventory._replace(
        vms=mark_dead(inventory.vms, lost_vms, "vm_id"),
        tasks=drop_tasks_on_vms(inventory.tasks, lost_vms),
    )


def host_failure_impact(reports: DataFrame, inventory: Inventory) -> FailureImpact:
    """Mark the reported hosts and their VMs, in any state, DEAD. VMs without a host are unaffected."""
    hosts, vms, tasks = inventory
    failed_hosts = get_first_failure_times(reports, "host_id").join(
        hosts.select("host_id"), "host_id"
    )
    affected = skew_join(vms, failed_hosts, ["host_id"], "inner")
    affected = materialize(
        affected.selectExpr(
            "vm_id", "host_id", "user_id", "state AS previous_state", "failed_at"
        )
    )
    updated_inventory = mark_vms_dead(inventory, affected)._replace(
        hosts=mark_dead(hosts, reports, "host_id")
    )
    return FailureImpact(updated_inventory, with_lost_tasks(affected, tasks))


def vm_failure_impact(reports: DataFrame, inventory: Inventory) -> FailureImpact:
    """Mark the reported VMs DEAD. Those that were live and busy release their full host reservation."""
    hosts, vms, tasks = inventory
    notice_columns = ["vm_id", "user_id", "host_id", "previous_state", "failed_at"]
    affected = vms.join(get_first_failure_times(reports, "vm_id"), "vm_id")
    affected = with_column_exprs(
        skew_join(affected, hosts.selectExpr("host_id", "true AS hosted"), ["host_id"]),
        previous_state="state",
        releases=f"hosted AND {IS_ALIVE} AND {IS_IN_USE}",
    )
    affected = materialize(affected.select(*notice_columns, "releases", *RESOURCES))
    host_deltas = affected.where("releases").selectExpr(
        "host_id", *expand_per_resource("-$r AS $r")
    )
    updated_inventory = mark_vms_dead(inventory, affected)._replace(
        hosts=charge(hosts, host_deltas, "host_id")
    )
    released_exprs = expand_per_resource("IF(releases, $r, 0) AS released_$r")
    losses = with_lost_tasks(affected, tasks).selectExpr(
        *notice_columns, "lost_task_ids", *released_exprs
    )
    return FailureImpact(updated_inventory, losses)


def reconcile_inventory(reports: DataFrame, inventory: Inventory) -> FailureImpact:
    """Mark unreachable machines and VMs on DEAD hosts as DEAD, then recompute all counters.

    ``losses`` contains every VM that is DEAD afterwards, with its ``deleted_tasks`` count and a
    ``newly_dead`` flag for those that were previously alive.
    """
    hosts = mark_dead(inventory.hosts, reports, "host_id")
    vms = mark_dead(
        with_column_exprs(inventory.vms, newly_dead=IS_ALIVE), reports, "vm_id"
    )
    vms = materialize(mark_dead(vms, hosts.where(f"NOT {IS_ALIVE}"), "host_id"))
    dead_vms = vms.where(f"NOT {IS_ALIVE}").select(
        "vm_id", "user_id", "host_id", "newly_dead"
    )
    tasks = drop_tasks_on_vms(inventory.tasks, dead_vms)
    vms = materialize(vm_load(vms, tasks).select(*inventory.vms.columns))
    updated_inventory = Inventory(
        host_load(hosts, vms).select(*hosts.columns), vms, tasks
    )
    deleted_counts = (
        get_tasks_on_vms(inventory.tasks, dead_vms)
        .groupBy("vm_id")
        .agg(*to_aliased_columns(deleted_tasks="count(*)"))
    )
    return FailureImpact(
        updated_inventory,
        dead_vms.join(deleted_counts, "vm_id", "left").fillna(0, ["deleted_tasks"]),
    )


def exposed_vms(inventory: Inventory) -> DataFrame:
    """Return each live VM with its owner, its ``host_id`` (null if unknown) and its task IDs."""
    hosts, vms, tasks = inventory
    live_vms = skew_join(
        vms.where(IS_ALIVE), hosts.selectExpr("host_id", "true AS hosted"), ["host_id"]
    )
    live_vms = live_vms.selectExpr(
        "vm_id", "user_id", "IF(hosted, host_id, NULL) AS host_id"
    )
    return with_lost_tasks(live_vms, tasks).select(*live_vms.columns, "lost_task_ids")


def build_failure_notices(reports: DataFrame, exposed: DataFrame) -> DataFrame:
    """Build one notice per exposed VM reported directly or via its host, using the lowest ``report_id``."""

    def match_reports(key: str, indirect: bool) -> DataFrame:
        aggregations = to_aliased_columns(
            report=f"min(struct(report_id, {indirect} AS indirect, ts))"
        )
        first_reports = (
            reports.where(f"{key} IS NOT NULL").groupBy(key).agg(*aggregations)
        )
        return skew_join(exposed, first_reports, [key], "inner")

    reports_by_vm = (
        match_reports("vm_id", False)
        .union(match_reports("host_id", True))
        .groupBy("vm_id", "user_id")
    )
    return reports_by_vm.agg(
        *to_aliased_columns(report="min(report)", lost_task_ids="first(lost_task_ids)")
    ).selectExpr(
        "vm_id",
        "user_id",
        "report.report_id",
        "report.ts AS reported_at",
        "IF(report.indirect, 'HOST', 'VM') AS cause",
        "lost_task_ids",
    )


def compute_blast_radius(inventory: Inventory) -> DataFrame:
    """Compute the impact of each live host failing alone, ranked by lost tasks within its pool."""
    hosts, vms, tasks = inventory
    live_vms = vms.where(IS_ALIVE)
    tasks_per_vm = tasks.where("vm_id IS NOT NULL").groupBy("vm_id").count()
    host_totals = (
        live_vms.join(tasks_per_vm, "vm_id", "left")
        .groupBy("host_id")
        .agg(
            *to_aliased_columns(
                n_vms="count(*)",
                n_users="count(DISTINCT user_id)",
                n_tasks="sum(count)",
            )
        )
    )
    single_host_expr = "IF(count(host_id) = count(*) AND min(host_id) = max(host_id), min(host_id), NULL)"
    single_host_by_user = live_vms.groupBy("user_id").agg(
        *to_aliased_columns(host_id=single_host_expr)
    )
    single_host_user_counts = single_host_by_user.groupBy("host_id").agg(
        *to_aliased_columns(users_wiped_out="count(*)")
    )
    blast_radius = (
        hosts.where(IS_ALIVE)
        .select("host_id", "pool_id")
        .join(host_totals, "host_id", "left")
        .join(single_host_user_counts, "host_id", "left")
        .fillna(0, ["n_vms", "n_users", "n_tasks", "users_wiped_out"])
    )
    blast_radius = materialize(with_column_exprs(blast_radius, fewer_tasks="-n_tasks"))
    ranking = Timeline.of(blast_radius, ["pool_id"], ["fewer_tasks", "host_id"])
    return ranking.scan(blast_radius, pool_rank=position()).drop("fewer_tasks")
