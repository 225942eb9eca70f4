"""Task queue jobs: schedule pending tasks on VMs and process task completions."""

from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.resources import RESOURCES, expand_per_resource
from fleetfit.operators import dispatch
from fleetfit.schemas import TASKS
from fleetfit.sources.workspace import DataLocation, Workspace


def task_dominant_resource(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Compute each task's dominant resource relative to the free VM capacity in its pool."""
    tables = Workspace(spark, data_dir, out_dir)
    scored_tasks = dispatch.add_task_dominant_resource(
        tables.table("tasks"), tables.table("vms")
    )
    return scored_tasks.select(
        "task_id", *expand_per_resource("importance_$r"), "dominant"
    )


def vm_candidates(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """For each pending task, list its owner's VMs that could run it now."""
    tables = Workspace(spark, data_dir, out_dir)
    return dispatch.find_candidate_vms(tables.table("tasks"), tables.table("vms"))


def pending_queue(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Return each user's pending tasks, ranked by arrival order."""
    queue = dispatch.build_pending_queue(
        Workspace(spark, data_dir, out_dir).table("tasks")
    )
    return queue.select("task_id", "user_id", "pool_id", "seq", "position")


def task_dispatch(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Decide whether each pending task runs now, stays queued or is rejected."""
    tables = Workspace(spark, data_dir, out_dir)
    decisions = dispatch.recommend_vm(tables.table("tasks"), tables.table("vms"))
    with tables.publish() as draft:
        decisions = draft.replace("task_decisions", decisions)
        runnable, queued, rejected = (
            decisions.where(f"decision = '{decision}'")
            for decision in ("RUN", "QUEUE", "REJECT")
        )
        draft.write(
            replace={
                "proposed_assignments": runnable.select("task_id", "user_id", "vm_id"),
                "queued_tasks": queued.select(*TASKS.columns).sortWithinPartitions(
                    "seq"
                ),
                "rejection_notices": rejected.select(
                    "user_id", "task_id", "pool_id", *RESOURCES
                ),
            }
        )
    return decisions.select(
        "task_id", "pool_id", "user_id", "decision", "vm_id", "vm_state"
    )


def backlog_plan(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Plan which of each user's pending tasks can start now, deducting VM capacity for each."""
    tables = Workspace(spark, data_dir, out_dir)
    return dispatch.plan_backlog(tables.table("tasks"), tables.table("vms"))


def backlog_drain_waves(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Compute the waves needed to drain each queue on the current VMs, and what is unschedulable."""
    tables = Workspace(spark, data_dir, out_dir)
    return dispatch.plan_backlog_drain_waves(tables.table("tasks"), tables.table("vms"))


def backlog_start(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Start all pending tasks that fit, reject unschedulable ones, and update VMs and hosts."""
    tables = Workspace(spark, data_dir, out_dir)
    updated_inventory, outcomes = dispatch.start_backlog(tables.inventory())
    rejected = outcomes.where("outcome = 'REJECTED'").select(*TASKS.columns)
    with tables.publish() as draft:
        draft.write(
            replace=updated_inventory._asdict(), append={"rejected_tasks": rejected}
        )
    return outcomes.select("task_id", "user_id", "outcome", "vm_id")


def task_completion(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Delete finished tasks, start their owners' pending tasks, and update VMs and hosts.

    Each FINISHED event is processed only once, so a rerun does not complete a task started here.
    """
    tables = Workspace(spark, data_dir, out_dir)
    finish_events = tables.table("task_events").where("kind = 'FINISHED'")
    finish_events = tables.unseen(finish_events, "processed_task_ends", ["seq"])
    updated_inventory, finished_tasks, vm_changes = dispatch.complete_tasks(
        tables.inventory(), finish_events
    )
    with tables.publish() as draft:
        draft.write(
            replace=updated_inventory._asdict(),
            append={
                "completion_notices": finished_tasks.select(
                    "user_id", "task_id", "vm_id"
                ),
                "processed_task_ends": finish_events.select("seq").distinct(),
            },
        )
    change_cols = ["finished_tasks", "started_tasks", "host_effect"]
    return vm_changes.select(
        "vm_id", "state", *expand_per_resource("free_$r"), *change_cols
    )
