"""Orchestration of the periodic capacity planning pipeline."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.resources import HIGH_LOAD_THRESHOLD, LOW_LOAD_THRESHOLD
from fleetfit.functions.sql import to_aliased_columns
from fleetfit.functions.times import EPOCH
from fleetfit.plans.dispatch import task_dispatch
from fleetfit.plans.failures import restart_reconciliation
from fleetfit.plans.placement import vm_placement
from fleetfit.plans.rebalancing import consolidation_verdict, overload_relief_plan
from fleetfit.runtime import map_concurrently
from fleetfit.sources.store import Store
from fleetfit.sources.workspace import Workspace, validate_schemas

INPUTS = ("hosts", "vms", "tasks", "failure_reports", "vm_requests")

# Maps each planning stage to its (result table, outcome column).
STAGE_RESULTS = {
    "vm_placement": ("placements", "status"),
    "task_dispatch": ("task_decisions", "decision"),
    "overload_relief_plan": ("relief_plan", "status"),
    "consolidation_verdict": ("consolidation_verdicts", "verdict"),
}


def capacity_cycle_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Reconcile the inventory, run the planning stages and return a report of their outcomes.

    Placement, dispatch, overload relief and consolidation run concurrently on the reconciled
    tables. Each stage publishes to its own folder, which also marks it as complete: rerun with the
    same ``out_dir`` to resume. Use a new ``out_dir`` for each period.
    """
    if not 0 <= low <= high:
        raise ValueError(
            f"thresholds must satisfy 0 <= low <= high, not {low} and {high}"
        )
    validate_schemas(spark, data_dir, INPUTS)
    run = Workspace(spark, data_dir, out_dir)
    ordered_at = _start_or_resume(run, low, high)
    stages = {
        "restart_reconciliation": restart_reconciliation,
        "vm_placement": partial(vm_placement, high=high),
        "task_dispatch": task_dispatch,
        "overload_relief_plan": partial(
            overload_relief_plan, high=high, ordered_at=ordered_at
        ),
        "consolidation_verdict": partial(
            consolidation_verdict, low=low, high=high, ordered_at=ordered_at
        ),
    }

    def run_stage_if_needed(stage: str, inputs: Workspace) -> Workspace:
        stage_dir = f"{run.root}/{stage}"
        if Store(spark, stage_dir).version == 0:
            stages[stage](spark, inputs, stage_dir)
        return Workspace(spark, inputs, stage_dir)

    def compute_stage_outcomes(stage: str) -> DataFrame:
        table_name, outcome_col = STAGE_RESULTS[stage]
        result = run_stage_if_needed(stage, reconciled).table(table_name)
        return result.selectExpr(
            f"'{stage}' AS stage", "pool_id", f"{outcome_col} AS outcome"
        )

    if not run.has("run_report"):
        reconciled = run_stage_if_needed("restart_reconciliation", run)
        outcomes = reduce(
            DataFrame.union,
            map_concurrently(spark, compute_stage_outcomes, STAGE_RESULTS),
        )
        with run.publish() as draft:
            draft.replace(
                "run_report",
                outcomes.groupBy(*outcomes.columns).agg(
                    *to_aliased_columns(n_rows="count(*)")
                ),
            )
    return run.table("run_report")


def _start_or_resume(run: Workspace, low: float, high: float) -> datetime:
    """Save a new run's settings or validate a resumed run's, and return its as-of timestamp.

    The timestamp is the latest one in the input rather than wall-clock time, so the same input
    always produces the same orders.
    """
    if "cycle" not in run.marks:
        reports = run.table("failure_reports")
        requests = run.table("vm_requests")
        timestamps = reports.select("ts").union(requests.select("ts"))
        as_of = timestamps.selectExpr(f"coalesce(max(ts), {EPOCH})").first()[0]
        with run.publish() as draft:
            draft.marks["cycle"] = {
                "thresholds": [low, high],
                "as_of": as_of.isoformat(),
            }
    saved_settings = run.marks["cycle"]
    if saved_settings["thresholds"] != [low, high]:
        raise ValueError(
            f"{run.root} holds a run with thresholds {saved_settings['thresholds']}"
        )
    return datetime.fromisoformat(saved_settings["as_of"])
