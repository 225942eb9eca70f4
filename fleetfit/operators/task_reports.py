"""Fleet-wide reports on task runs: turnaround, peak demand and work lost to dead VMs."""

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    RESOURCES,
    named_resource_exprs,
    explode_resources,
)
from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.functions.times import hour_start, seconds_between
from fleetfit.operators.usage import to_demand_deltas, task_outcomes, build_task_runs
from fleetfit.operators.usage_reports import quantile_aggregates
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.timeline import Timeline, running_total
from fleetfit.runtime import materialize


def compute_turnaround_percentiles(task_events: DataFrame) -> DataFrame:
    """Compute the maximum, median and tail turnaround of FINISHED runs per submission hour."""
    finished_runs = task_outcomes(task_events).where("outcome = 'FINISHED'")
    quantile_exprs = quantile_aggregates("turnaround_s", "_s")
    return finished_runs.groupBy(
        *to_aliased_columns(hour_start=hour_start("submitted_at"))
    ).agg(
        *to_aliased_columns(
            n_tasks="count(*)", max_s="max(turnaround_s)", **quantile_exprs
        )
    )


def fleet_demand_peaks(task_events: DataFrame) -> DataFrame:
    """Compute fleet-wide opening and peak demand per resource and hour, including hours with no events.

    The running total is first computed within each hour, relative to its start. The window over
    the full time range then only has to process one row per hour and resource.
    """
    deltas = to_demand_deltas(build_task_runs(task_events))
    deltas_by_ts = deltas.groupBy("ts").agg(
        *to_aliased_columns(**named_resource_exprs("$r", "sum($r)"))
    )
    deltas_by_ts = with_column_exprs(
        materialize(deltas_by_ts), hour_start=hour_start("ts")
    )
    timeline = Timeline.of(deltas_by_ts, ["hour_start"], ["ts"])
    running_totals = timeline.scan(
        deltas_by_ts, **{f"rise_{r}": running_total(r) for r in RESOURCES}
    )
    hourly = (
        running_totals.selectExpr(
            "hour_start", "ts", explode_resources(step="$r", rise="rise_$r")
        )
        .groupBy("hour_start", "resource")
        .agg(
            *to_aliased_columns(
                net="sum(step)",
                at_start="sum(IF(ts = hour_start, step, 0))",
                top="min(struct(-rise AS fall, ts))",
            )
        )
    )
    over_clause = "OVER (PARTITION BY resource ORDER BY hour_start)"
    hourly = with_column_exprs(
        hourly,
        before=f"sum(net) {over_clause} - net",
        span=f"coalesce((lead(hour_start) {over_clause} - hour_start) DIV INTERVAL 1 HOUR, 1)",
    )
    hourly = with_column_exprs(hourly, later="explode(sequence(0, span - 1))")
    hourly = with_column_exprs(
        hourly,
        hour_start="hour_start + later * INTERVAL 1 HOUR",
        opening_demand="before + IF(later = 0, at_start, net)",
        climbs="later = 0 AND -top.fall > at_start",
    )
    return hourly.selectExpr(
        "hour_start",
        "resource",
        "opening_demand",
        "IF(climbs, before - top.fall, opening_demand) AS peak_demand",
        "IF(climbs, top.ts, hour_start) AS peak_at",
    )


def summarize_lost_work(vm_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Summarize the work lost by each user with a dead VM.

    Each task in ``lost_task_ids`` is matched to its latest run submitted at or before the loss.
    Runs counted in ``still_open`` have no terminal event, so they keep inflating the user's usage.
    """
    task_keys = ["user_id", "task_id"]
    dead_vm_events = vm_events.where("kind = 'DEAD'")
    dead_vm_counts = dead_vm_events.groupBy("user_id").agg(
        *to_aliased_columns(dead_vms="count(DISTINCT vm_id)")
    )
    lost_tasks = dead_vm_events.selectExpr(
        "user_id", "ts", "explode(lost_task_ids) AS task_id"
    )
    lost_tasks = materialize(
        lost_tasks.where("task_id IS NOT NULL")
        .groupBy(*task_keys)
        .agg(*to_aliased_columns(lost_at="min(ts)"))
    )

    # Filter before pairing: only events for lost tasks are needed, a small fraction of the log.
    runs = build_task_runs(
        materialize(skew_join(task_events, lost_tasks, task_keys, "semi"))
    )
    candidate_runs = skew_join(runs, lost_tasks, task_keys, "inner").where(
        "submitted_at <= lost_at"
    )
    latest_runs = candidate_runs.groupBy(*task_keys).agg(
        *to_aliased_columns(run="max(struct(submitted_at, seq, outcome, cpu))")
    )
    lost_cpu_seconds = f"run.cpu * {seconds_between('run.submitted_at', 'lost_at')}"
    agg_exprs = {
        "listed_tasks": "count(*)",
        "matched_tasks": "count(run)",
        "still_open": "count_if(run.outcome = 'OPEN')",
        "lost_cpu_seconds": f"sum({lost_cpu_seconds}) FILTER (WHERE run.outcome IN ('LOST', 'OPEN'))",
    }
    losses_by_user = (
        lost_tasks.join(latest_runs, task_keys, "left")
        .groupBy("user_id")
        .agg(*to_aliased_columns(**agg_exprs))
    )
    return dead_vm_counts.join(losses_by_user, "user_id", "left").fillna(
        0, list(agg_exprs)
    )
