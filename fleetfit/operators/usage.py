"""Derive each user's demand over time from the task and VM lifecycle logs."""

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    RESOURCES,
    all_resources,
    expand_per_resource,
    explode_resources,
)
from fleetfit.functions.sql import with_column_exprs, is_in
from fleetfit.functions.times import seconds_between
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.timeline import (
    Timeline,
    next_non_null,
    previous,
    running_total,
)

TERMINAL_EVENT_KINDS = ("FINISHED", "REJECTED", "LOST")
IS_VM_LIFECYCLE_EVENT = is_in("kind", ("CREATED", "DEAD"))


def build_user_timeline(events: DataFrame) -> Timeline:
    return Timeline.of(events, ["user_id"])


def build_task_runs(
    task_events: DataFrame, user_timeline: Timeline | None = None
) -> DataFrame:
    """Pair submissions with terminal events, one row per run. Unpaired runs have ``outcome`` OPEN.

    A submission is ignored if a resource amount is null or the task is already open. A terminal
    event is ignored unless the task is open. A task is therefore open if and only if its previous
    event is a submission.
    """
    user_timeline = user_timeline or build_user_timeline(task_events)
    task_timeline = user_timeline.split_by(task_events, "task_id")
    is_valid_submission = f"kind = 'SUBMITTED' AND {all_resources('$r IS NOT NULL')}"
    events = task_events.where(
        f"({is_valid_submission}) OR {is_in('kind', TERMINAL_EVENT_KINDS)}"
    )
    events = events.select(
        "seq", "ts", "user_id", "task_id", "kind", "duration_s", *RESOURCES
    )
    events = task_timeline.scan(
        events,
        distinct=True,
        was_open=previous("kind = 'SUBMITTED'"),
        closing=next_non_null("IF(kind = 'SUBMITTED', NULL, struct(kind, ts, seq))"),
    )
    return events.where("kind = 'SUBMITTED' AND was_open IS NOT TRUE").selectExpr(
        "seq",
        "user_id",
        "task_id",
        "ts AS submitted_at",
        "duration_s",
        *RESOURCES,
        "coalesce(closing.kind, 'OPEN') AS outcome",
        "closing.ts AS ended_at",
        "closing.seq AS end_seq",
    )


def to_submission_events(runs: DataFrame) -> DataFrame:
    """Convert ``runs`` back to their submissions, the only state needed to process later events."""
    return runs.selectExpr(
        "seq",
        "submitted_at ts",
        "user_id",
        "task_id",
        "'SUBMITTED' kind",
        "duration_s",
        *RESOURCES,
    )


def task_outcomes(task_events: DataFrame) -> DataFrame:
    """Return runs with ``turnaround_s`` and, if FINISHED, ``delay_s`` beyond the declared duration."""
    runs = with_column_exprs(
        build_task_runs(task_events),
        turnaround_s=seconds_between("submitted_at", "ended_at"),
    )
    runs = with_column_exprs(
        runs, delay_s="IF(outcome = 'FINISHED', turnaround_s - duration_s, NULL)"
    )
    return runs.drop("duration_s", "end_seq")


def to_demand_deltas(runs: DataFrame) -> DataFrame:
    """Convert each run to a positive delta at submission and a negative delta at its end, if any."""
    start_fields = ", ".join(["seq", "submitted_at", *RESOURCES])
    end_fields = ", ".join(["end_seq", "ended_at", *expand_per_resource("-$r")])
    stack_expr = (
        f"stack(2, {start_fields}, {end_fields}) AS (seq, ts, {', '.join(RESOURCES)})"
    )
    return runs.selectExpr("user_id", stack_expr).where("ts IS NOT NULL")


def usage_from_deltas(
    deltas: DataFrame, user_timeline: Timeline, opening_demand: DataFrame | None = None
) -> DataFrame:
    """Return the user's total demand after each delta, as one sample per resource.

    Running totals start from the user's ``opening_demand`` if present, and from zero otherwise.
    """
    running_totals = {
        f"total_{resource}": running_total(resource) for resource in RESOURCES
    }
    deltas = user_timeline.scan(deltas, **running_totals)
    total_expr = "total_$r"
    if opening_demand is not None:
        opening_demand = opening_demand.selectExpr(
            "user_id", *expand_per_resource("$r AS opening_$r")
        )
        deltas = skew_join(deltas, opening_demand, ["user_id"])
        total_expr = "total_$r + coalesce(opening_$r, 0)"
    samples = deltas.selectExpr(
        "seq", "user_id", "ts", explode_resources(usage=f"double({total_expr})")
    )
    return samples.select("seq", "resource", "user_id", "ts", "usage")


def usage_from_runs(runs: DataFrame, user_timeline: Timeline) -> DataFrame:
    return usage_from_deltas(to_demand_deltas(runs), user_timeline)


def usage_timeline(task_events: DataFrame) -> DataFrame:
    """Compute each user's demand over time. Demand starts at submission, so waiting tasks count."""
    user_timeline = build_user_timeline(task_events)
    return usage_from_runs(build_task_runs(task_events, user_timeline), user_timeline)


def usage_with_losses(task_events: DataFrame, vm_events: DataFrame) -> DataFrame:
    """Compute each user's demand over time, also closing open tasks listed in VM DEAD events.

    On timestamp ties, task events sort before DEAD events, and lost tasks keep their list order.
    Samples also include ``task_id`` and ``cause``, which is the task event's kind or VM_DEAD.
    """
    samples = usage_timeline(events_with_losses(task_events, vm_events))
    return samples.select(
        "seq.cause", "seq.seq", "seq.task_id", *samples.drop("seq").columns
    )


def events_with_losses(task_events: DataFrame, vm_events: DataFrame) -> DataFrame:
    """Append a LOST task event for each task listed in a VM DEAD event. ``seq`` becomes a struct."""

    def build_seq_struct(is_vm_event: bool, position_expr: str, cause_expr: str) -> str:
        return f"struct({is_vm_event} AS is_notice, seq, {position_expr} AS place, task_id, {cause_expr} AS cause)"

    lost_events = vm_events.where("kind = 'DEAD'").selectExpr(
        "seq", "ts", "user_id", "posexplode(lost_task_ids) AS (place, task_id)"
    )
    lost_events = with_column_exprs(
        lost_events.dropna(),
        seq=build_seq_struct(True, "place", "'VM_DEAD'"),
        kind="'LOST'",
    )
    events = with_column_exprs(task_events, seq=build_seq_struct(False, "0", "kind"))
    return events.unionByName(lost_events, allowMissingColumns=True)


def find_vm_transitions(
    vm_events: DataFrame, user_timeline: Timeline | None = None
) -> DataFrame:
    """Return the events that change a user's set of live VMs, with ``change`` set to 1 or -1."""
    vm_timeline = (user_timeline or build_user_timeline(vm_events)).split_by(
        vm_events, "vm_id"
    )
    events = vm_events.where(IS_VM_LIFECYCLE_EVENT).selectExpr(
        "seq", "user_id", "vm_id", "ts", "IF(kind = 'CREATED', 1L, -1L) AS change"
    )
    events = vm_timeline.scan(events, distinct=True, last_change=previous("change"))
    return events.where("change <> coalesce(last_change, -1)").drop("last_change")


def live_vm_counts(vm_events: DataFrame) -> DataFrame:
    """Return each user's live VM count after every event that changes it."""
    user_timeline = build_user_timeline(vm_events)
    transitions = find_vm_transitions(vm_events, user_timeline)
    return user_timeline.scan(transitions, live_vms=running_total("change")).drop(
        "change"
    )
