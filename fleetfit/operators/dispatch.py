"""Assign pending tasks to VMs. A task may use only its owner's VMs in its own pool."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    FREE,
    IS_IN_USE,
    RESOURCES,
    IS_USABLE,
    USABLE_STATES,
    expand_per_resource,
    named_resource_exprs,
    resource_index,
    tier,
)
from fleetfit.functions.sql import (
    with_column_exprs,
    to_aliased_columns,
    get_column_type,
)
from fleetfit.kernels.backlog import assign_backlog
from fleetfit.operators.best_fit import (
    FitRule,
    find_best_fit,
    add_dominant_resource,
    normalize_machines,
)
from fleetfit.operators.load import charge
from fleetfit.operators.placement import HAS_CAPACITY
from fleetfit.partitioning.joins import salted_join, skew_join
from fleetfit.partitioning.timeline import Timeline, position
from fleetfit.partitioning.walk import process_sorted_groups
from fleetfit.runtime import materialize
from fleetfit.schemas import Inventory

OWNER_KEYS = ["pool_id", "user_id"]
IS_PENDING = "vm_id IS NULL"


class CompletionResult(NamedTuple):
    """The updated inventory, the finished tasks, and the resulting effects on each VM."""

    inventory: Inventory
    finished: DataFrame
    vm_effects: DataFrame


def add_task_dominant_resource(tasks: DataFrame, vms: DataFrame) -> DataFrame:
    """Add ``importance_<r>`` and ``dominant`` using all VMs in the pool, regardless of owner."""
    return add_dominant_resource(tasks, vms)


def build_pending_queue(tasks: DataFrame) -> DataFrame:
    """Return pending tasks with their ``position`` in the owner's queue across all pools."""
    pending = tasks.where(IS_PENDING)
    return Timeline.of(pending, ["user_id"], ["seq", "task_id"]).scan(
        pending, position=position()
    )


def find_candidate_vms(tasks: DataFrame, vms: DataFrame) -> DataFrame:
    """Return every VM each pending task could start on now, with tier 0 if ACTIVE and 1 if IDLE."""
    requests = tasks.where(IS_PENDING).select(*OWNER_KEYS, "task_id", *RESOURCES)
    candidates = vms.where(IS_USABLE).selectExpr(
        *OWNER_KEYS, "vm_id", f"{tier()} AS tier", *FREE
    )
    pairs = salted_join(requests, candidates, OWNER_KEYS, ["task_id"], HAS_CAPACITY)
    return pairs.select("task_id", "vm_id", "tier")


def get_distinct_vm_capacities(vms: DataFrame) -> DataFrame:
    """Return the free capacity of each owner's VMs, plus their total capacity under state EMPTIED.

    EMPTIED acts as a third tier, so one search covers both "fits now" and "fits when empty". VMs
    with the same state and capacity are deduplicated to the lowest ID, as only it can be chosen.
    """
    current_capacity = f"struct(state, {', '.join(FREE)})"
    total_capacity = (
        f"struct('EMPTIED' AS state, {', '.join(expand_per_resource('$r AS free_$r'))})"
    )
    inline_expr = f"inline(IF({IS_USABLE}, array({current_capacity}, {total_capacity}), array({total_capacity})))"
    by_capacity = vms.selectExpr(*OWNER_KEYS, "vm_id", inline_expr).groupBy(
        *OWNER_KEYS, "state", *FREE
    )
    capacities = with_column_exprs(
        by_capacity.agg(*to_aliased_columns(vm_id="min(vm_id)")),
        **named_resource_exprs("$r", "free_$r"),
    )
    return normalize_machines(capacities, "vm_id", OWNER_KEYS)


def recommend_vm(tasks: DataFrame, vms: DataFrame) -> DataFrame:
    """Evaluate each pending task independently, adding ``decision``, ``vm_id`` and ``vm_state``.

    RUN if a usable VM has capacity; else QUEUE if some VM, even a DEAD one, would be large enough
    when empty; else REJECT.
    """
    requests = add_task_dominant_resource(tasks.where(IS_PENDING), vms).drop(
        *expand_per_resource("importance_$r")
    )
    return with_column_exprs(
        find_best_fit(
            requests,
            get_distinct_vm_capacities(vms),
            OWNER_KEYS,
            FitRule(states=(*USABLE_STATES, "EMPTIED")),
        ),
        decision="IF(fit IS NULL, 'REJECT', IF(fit.tier < 2, 'RUN', 'QUEUE'))",
        vm_id="IF(fit.tier < 2, fit.machine_id, NULL)",
        vm_state="CASE fit.tier WHEN 0 THEN 'ACTIVE' WHEN 1 THEN 'IDLE' END",
    ).drop("fit", "dominant")


def decide_task_admission(tasks: DataFrame, vms: DataFrame) -> DataFrame:
    """Return pending tasks with their ``decision`` (RUN, QUEUE or REJECT) but no VM columns."""
    return recommend_vm(tasks, vms).drop("vm_id", "vm_state")


def plan_backlog(tasks: DataFrame, vms: DataFrame) -> DataFrame:
    """Assign pending tasks in queue order, with each assignment consuming VM capacity.

    A task that does not fit gets no ``vm_id`` and does not block those behind it.
    """
    assignments = _assign_tasks(
        build_pending_queue(tasks), vms, "position", drain=False
    )
    return assignments.select("task_id", "user_id", "position", "vm_id")


def plan_backlog_drain_waves(tasks: DataFrame, vms: DataFrame) -> DataFrame:
    """Return the ``wave`` each pending task starts in, assuming all work finishes between waves."""
    assignments = _assign_tasks(tasks.where(IS_PENDING), vms, "seq", drain=True)
    return assignments.select("task_id", *OWNER_KEYS, "wave", "vm_id")


def _assign_tasks(
    pending: DataFrame, vms: DataFrame, order_column: str, drain: bool
) -> DataFrame:
    """Assign each user's queued tasks separately per pool, since pools share no VMs."""
    return process_sorted_groups(
        add_task_dominant_resource(pending, vms),
        keys=OWNER_KEYS,
        fields=[
            "task_id",
            order_column,
            f"coalesce({resource_index('dominant')}, 0)",
            *RESOURCES,
        ],
        order=[order_column, "task_id"],
        decide=partial(assign_backlog, drain=drain),
        output=f"task_id {get_column_type(pending, 'task_id')}, {order_column} bigint, wave bigint, "
        f"vm_id {get_column_type(vms, 'vm_id')}",
        context=[normalize_machines(vms.where(IS_USABLE), "vm_id", OWNER_KEYS)],
    )


def start_backlog(inventory: Inventory) -> tuple[Inventory, DataFrame]:
    """Apply the backlog plan and return the updated inventory and each pending task's ``outcome``.

    A task is STARTED, stays QUEUED, or is REJECTED and deleted if it could never fit on any VM.
    """
    hosts, vms, tasks = inventory
    assignments = _assign_tasks(
        tasks.where(IS_PENDING), vms, "seq", drain=False
    ).select("task_id", "vm_id")
    outcome_expr = "IF(vm_id IS NOT NULL, 'STARTED', IF(decision = 'REJECT', 'REJECTED', 'QUEUED'))"
    outcomes = materialize(
        with_column_exprs(
            decide_task_admission(tasks, vms).join(assignments, "task_id"),
            outcome=outcome_expr,
        )
    )
    started = outcomes.where("outcome = 'STARTED'")
    activated_vms = vms.where("state = 'IDLE'").join(
        started.select("vm_id").distinct(), "vm_id"
    )
    admitted = outcomes.where("outcome <> 'REJECTED'").select(*tasks.columns)
    updated_inventory = Inventory(
        charge(hosts, activated_vms, "host_id"),
        charge(vms, started, "vm_id", "'ACTIVE'"),
        tasks.where(f"NOT {IS_PENDING}").union(admitted),
    )
    return updated_inventory, outcomes


def complete_tasks(inventory: Inventory, task_events: DataFrame) -> CompletionResult:
    """Delete the running tasks reported FINISHED and start their owners' pending tasks.

    A VM that becomes idle releases its full size on its host; one that becomes active reserves it.
    """
    hosts, vms, tasks = inventory
    task_keys = ["task_id", "user_id"]
    finish_events = task_events.where("kind = 'FINISHED'").select(*task_keys).distinct()
    finished = materialize(
        tasks.where(f"NOT {IS_PENDING}").join(finish_events, task_keys, "semi")
    )

    release_deltas = finished.selectExpr("vm_id", *expand_per_resource("-$r AS $r"))
    state_expr = f"IF(state = 'ACTIVE' AND NOT {IS_IN_USE}, 'IDLE', state)"
    vms_after_release = materialize(
        charge(
            with_column_exprs(vms, stored_state="state"),
            release_deltas,
            "vm_id",
            state_expr,
        )
    )

    eligible_tasks = skew_join(
        tasks.where(IS_PENDING),
        finished.select(*OWNER_KEYS).distinct(),
        OWNER_KEYS,
        "semi",
    )
    assignments = _assign_tasks(
        eligible_tasks, vms_after_release, "seq", drain=False
    ).where("vm_id IS NOT NULL")
    started = materialize(
        tasks.drop("vm_id").join(assignments.select("task_id", "vm_id"), "task_id")
    )

    task_transitions = finished.selectExpr("task_id", "vm_id", "true AS ended").union(
        started.selectExpr("task_id", "vm_id", "false")
    )
    counts = task_transitions.groupBy("vm_id").agg(
        *to_aliased_columns(
            finished_tasks="count_if(ended)", started_tasks="count_if(NOT ended)"
        )
    )
    effects = with_column_exprs(
        charge(vms_after_release, started, "vm_id", "'ACTIVE'").join(
            counts, "vm_id", "left"
        ),
        finished_tasks="coalesce(finished_tasks, 0)",
        started_tasks="coalesce(started_tasks, 0)",
        host_effect="""CASE WHEN stored_state = 'ACTIVE' AND state = 'IDLE' THEN 'RELEASE'
                       WHEN stored_state = 'IDLE' AND state = 'ACTIVE' THEN 'RESERVE'
                       ELSE 'NONE' END""",
    )
    effects = materialize(effects)
    reservation_deltas = effects.where("host_effect <> 'NONE'").selectExpr(
        "host_id", *expand_per_resource("IF(host_effect = 'RESERVE', $r, -$r) AS $r")
    )
    remaining = tasks.join(task_transitions, "task_id", "anti").unionByName(started)
    updated_inventory = Inventory(
        charge(hosts, reservation_deltas, "host_id"),
        effects.select(*vms.columns),
        remaining.select(*tasks.columns),
    )
    return CompletionResult(updated_inventory, finished.select(*tasks.columns), effects)
