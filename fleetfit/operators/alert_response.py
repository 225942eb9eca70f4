"""Respond to the load alerts in a batch of host events with one round of migrations.

Fleet state is tracked as *allocations* (``AlertResponse.claims``): per VM and ``logged_host_id``,
the capacity reserved in the log, and the current ``host_id`` after earlier rounds of migrations.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    IS_ALIVE,
    HIGH_LOAD_THRESHOLD,
    LOW_LOAD_THRESHOLD,
    RESOURCES,
    HAS_VALID_AMOUNTS,
    any_resource,
    expand_per_resource,
    named_resource_exprs,
)
from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.operators.host_log import load_alerts, get_reservation_deltas
from fleetfit.operators.load import host_load
from fleetfit.operators.migration import Fleet, apply_plan
from fleetfit.operators.rebalance import select_compatible_moves, plan_rebalance_moves
from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import materialize, run_concurrently

ALLOCATION_KEYS = ["vm_id", "logged_host_id"]
IS_OPEN_ALLOCATION = any_resource("$r <> 0")
_SHOULD_RETAIN_ALLOCATION = f"{IS_OPEN_ALLOCATION} OR host_id <> logged_host_id"


class AlertResponse(NamedTuple):
    answers: DataFrame
    claims: DataFrame


def respond_to_alerts(
    host_events: DataFrame,
    allocations: DataFrame | None,
    fleet: Fleet,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> AlertResponse:
    """Apply the events, then migrate VMs off alerted hosts that are still over- or underloaded.

    Events are remapped to a migrated VM's new host, so each round affects the next round's alerts.
    Applied plans share no host and overload no target. There is one response per host and alert
    type, attributed to the latest such alert: one row per MOVED VM, or a single NO_MOVE row.

    If ``fleet.vms`` is None, every VM in the log is treated as alive.
    """
    spark = host_events.sparkSession
    events = remap_events_to_current_hosts(host_events, allocations)
    prior_allocations = (
        events.select(*ALLOCATION_KEYS, "host_id", *RESOURCES).limit(0)
        if allocations is None
        else allocations
    )
    alerts, allocations = run_concurrently(
        spark,
        lambda: materialize(
            _get_latest_alerts(events, prior_allocations, fleet.hosts, low, high)
        ),
        lambda: materialize(
            _flag_migratable(_update_allocations(events, prior_allocations), fleet.vms)
        ),
    )
    movable = allocations.where("movable")
    alert_keys = ["source_id", "alert"]
    undrainable_hosts = allocations.where(
        f"{IS_OPEN_ALLOCATION} AND NOT movable"
    ).selectExpr("host_id AS source_id", "'UNDERLOADED' AS alert")
    source_hosts = alerts.selectExpr("source_id AS host_id")
    # Materialize these because the planners read each of them several times.
    hosts, candidate_vms, actionable_alerts = run_concurrently(
        spark,
        lambda: materialize(host_load(fleet.hosts, allocations)),
        lambda: materialize(skew_join(movable, source_hosts, ["host_id"], "semi")),
        lambda: materialize(
            alerts.select(*alert_keys).join(undrainable_hosts, alert_keys, "anti")
        ),
    )
    plans = plan_rebalance_moves(hosts, candidate_vms, low, high, guard="projected")
    plans = with_column_exprs(
        plans, alert="IF(plan_kind = 'RELIEF', 'OVERLOADED', 'UNDERLOADED')"
    )
    moves = materialize(
        select_compatible_moves(skew_join(plans, actionable_alerts, alert_keys, "semi"))
    )
    responses = alerts.join(
        moves.select(*alert_keys, "vm_id", "target_id"), alert_keys, "left"
    )
    updated_allocations = apply_plan(moves, Fleet(hosts, movable)).vms.unionByName(
        allocations.where("NOT movable")
    )
    return AlertResponse(
        with_column_exprs(
            responses, outcome="IF(vm_id IS NULL, 'NO_MOVE', 'MOVED')"
        ).select("seq", "ts", "pool_id", *alert_keys, "outcome", "vm_id", "target_id"),
        updated_allocations.where(_SHOULD_RETAIN_ALLOCATION).drop("movable", "state"),
    )


def remap_events_to_current_hosts(
    host_events: DataFrame, allocations: DataFrame | None
) -> DataFrame:
    """Set ``host_id`` to each VM's current host, keeping the original as ``logged_host_id``.

    Already remapped events are returned unchanged, so callers can persist and reuse them.
    """
    if "logged_host_id" in host_events.columns:
        return host_events
    events = with_column_exprs(host_events, logged_host_id="host_id")
    if allocations is None:
        return events
    migrated = allocations.where("host_id <> logged_host_id").selectExpr(
        *ALLOCATION_KEYS, "host_id AS moved_to"
    )
    return with_column_exprs(
        skew_join(events, migrated, ALLOCATION_KEYS),
        host_id="coalesce(moved_to, host_id)",
    )


def compute_load_deltas(response: AlertResponse) -> DataFrame:
    """Return the net resource change and outbound ``n_moves`` for each host a round affects."""
    moves = response.answers.where("outcome = 'MOVED'").select(
        "vm_id", "source_id", "target_id"
    )
    vm_sizes = response.claims.where(IS_OPEN_ALLOCATION).select("vm_id", *RESOURCES)
    signed_moves = moves.join(vm_sizes, "vm_id").selectExpr(
        "stack(2, source_id, -1, target_id, 1) AS (host_id, sign)", *RESOURCES
    )
    delta_exprs = named_resource_exprs("$r", "sum(sign * $r)")
    return signed_moves.groupBy("host_id").agg(
        *to_aliased_columns(**delta_exprs, n_moves="count_if(sign < 0)")
    )


def _get_latest_alerts(
    events: DataFrame, allocations: DataFrame, hosts: DataFrame, low: float, high: float
) -> DataFrame:
    initial_loads = allocations.groupBy("host_id").agg(
        *to_aliased_columns(**named_resource_exprs("load_$r", "sum($r)"))
    )
    alerts = load_alerts(events, hosts, low, high, initial_loads).groupBy(
        "host_id", "alert"
    )
    alerts = alerts.agg(*to_aliased_columns(last="max(struct(ts, seq))")).join(
        hosts, "host_id"
    )
    return alerts.selectExpr("host_id AS source_id", "alert", "pool_id", "last.*")


def _update_allocations(events: DataFrame, allocations: DataFrame) -> DataFrame:
    deltas = get_reservation_deltas(events, "logged_host_id").distinct()
    deltas = deltas.selectExpr(
        *ALLOCATION_KEYS, "host_id", *expand_per_resource("step_$r AS $r")
    ).unionByName(allocations)
    totals = deltas.groupBy(*ALLOCATION_KEYS, "host_id").agg(
        *to_aliased_columns(**named_resource_exprs("$r", "sum($r)"))
    )
    return totals.where(_SHOULD_RETAIN_ALLOCATION)


def _flag_migratable(allocations: DataFrame, vms: DataFrame | None) -> DataFrame:
    """Flag an allocation ``movable`` if it is a live VM's only open one and has valid amounts."""
    alive_column = "vm_id"
    if vms is not None:
        alive_vms = vms.where(IS_ALIVE).selectExpr("vm_id", "true AS living").distinct()
        allocations = allocations.join(alive_vms, "vm_id", "left")
        alive_column = "living"
    # Window partitions are bounded: a VM has at most one allocation per host, whatever its
    # event count.
    has_single_allocation = (
        f"count_if({IS_OPEN_ALLOCATION}) OVER (PARTITION BY vm_id) = 1"
    )
    is_movable = f"{alive_column} IS NOT NULL AND {has_single_allocation} AND {IS_OPEN_ALLOCATION} AND {HAS_VALID_AMOUNTS}"
    return with_column_exprs(allocations, movable=is_movable, state="'ACTIVE'").drop(
        "living"
    )
