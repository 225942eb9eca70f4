"""Reconcile the reservation log with the VM inventory and generate correction events.

A missing FREE leaks capacity permanently, and a missing ALLOCATE understates load. Either one
distorts every alert and bill derived from the log.
"""

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    RESOURCES,
    any_resource,
    expand_per_resource,
    named_resource_exprs,
)
from fleetfit.functions.sql import with_column_exprs
from fleetfit.functions.times import EPOCH
from fleetfit.operators.metering import pair_reservation_events
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.timeline import Timeline, position
from fleetfit.schemas import HOST_EVENTS

RESERVATION_KEYS = ["host_id", "vm_id"]


def reconcile_reservations(host_events: DataFrame, vms: DataFrame) -> DataFrame:
    """Return a ``finding`` for each (host, VM) pair with a held or expected reservation.

    A reservation is held if the log never closed it. An ACTIVE VM is expected to reserve its full
    size on its host. ``held_<r>`` and ``expected_<r>`` are null when that side is missing;
    ``excess_<r>`` is held minus expected, treating nulls as zero.
    """
    held = pair_reservation_events(host_events).where("unclosed")
    held = held.selectExpr(
        *RESERVATION_KEYS, "opened_at", *expand_per_resource("$r AS held_$r")
    )
    held = skew_join(
        held, vms.selectExpr("vm_id", "state", "host_id AS stored_host_id"), ["vm_id"]
    )
    active_vms = vms.where("state = 'ACTIVE' AND host_id IS NOT NULL")
    joined = held.join(
        active_vms.selectExpr(
            *RESERVATION_KEYS, *expand_per_resource("$r AS expected_$r")
        ),
        RESERVATION_KEYS,
        "full",
    )
    finding_expr = f"""CASE
        WHEN opened_at IS NULL THEN 'MISSING'
        WHEN state IS NULL THEN 'UNKNOWN_VM'
        WHEN state = 'DEAD' THEN 'DEAD_VM'
        WHEN NOT stored_host_id <=> host_id THEN 'WRONG_HOST'
        WHEN state <> 'ACTIVE' THEN 'NOT_BUSY'
        WHEN {any_resource("held_$r <> expected_$r")} THEN 'WRONG_SIZE'
        ELSE 'OK' END"""
    excess_exprs = named_resource_exprs(
        "excess_$r", "coalesce(held_$r, 0) - coalesce(expected_$r, 0)"
    )
    return with_column_exprs(joined, finding=finding_expr, **excess_exprs).drop(
        "state", "stored_host_id"
    )


def build_correction_events(findings: DataFrame, host_events: DataFrame) -> DataFrame:
    """Build the events to append so that the log's held reservations match the expected ones.

    Incorrect reservations are freed, then the expected ones are allocated. The events continue the
    log's ``seq`` numbering and use its latest timestamp, so they apply after all existing events.
    """
    held_cols, expected_cols = (
        ", ".join(expand_per_resource(template))
        for template in ("held_$r", "expected_$r")
    )
    stack_expr = f"stack(2, 1, 'FREE', {held_cols}, 2, 'ALLOCATE', {expected_cols})"
    events = findings.where("finding <> 'OK'").selectExpr(
        *RESERVATION_KEYS,
        "true AS in_log",
        f"{stack_expr} AS (turn, kind, {', '.join(RESOURCES)})",
    )
    events = events.dropna(subset=list(RESOURCES))
    events = Timeline.of(events, ["in_log"], [*RESERVATION_KEYS, "turn"]).scan(
        events, number=position()
    )
    latest_ts = f"coalesce(max(greatest(ts, logged_at)), {EPOCH})"
    high_water_mark = host_events.selectExpr(
        f"struct(coalesce(max(seq), 0) AS seq, {latest_ts} AS ts)"
    )
    events = events.withColumn("last", high_water_mark.scalar())
    corrections = with_column_exprs(
        events, seq="last.seq + number", ts="last.ts", logged_at="last.ts"
    )
    return corrections.select(*HOST_EVENTS.columns)
