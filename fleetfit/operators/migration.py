"""Migrate VMs between hosts. A busy VM's full size is released on the source and reserved on the target."""

from collections.abc import Callable, Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    IS_ALIVE,
    HIGH_LOAD_THRESHOLD,
    IS_IN_USE,
    RESOURCES,
    RECOMPUTED_STATE_EXPR,
    STATE_BY_LOAD_EXPR,
    expand_per_resource,
)
from fleetfit.functions.sql import (
    with_column_exprs,
    to_aliased_columns,
    get_column_type,
)
from fleetfit.operators.load import charge
from fleetfit.operators.placement import get_pool_hosts, recommend_host
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.walk import process_sorted_groups
from fleetfit.runtime import materialize

STRANDED = "state = 'MIGRATING' AND host_id IS NULL"


class Fleet(NamedTuple):
    hosts: DataFrame
    vms: DataFrame


def get_vms_on_hosts(hosts: DataFrame, vms: DataFrame) -> DataFrame:
    """Return the VMs on the given hosts, each with its host's ``pool_id``."""
    return skew_join(
        vms.drop("pool_id"), hosts.select("host_id", "pool_id"), ["host_id"], "inner"
    )


def plan_moves_by_pool(
    hosts: DataFrame,
    source_hosts: DataFrame,
    vms: DataFrame,
    planner: Callable[..., Iterator[tuple]],
) -> DataFrame:
    """Run ``planner`` per pool over the VMs on ``source_hosts`` and return the numbered moves."""
    host_id_type = get_column_type(hosts, "host_id")
    return process_sorted_groups(
        get_vms_on_hosts(source_hosts, vms),
        keys=["pool_id"],
        fields=["host_id", "vm_id", "state = 'ACTIVE'", *RESOURCES],
        decide=planner,
        output=f"move_no bigint, sweep bigint, vm_id {get_column_type(vms, 'vm_id')}, "
        f"source_id {host_id_type}, target_id {host_id_type}",
        context=[get_pool_hosts(hosts)],
    )


def to_migration_orders(moves: DataFrame, ordered_at: datetime) -> DataFrame:
    """Convert moves to migration orders, with deterministic IDs hashed from timestamp, VM and target."""
    ts_literal = f"TIMESTAMP_NTZ '{ordered_at.replace(tzinfo=None).isoformat()}'"
    order_id_expr = f"xxhash64({ts_literal}, vm_id, target_id) & {2**63 - 1}L"
    return moves.select(
        *to_aliased_columns(order_id=order_id_expr, ts=ts_literal), "vm_id", "target_id"
    )


def reuse_pending_orders(orders: DataFrame, pending: DataFrame) -> DataFrame:
    """Reuse the ID and timestamp of any ``pending`` order with the same VM and target."""
    existing_orders = pending.selectExpr(
        "vm_id", "target_id", "struct(order_id, ts) AS issued"
    )
    orders = orders.join(existing_orders, ["vm_id", "target_id"], "left")
    orders = with_column_exprs(orders, issued="coalesce(issued, struct(order_id, ts))")
    return orders.select("issued.*", "vm_id", "target_id")


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest order for each VM by ``(ts, order_id)``."""
    latest = orders.groupBy("vm_id").agg(
        *to_aliased_columns(latest="max(struct(ts, order_id, target_id))")
    )
    return latest.select("vm_id", "latest.*")


def resolve_move_outcomes(
    orders: DataFrame, hosts: DataFrame, vms: DataFrame
) -> DataFrame:
    """Resolve each order's outcome, given at most one order per VM. Target capacity is not checked.

    MOVED if the target is alive; else RETURNED if the source is alive; else STRANDED without a host.
    An order without a target, or for an unknown or DEAD VM, is SKIPPED. Rows also include the VM's
    new ``host_id`` and ``state`` and the other columns that :func:`relocate_vms` requires.
    """
    current_vms = vms.selectExpr(
        "vm_id", "host_id AS source_id", "state", *RESOURCES, f"{IS_IN_USE} busy"
    )
    moves = orders.join(current_vms, "vm_id", "left")
    for role in ("source", "target"):
        live_hosts = hosts.where(IS_ALIVE).selectExpr(
            f"host_id AS {role}_id", f"true AS {role}_up"
        )
        moves = skew_join(moves, live_hosts, [f"{role}_id"])
    moves = with_column_exprs(
        moves,
        outcome="""CASE WHEN state IS NULL OR state = 'DEAD' OR target_id IS NULL THEN 'SKIPPED'
                   WHEN target_up THEN 'MOVED' WHEN source_up THEN 'RETURNED'
                   ELSE 'STRANDED' END""",
    )
    return with_column_exprs(
        moves.drop("source_up", "target_up"),
        host_id="""CASE outcome WHEN 'MOVED' THEN target_id WHEN 'STRANDED' THEN NULL
                   ELSE source_id END""",
        state="""CASE outcome WHEN 'SKIPPED' THEN state WHEN 'STRANDED' THEN 'MIGRATING'
                 ELSE IF(busy, 'ACTIVE', 'IDLE') END""",
    )


def relocate_vms(
    fleet: Fleet, changes: DataFrame, host_state_expr: str = RECOMPUTED_STATE_EXPR
) -> Fleet:
    """Update VMs' ``host_id`` and ``state``, and transfer the reservations of ``busy`` ones.

    ``changes`` has one row per VM, with those columns, ``source_id`` and the VM's sizes. The state
    of each host that gained or lost a VM is recomputed with ``host_state_expr``.
    """

    def build_delta_row(host_column: str, sign: int) -> str:
        return ", ".join(
            [host_column, *expand_per_resource(f"IF(busy, {sign} * $r, 0)")]
        )

    host_deltas = changes.where("NOT host_id <=> source_id").selectExpr(
        f"stack(2, {build_delta_row('source_id', -1)}, {build_delta_row('host_id', 1)}) "
        f"AS (host_id, {', '.join(RESOURCES)})"
    )
    updates = changes.selectExpr("vm_id", "struct(host_id, state) AS _new")
    vms = with_column_exprs(
        fleet.vms.join(updates, "vm_id", "left"),
        host_id="IF(_new IS NULL, host_id, _new.host_id)",
        state="IF(_new IS NULL, state, _new.state)",
    )
    return Fleet(
        charge(fleet.hosts, host_deltas, "host_id", host_state_expr),
        vms.select(*fleet.vms.columns),
    )


def apply_moves(
    moves: DataFrame, hosts: DataFrame, vms: DataFrame
) -> tuple[Fleet, DataFrame]:
    """Apply ``moves`` (rows of ``vm_id`` and ``target_id``); return the updated fleet and the outcomes."""
    outcomes = materialize(
        resolve_move_outcomes(moves.select("vm_id", "target_id"), hosts, vms)
    )
    return relocate_vms(Fleet(hosts, vms), outcomes), outcomes


def apply_plan(moves: DataFrame, fleet: Fleet) -> Fleet:
    """Simulate moves under the planners' assumptions: VMs keep their state, and ACTIVE ones add load.

    A VM that moves more than once requires a ``move_no`` and ends at its last target.
    """
    if "move_no" in moves.columns:
        moves = moves.groupBy("vm_id").agg(
            *to_aliased_columns(target_id="max_by(target_id, move_no)")
        )
    current_vms = fleet.vms.selectExpr(
        "vm_id", "host_id AS source_id", "state", *RESOURCES, "state = 'ACTIVE' AS busy"
    )
    changes = moves.selectExpr("vm_id", "target_id AS host_id").join(
        current_vms, "vm_id"
    )
    return relocate_vms(fleet, changes, STATE_BY_LOAD_EXPR)


def attach_vms(hosts: DataFrame, vms: DataFrame) -> DataFrame:
    """Return the CREATED VMs, with outcome ATTACHED if the host is alive, else unchanged with HOST_DOWN.

    Rows include the VM's new ``state`` and the other columns that :func:`relocate_vms` requires.
    """
    live_hosts = hosts.where(IS_ALIVE).selectExpr("host_id", "true AS up")
    return with_column_exprs(
        skew_join(vms.where("state = 'CREATED'"), live_hosts, ["host_id"]),
        outcome="IF(up, 'ATTACHED', 'HOST_DOWN')",
        state=f"IF(up, {STATE_BY_LOAD_EXPR}, state)",
        source_id="IF(up, NULL, host_id)",
        busy=IS_IN_USE,
    ).drop("up")


def plan_recovery(
    vms: DataFrame, hosts: DataFrame, high: float = HIGH_LOAD_THRESHOLD
) -> DataFrame:
    """Find a ``target_id`` for each stranded VM by its full size; status is PLACED, or LOST if none."""
    placements = recommend_host(
        materialize(vms.where(STRANDED).drop("host_id")), hosts, high=high
    )
    placements = with_column_exprs(
        placements, status="IF(status = 'PLACED', status, 'LOST')"
    )
    return placements.withColumnRenamed("host_id", "target_id").drop("host_state")


def apply_recovery(plan: DataFrame, fleet: Fleet) -> Fleet:
    """Move PLACED VMs to their targets, mark LOST ones DEAD and return the updated fleet."""
    changes = with_column_exprs(
        plan,
        source_id=f"CAST(NULL AS {get_column_type(plan, 'target_id')})",
        host_id="target_id",
        busy=IS_IN_USE,
        state=f"IF(status = 'PLACED', {STATE_BY_LOAD_EXPR}, 'DEAD')",
    )
    return relocate_vms(fleet, changes)


def apply_migration_wave(orders: DataFrame, fleet: Fleet) -> Fleet:
    """Apply each VM's latest order, then reassign the VMs left stranded or mark them DEAD."""
    migrated, outcomes = apply_moves(get_latest_orders(orders), *fleet)
    migrated = migrated._replace(
        hosts=materialize(
            with_column_exprs(migrated.hosts, state=RECOMPUTED_STATE_EXPR)
        )
    )
    stranded_vms = migrated.vms.join(
        outcomes.where("outcome = 'STRANDED'"), "vm_id", "semi"
    )
    return apply_recovery(
        materialize(plan_recovery(stranded_vms, migrated.hosts)), migrated
    )


def with_migration_counts(
    hosts: DataFrame, vms_before: DataFrame, vms_after: DataFrame
) -> DataFrame:
    """Add ``vms_in`` and ``vms_out``: how many VMs each host gained and lost between snapshots."""
    joined_vms = vms_before.selectExpr("vm_id", "host_id AS source_id").join(
        vms_after, "vm_id"
    )
    host_changes = joined_vms.where("NOT host_id <=> source_id").selectExpr(
        "stack(2, source_id, false, host_id, true) AS (host_id, arrived)"
    )
    migration_counts = host_changes.groupBy("host_id").agg(
        *to_aliased_columns(vms_in="count_if(arrived)", vms_out="count_if(NOT arrived)")
    )
    return hosts.join(migration_counts, "host_id", "left").fillna(
        0, ["vms_in", "vms_out"]
    )
