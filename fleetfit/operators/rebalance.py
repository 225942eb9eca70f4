"""Combine relief and consolidation plans, which are computed independently and may conflict."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    IS_ALIVE,
    HIGH_LOAD_THRESHOLD,
    IS_IN_USE,
    LOW_LOAD_THRESHOLD,
    overloaded,
    underloaded,
)
from fleetfit.functions.sql import to_aliased_columns, get_column_type
from fleetfit.operators.consolidation import (
    get_accepted_migrations,
    plan_consolidation,
    evaluate_plans,
)
from fleetfit.operators.relief import overload_relief_plan
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.walk import process_sorted_groups
from fleetfit.runtime import materialize, run_concurrently

MOVE_COLUMNS = ["source_id", "pool_id", "vm_id", "target_id"]


def plan_rebalance_moves(
    hosts: DataFrame,
    vms: DataFrame,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
    guard: str | None = "size",
) -> DataFrame:
    """Return the moves of all feasible plans, with ``plan_kind`` RELIEF or CONSOLIDATION."""

    def build_relief_moves() -> DataFrame:
        plan = materialize(overload_relief_plan(hosts, vms, guard=guard, high=high))
        return plan.where("status = 'PLACED'").selectExpr(
            "'RELIEF' AS plan_kind", *MOVE_COLUMNS
        )

    def build_consolidation_moves() -> DataFrame:
        plan = materialize(plan_consolidation(hosts, vms, low=low))
        moves = get_accepted_migrations(plan, evaluate_plans(plan, hosts, low, high))
        return materialize(
            moves.selectExpr("'CONSOLIDATION' AS plan_kind", *MOVE_COLUMNS)
        )

    relief_moves, consolidation_moves = run_concurrently(
        hosts.sparkSession, build_relief_moves, build_consolidation_moves
    )
    return relief_moves.unionByName(consolidation_moves)


def plan_conflicts(moves: DataFrame) -> DataFrame:
    """Return the source and target hosts that each plan shares with any other plan."""
    plan_keys = ["plan_kind", "source_id", "pool_id"]
    plan_hosts = moves.selectExpr(
        *plan_keys, "explode(array(source_id, target_id)) AS host_id"
    ).distinct()
    shared_host_flags = plan_hosts.groupBy("host_id").agg(
        *to_aliased_columns(shared="count(*) > 1")
    )
    return (
        skew_join(plan_hosts, shared_host_flags, ["host_id"])
        .groupBy(*plan_keys)
        .agg(
            *to_aliased_columns(
                n_hosts="count(*)",
                conflict="bool_or(shared)",
                shared_host_ids="sort_array(collect_list(host_id) FILTER (WHERE shared))",
            )
        )
    )


def select_compatible_moves(moves: DataFrame) -> DataFrame:
    """Greedily select a maximal set of plans with no shared hosts and return their moves.

    Relief takes priority over consolidation, with ties broken by lowest ``source_id``.
    """
    plan_keys = ["source_id", "plan_kind"]
    selected_plans = process_sorted_groups(
        moves.select("pool_id", *plan_keys, "target_id").distinct(),
        keys=["pool_id"],
        fields=[*plan_keys, "target_id"],
        order=["plan_kind = 'RELIEF' DESC", "source_id"],
        decide=_select_disjoint_plans,
        output=f"source_id {get_column_type(moves, 'source_id')}, plan_kind string",
    )
    return skew_join(moves, selected_plans.select(*plan_keys), plan_keys, "semi")


def _select_disjoint_plans(targets: Iterator[tuple]) -> Iterator[tuple]:
    reserved_hosts = set()
    for (source_id, plan_kind), plan_rows in groupby(targets, itemgetter(0, 1)):
        plan_hosts = {source_id, *map(itemgetter(2), plan_rows)}
        if reserved_hosts.isdisjoint(plan_hosts):
            reserved_hosts |= plan_hosts
            yield source_id, plan_kind


def deduplicate_moves_by_vm(moves: DataFrame) -> DataFrame:
    """Keep one move per VM, preferring relief because overload is worse than underutilization."""
    preferred_target_expr = "max_by(target_id, plan_kind = 'RELIEF')"
    return moves.groupBy("pool_id", "source_id", "vm_id").agg(
        *to_aliased_columns(target_id=preferred_target_expr)
    )


def compare_pools(
    hosts_before: DataFrame,
    hosts_after: DataFrame,
    moves: DataFrame,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Count each pool's moves and its in-use, overloaded and underloaded live hosts.

    Host counts are reported both before and after rebalancing.
    """
    conditions = {
        "in_use": IS_IN_USE,
        "overloaded": overloaded(high),
        "underloaded": underloaded(low),
    }
    count_exprs = {
        f"{name}_{snapshot}": f"count_if(moment = '{snapshot}' AND {IS_ALIVE} AND {condition})"
        for name, condition in conditions.items()
        for snapshot in ("before", "after")
    }
    combined = (
        hosts_before.selectExpr("*", "'before' AS moment")
        .unionByName(hosts_after.selectExpr("*", "'after' AS moment"))
        .unionByName(
            moves.selectExpr("pool_id", "'move' AS moment"), allowMissingColumns=True
        )
    )
    return combined.groupBy("pool_id").agg(
        *to_aliased_columns(n_moves="count_if(moment = 'move')", **count_exprs)
    )
