"""Relieve overloaded hosts by migrating VMs to other hosts in the same pool."""

from functools import partial

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    IS_ALIVE,
    FREE,
    HIGH_LOAD_THRESHOLD,
    RESOURCES,
    IS_USABLE,
    overloaded,
    capacity_ratio,
    tier,
    resource_value,
)
from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.kernels import sweeps
from fleetfit.operators.load import with_host_bottleneck
from fleetfit.operators.migration import plan_moves_by_pool
from fleetfit.operators.placement import recommend_host
from fleetfit.partitioning.joins import skew_join

VICTIM_STRATEGIES = ("smallest", "largest")


def filter_overloaded_hosts(
    hosts: DataFrame, high: float = HIGH_LOAD_THRESHOLD
) -> DataFrame:
    return hosts.where(f"{IS_ALIVE} AND {overloaded(high)}")


def migration_victim(
    hosts: DataFrame, vms: DataFrame, high: float = HIGH_LOAD_THRESHOLD
) -> DataFrame:
    """Find each overloaded host's ``smallest`` and ``largest`` VM by its ``bottleneck`` resource.

    ACTIVE VMs take priority over IDLE ones. Both columns are structs of ``vm_id``, ``vm_state`` and
    the three resource sizes, or null if the host has no eligible VM.
    """
    source_hosts = with_host_bottleneck(filter_overloaded_hosts(hosts, high))
    source_hosts = source_hosts.select("host_id", "pool_id", "bottleneck")
    candidate_vms = skew_join(
        vms.where(IS_USABLE).drop("pool_id"), source_hosts, ["host_id"], "inner"
    )
    size_expr = resource_value("bottleneck", "$r")
    vm_struct = f"struct(vm_id, state AS vm_state, {', '.join(RESOURCES)})"
    victims = candidate_vms.groupBy("host_id").agg(
        *to_aliased_columns(
            smallest=f"min_by({vm_struct}, ({tier()}, {size_expr}, vm_id))",
            largest=f"min_by({vm_struct}, ({tier()}, -{size_expr}, vm_id))",
        )
    )
    return source_hosts.join(victims, "host_id", "left")


def overload_relief_plan(
    hosts: DataFrame,
    vms: DataFrame,
    pick: str = "smallest",
    guard: str | None = "size",
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Plan one move per overloaded host. Moves are planned independently and may share a target.

    ``status`` is the selected VM's placement status, or NO_VM. There is no fallback to another VM.
    """
    if pick not in VICTIM_STRATEGIES:
        raise ValueError(f"pick must be one of {VICTIM_STRATEGIES}, not {pick!r}")
    victims = migration_victim(hosts, vms, high).selectExpr(
        "host_id AS source_id", "pool_id", "bottleneck", f"{pick}.*"
    )
    placements = recommend_host(victims, hosts, guard, high, exclude="source_id")
    placements = with_column_exprs(
        placements, status="IF(vm_id IS NULL, 'NO_VM', status)"
    )
    return placements.withColumnsRenamed(
        {"host_id": "target_id", "host_state": "target_state"}
    )


def with_relief_effects(
    plan: DataFrame, hosts: DataFrame, high: float = HIGH_LOAD_THRESHOLD
) -> DataFrame:
    """Add ``source_relieved`` and ``target_overloaded``, simulating each PLACED move in isolation."""
    for role in ("source", "target"):
        capacity_struct = f"struct({', '.join(RESOURCES + FREE)}) AS {role}"
        plan = skew_join(
            plan,
            hosts.selectExpr(f"host_id AS {role}_id", capacity_struct),
            [f"{role}_id"],
        )
    moved_load = "IF(vm_state = 'ACTIVE', $r, 0)"
    source_load_after = capacity_ratio(
        f"source.$r - source.free_$r - {moved_load}", "source.$r"
    )
    target_load_after = capacity_ratio(
        f"target.$r - target.free_$r + {moved_load}", "target.$r"
    )
    return with_column_exprs(
        plan,
        source_relieved=f"IF(status = 'PLACED', NOT {overloaded(high, source_load_after)}, NULL)",
        target_overloaded=f"IF(status = 'PLACED', {overloaded(high, target_load_after)}, NULL)",
    ).drop("source", "target")


def relieve_until_stable(
    hosts: DataFrame, vms: DataFrame, high: float = HIGH_LOAD_THRESHOLD
) -> DataFrame:
    """Iteratively move VMs off overloaded hosts, accounting for earlier moves at each step.

    Uses the projected-load guard, so no move overloads its target.
    """
    source_hosts = filter_overloaded_hosts(hosts, high)
    return plan_moves_by_pool(
        hosts, source_hosts, vms.where(IS_USABLE), partial(sweeps.relieve, high=high)
    )
