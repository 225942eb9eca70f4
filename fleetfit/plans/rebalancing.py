"""Jobs that plan migrations to relieve overloaded hosts and drain underloaded ones.

These jobs never modify the inventory: they publish migration orders or separate what-if tables.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.resources import HIGH_LOAD_THRESHOLD, LOW_LOAD_THRESHOLD
from fleetfit.operators import consolidation, rebalance, relief
from fleetfit.operators.alert_backtest import (
    RESPONSE_INTERVAL,
    backtest_alert_responses,
)
from fleetfit.operators.migration import Fleet, apply_plan
from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import materialize
from fleetfit.sources.orders import build_migration_orders
from fleetfit.sources.workspace import DataLocation, Workspace


def _read_fleet(tables: Workspace) -> Fleet:
    return Fleet(tables.table("hosts"), tables.table("vms"))


def _publish_what_if(tables: Workspace, name: str, moves: DataFrame) -> DataFrame:
    """Publish ``<name>_moves`` and the resulting fleet as ``<name>_hosts`` and ``<name>_vms``."""
    with tables.publish() as draft:
        moves = draft.replace(f"{name}_moves", moves)
        updated_fleet = apply_plan(moves, _read_fleet(tables))
        draft.write(
            replace={
                f"{name}_hosts": updated_fleet.hosts,
                f"{name}_vms": updated_fleet.vms,
            }
        )
    return moves


def migration_victim(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Return the smallest and largest candidate VMs to migrate off each overloaded host."""
    candidates = relief.migration_victim(
        *_read_fleet(Workspace(spark, data_dir, out_dir)), high
    )
    return candidates.selectExpr(
        "host_id",
        "bottleneck",
        "smallest.vm_state",
        "smallest.vm_id AS smallest_vm_id",
        "largest.vm_id AS largest_vm_id",
    )


def overload_relief_plan(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    high: float = HIGH_LOAD_THRESHOLD,
    ordered_at: datetime | None = None,
) -> DataFrame:
    """Select one VM to migrate off each overloaded host, along with its target host."""
    tables = Workspace(spark, data_dir, out_dir)
    plan = relief.overload_relief_plan(*_read_fleet(tables), high=high)
    plan = plan.select(
        "source_id", "pool_id", "bottleneck", "vm_id", "status", "target_id"
    )
    with tables.publish() as draft:
        plan = draft.replace("relief_plan", plan)
        orders = build_migration_orders(
            tables, "relief_orders", plan.where("status = 'PLACED'"), ordered_at
        )
        unrelieved_hosts = plan.where("status <> 'PLACED'").drop("target_id")
        draft.write(
            replace={"relief_orders": orders, "unrelieved_hosts": unrelieved_hosts}
        )
    return plan


def overload_relief_largest(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Plan relief by migrating the largest VM, and report whether that resolves the overload."""
    hosts, vms = _read_fleet(Workspace(spark, data_dir, out_dir))
    plan = relief.overload_relief_plan(hosts, vms, pick="largest", high=high)
    return relief.with_relief_effects(plan, hosts, high).select(
        "source_id",
        "vm_id",
        "status",
        "target_id",
        "source_relieved",
        "target_overloaded",
    )


def overload_relief_until_stable(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Iteratively plan migrations off overloaded hosts until no further move is possible."""
    tables = Workspace(spark, data_dir, out_dir)
    return _publish_what_if(
        tables, "relieved", relief.relieve_until_stable(*_read_fleet(tables), high)
    )


def consolidation_plan(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    low: float = LOW_LOAD_THRESHOLD,
) -> DataFrame:
    """Assign target hosts to the active VMs of each underloaded host, one VM at a time."""
    plan = consolidation.plan_consolidation(
        *_read_fleet(Workspace(spark, data_dir, out_dir)), low=low
    )
    return plan.select("source_id", "step", "vm_id", "target_id", "target_state")


def consolidation_verdict(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
    ordered_at: datetime | None = None,
) -> DataFrame:
    """Plan to drain each underloaded host; accept plans that leave all targets within load limits."""
    tables = Workspace(spark, data_dir, out_dir)
    hosts, vms = _read_fleet(tables)
    plan = materialize(consolidation.plan_consolidation(hosts, vms, low=low))
    verdicts = consolidation.consolidation_verdict(plan, hosts, vms, low, high)
    with tables.publish() as draft:
        verdicts = draft.replace("consolidation_verdicts", verdicts)
        moves = consolidation.get_accepted_migrations(plan, verdicts)
        orders = build_migration_orders(
            tables, "consolidation_orders", moves, ordered_at
        )
        rejected_plans = verdicts.where("verdict <> 'ACCEPT'")
        draft.write(
            replace={
                "consolidation_orders": orders,
                "refused_consolidations": rejected_plans,
            }
        )
    return verdicts


def consolidation_tightest_fit(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Plan and evaluate best-fit consolidation, preferring hosts with the least free capacity."""
    hosts, vms = _read_fleet(Workspace(spark, data_dir, out_dir))
    plan = materialize(consolidation.plan_consolidation(hosts, vms, "least_free", low))
    evaluated_plan = skew_join(
        plan, consolidation.evaluate_plans(plan, hosts, low, high), ["source_id"]
    )
    return evaluated_plan.select("source_id", "step", "vm_id", "target_id", "verdict")


def consolidation_until_stable(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Simulate draining underloaded hosts one at a time until no further plan is accepted."""
    tables = Workspace(spark, data_dir, out_dir)
    moves = consolidation.consolidate_until_stable(*_read_fleet(tables), low, high)
    return _publish_what_if(tables, "consolidated", moves)


def plan_conflicts(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Find relief and consolidation plans that share a host and so cannot run concurrently."""
    fleet = _read_fleet(Workspace(spark, data_dir, out_dir))
    return rebalance.plan_conflicts(rebalance.plan_rebalance_moves(*fleet, low, high))


def conflict_free_moves(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
    ordered_at: datetime | None = None,
) -> DataFrame:
    """Select non-conflicting relief and consolidation plans, and publish their migration orders."""
    tables = Workspace(spark, data_dir, out_dir)
    moves = rebalance.select_compatible_moves(
        rebalance.plan_rebalance_moves(*_read_fleet(tables), low, high)
    )
    with tables.publish() as draft:
        moves = draft.replace("conflict_free_moves", moves)
        orders = build_migration_orders(
            tables, "conflict_free_orders", moves, ordered_at
        )
        draft.replace("conflict_free_orders", orders)
    return moves


def rebalance_round(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Simulate the effect on each pool of applying all relief and consolidation plans at once."""
    tables = Workspace(spark, data_dir, out_dir)
    hosts, vms = _read_fleet(tables)
    moves = rebalance.deduplicate_moves_by_vm(
        rebalance.plan_rebalance_moves(hosts, vms, low, high)
    )
    moves = _publish_what_if(tables, "rebalanced", moves)
    return rebalance.compare_pools(
        hosts, tables.table("rebalanced_hosts"), moves, low, high
    )


def host_evacuation_check(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Check whether each host's active VMs would fit on the other hosts in its pool."""
    return consolidation.check_evacuation_feasibility(
        *_read_fleet(Workspace(spark, data_dir, out_dir)), high
    )


def pool_repack(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Bin-pack each pool's active VMs to show how many hosts could be powered off."""
    placements = consolidation.repack_pools(
        *_read_fleet(Workspace(spark, data_dir, out_dir)), high
    )
    return placements.select("vm_id", "pool_id", "source_id", "target_id")


def periodic_rebalancing_backtest(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    every_hours: float = RESPONSE_INTERVAL / timedelta(hours=1),
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Backtest the effect of handling alerts at fixed intervals on active and overload time."""
    tables = Workspace(spark, data_dir, out_dir)
    interval = timedelta(hours=every_hours)
    host_events = tables.table("host_events")
    hosts = tables.table("hosts")
    return backtest_alert_responses(host_events, hosts, interval, low, high)
