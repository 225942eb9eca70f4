"""Empty lightly loaded hosts so that they can be switched off.

A VM belongs to the pool of its host, whatever its own ``pool_id`` says.
"""

from functools import partial

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    IS_ALIVE,
    FREE,
    HIGH_LOAD_THRESHOLD,
    LOW_LOAD_THRESHOLD,
    RESOURCES,
    IS_USABLE,
    HAS_VALID_AMOUNTS,
    expand_per_resource,
    overloaded,
    named_resource_exprs,
    resource_index,
    underloaded,
    resource_value,
)
from fleetfit.functions.sql import (
    with_column_exprs,
    to_aliased_columns,
    get_column_type,
)
from fleetfit.kernels import packing, sweeps
from fleetfit.operators.load import fleet_bottleneck
from fleetfit.operators.migration import get_vms_on_hosts, plan_moves_by_pool
from fleetfit.operators.placement import get_pool_hosts
from fleetfit.partitioning.joins import skew_join, salt_skewed_groups
from fleetfit.partitioning.walk import process_sorted_groups

FIT_STRATEGIES = ("most_free", "least_free")
IS_ACTIVE = "state = 'ACTIVE'"
LANE_KEYS = ["pool_id", "_lane"]


def find_underloaded_hosts(
    hosts: DataFrame, low: float = LOW_LOAD_THRESHOLD
) -> DataFrame:
    return hosts.where(f"{IS_ALIVE} AND {underloaded(low)}")


def plan_consolidation(
    hosts: DataFrame,
    vms: DataFrame,
    fit: str = "most_free",
    low: float = LOW_LOAD_THRESHOLD,
) -> DataFrame:
    """Where the busy VMs of each underloaded host would go, one row per ``source_id`` and ``step``.

    VMs leave smallest first in the pool's bottleneck, for the ACTIVE or else IDLE host with most
    (or least) of it free. Each source is planned alone, so the sources of a heavy pool are spread
    over several tasks. A source with a VM that fits nowhere gives no rows.
    """
    if fit not in FIT_STRATEGIES:
        raise ValueError(f"fit must be one of {FIT_STRATEGIES}, not {fit!r}")
    scarcest = fleet_bottleneck(hosts).selectExpr(
        "pool_id", "coalesce(bottleneck, 'cpu') AS r"
    )
    leaving = get_vms_on_hosts(find_underloaded_hosts(hosts, low), vms.where(IS_ACTIVE))
    leaving, targets = salt_skewed_groups(
        leaving, get_pool_hosts(hosts), ["pool_id"], ["host_id"]
    )
    host_id = get_column_type(hosts, "host_id")
    return process_sorted_groups(
        skew_join(leaving, scarcest, ["pool_id"]),
        keys=LANE_KEYS,
        fields=["host_id", resource_index("r"), "vm_id", *RESOURCES],
        order=["host_id", resource_value("r", "$r"), "vm_id"],
        decide=partial(packing.empty_each_source, fit=fit),
        output=f"source_id {host_id}, step bigint, vm_id {get_column_type(vms, 'vm_id')}, "
        f"target_id {host_id}, target_state string, {', '.join(expand_per_resource('$r bigint'))}",
        context=[targets],
    ).drop("_lane")


def evaluate_plans(
    plan: DataFrame,
    hosts: DataFrame,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Per source with moves: ACCEPT if they leave every target well loaded, else OUT_OF_BAND."""
    arriving = to_aliased_columns(**named_resource_exprs("in_$r", "sum($r)"))
    arrivals = plan.groupBy("source_id", "target_id").agg(*arriving)
    targets = hosts.selectExpr("host_id AS target_id", "state", *RESOURCES, *FREE)
    after = with_column_exprs(
        skew_join(arrivals, targets, ["target_id"]),
        **named_resource_exprs("free_$r", "free_$r - in_$r"),
    )
    off_band = f"{overloaded(high)} OR {underloaded(low)}"
    return after.groupBy("source_id").agg(
        *to_aliased_columns(
            verdict=f"IF(bool_or({off_band}), 'OUT_OF_BAND', 'ACCEPT')",
            n_targets="count(*)",
            idle_targets="count_if(state = 'IDLE')",
        )
    )


def consolidation_verdict(
    plan: DataFrame,
    hosts: DataFrame,
    vms: DataFrame,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """One verdict per underloaded host: ACCEPT, OUT_OF_BAND, NO_FIT or NOTHING_TO_MOVE."""
    sources = find_underloaded_hosts(hosts, low).selectExpr(
        "host_id AS source_id", "pool_id"
    )
    busy = (
        vms.where(IS_ACTIVE)
        .selectExpr("host_id AS source_id")
        .groupBy("source_id")
        .count()
    )
    judged = evaluate_plans(plan, hosts, low, high)
    rows = sources.join(busy, "source_id", "left").join(judged, "source_id", "left")
    return rows.selectExpr(
        "source_id",
        "pool_id",
        "coalesce(count, 0) AS n_vms",
        "coalesce(verdict, IF(count > 0, 'NO_FIT', 'NOTHING_TO_MOVE')) AS verdict",
        "coalesce(n_targets, 0) AS n_targets",
        "coalesce(idle_targets, 0) AS idle_targets",
    )


def get_accepted_migrations(plan: DataFrame, verdicts: DataFrame) -> DataFrame:
    """All the moves of the accepted plans, and none of the others."""
    return skew_join(plan, verdicts.where("verdict = 'ACCEPT'"), ["source_id"], "semi")


def consolidate_until_stable(
    hosts: DataFrame,
    vms: DataFrame,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Empty underloaded hosts one after another, each plan seeing the earlier ones."""
    sweep = partial(sweeps.consolidate, low=low, high=high)
    return plan_moves_by_pool(hosts, hosts.where(IS_ALIVE), vms.where(IS_ACTIVE), sweep)


def check_evacuation_feasibility(
    hosts: DataFrame, vms: DataFrame, high: float = HIGH_LOAD_THRESHOLD
) -> DataFrame:
    """Per host with busy VMs, whether the rest of its pool could take them all."""
    leaving = get_vms_on_hosts(hosts.where(IS_ALIVE), vms.where(IS_ACTIVE))
    leaving, targets = salt_skewed_groups(
        leaving, get_pool_hosts(hosts), ["pool_id"], ["host_id"]
    )
    tried = process_sorted_groups(
        leaving,
        keys=LANE_KEYS,
        fields=["host_id", "vm_id", *RESOURCES],
        order=["host_id", "vm_id"],
        decide=partial(packing.evacuate_each_host, high=high),
        output=f"host_id {get_column_type(hosts, 'host_id')}, vm_id {get_column_type(vms, 'vm_id')}, "
        "placed boolean, woke_host boolean",
        context=[targets],
    )
    return tried.groupBy("host_id", "pool_id").agg(
        *to_aliased_columns(
            n_vms="count(*)",
            hosts_woken="count_if(woke_host)",
            unplaced_vm_ids="sort_array(collect_list(vm_id) FILTER (WHERE NOT placed))",
            can_evacuate="bool_and(placed)",
        )
    )


def repack_pools(
    hosts: DataFrame, vms: DataFrame, high: float = HIGH_LOAD_THRESHOLD
) -> DataFrame:
    """Pack each pool's busy VMs afresh, by first-fit decreasing, up to ``high`` of each capacity.

    ``target_id`` is null for a VM that is left over.
    """
    usable = hosts.where(IS_USABLE)
    host_id = get_column_type(hosts, "host_id")
    return process_sorted_groups(
        get_vms_on_hosts(usable, vms.where(f"{IS_ACTIVE} AND {HAS_VALID_AMOUNTS}")),
        keys=["pool_id"],
        fields=["vm_id", "host_id", *RESOURCES],
        order=[*expand_per_resource("$r DESC"), "vm_id"],
        decide=partial(packing.first_fit, high=high),
        output=f"vm_id {get_column_type(vms, 'vm_id')}, source_id {host_id}, target_id {host_id}",
        context=[usable.select("pool_id", "host_id", *RESOURCES)],
    )
