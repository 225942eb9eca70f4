"""Load accounting, aggregated from tasks up to VMs, hosts and pools.

A VM reserves its full size on its host, but only while it is busy. Capacity is not checked when a
VM becomes busy, so free amounts can be negative and utilisation can exceed 1.
"""

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    FREE,
    HIGH_LOAD_THRESHOLD,
    IS_IN_USE,
    LOW_LOAD_THRESHOLD,
    RESOURCES,
    RECOMPUTED_STATE_EXPR,
    IS_USABLE,
    UTILISATION_EXPR,
    expand_per_resource,
    overloaded,
    named_resource_exprs,
    explode_resources,
    argmax_resource,
    underloaded,
)
from fleetfit.functions.sql import with_column_exprs, double, to_aliased_columns
from fleetfit.schemas import Inventory


def host_utilization(hosts: DataFrame) -> DataFrame:
    """Add ``util_<r>`` (unclipped, null unless capacity is positive) and ``in_use``."""
    return with_column_exprs(
        hosts, **named_resource_exprs("util_$r", UTILISATION_EXPR), in_use=IS_IN_USE
    )


def with_host_bottleneck(hosts: DataFrame) -> DataFrame:
    """Add ``bottleneck``, the name of the most utilised resource."""
    return with_column_exprs(hosts, bottleneck=argmax_resource(UTILISATION_EXPR))


def classify_host_load(
    hosts: DataFrame, low: float = LOW_LOAD_THRESHOLD, high: float = HIGH_LOAD_THRESHOLD
) -> DataFrame:
    """Add ``overloaded`` and ``underloaded``. Any single resource can set a flag, so both can be true."""
    return with_column_exprs(
        hosts, overloaded=overloaded(high), underloaded=underloaded(low)
    )


def fleet_bottleneck(hosts: DataFrame) -> DataFrame:
    """Compute each pool's aggregate host utilisation and its most utilised resource."""
    sum_exprs = {column: f"sum({column})" for column in RESOURCES + FREE}
    pools = hosts.groupBy("pool_id").agg(
        *to_aliased_columns(n_hosts="count(*)", **sum_exprs)
    )
    pools = with_host_bottleneck(host_utilization(pools))
    return pools.select(
        "pool_id", "n_hosts", *expand_per_resource("util_$r"), "bottleneck"
    )


def vm_load(vms: DataFrame, tasks: DataFrame) -> DataFrame:
    """Recompute each VM's counters and state from its tasks; add ``n_tasks`` and ``drifted``."""
    return _recompute_counters(vms, tasks, "vm_id", "n_tasks")


def host_load(hosts: DataFrame, vms: DataFrame) -> DataFrame:
    """Recompute each host's counters and state from its ACTIVE VMs; add ``active_vms`` and ``drifted``."""
    return _recompute_counters(
        hosts, vms.where("state = 'ACTIVE'"), "host_id", "active_vms"
    )


def _recompute_counters(
    machines: DataFrame, workloads: DataFrame, key: str, count_column: str
) -> DataFrame:
    counters_expr = f"struct(state, {', '.join(FREE)})"
    recomputed = with_column_exprs(
        machines.join(_sum_resources_by_key(workloads, key), key, "left"),
        _stored=counters_expr,
        **named_resource_exprs("free_$r", "$r - coalesce(_charge_$r, 0)"),
    )
    recomputed = with_column_exprs(recomputed, state=RECOMPUTED_STATE_EXPR)
    derived_exprs = {
        count_column: "coalesce(_charges, 0)",
        "drifted": f"_stored <> {counters_expr}",
    }
    return recomputed.select(
        *machines.drop(*derived_exprs).columns, *to_aliased_columns(**derived_exprs)
    )


def charge(
    machines: DataFrame,
    charges: DataFrame,
    key: str,
    state_expr: str = RECOMPUTED_STATE_EXPR,
) -> DataFrame:
    """Subtract ``charges`` (rows of ``key`` and three resource amounts) from the stored free capacity.

    A negative charge releases capacity. Each charged machine's state is set by evaluating
    ``state_expr`` on its updated counters; other machines are unchanged.
    """
    charged = with_column_exprs(
        machines.join(_sum_resources_by_key(charges, key), key, "left"),
        **named_resource_exprs("free_$r", "free_$r - coalesce(_charge_$r, 0)"),
    )
    return with_column_exprs(
        charged, state=f"IF(_charges > 0, {state_expr}, state)"
    ).select(*machines.columns)


def _sum_resources_by_key(df: DataFrame, key: str) -> DataFrame:
    aggregations = to_aliased_columns(
        _charges="count(*)", **named_resource_exprs("_charge_$r", "sum($r)")
    )
    return df.where(f"{key} IS NOT NULL").groupBy(key).agg(*aggregations)


def fleet_load_rollup(
    inventory: Inventory,
    low: float = LOW_LOAD_THRESHOLD,
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Aggregate capacity, busy VM reservations and actual task demand by pool and resource.

    Stored counters are ignored and recomputed. Only usable hosts are included.
    """
    busy_vms = vm_load(inventory.vms, inventory.tasks).where("state = 'ACTIVE'")
    host_totals = busy_vms.groupBy("host_id").agg(
        *to_aliased_columns(
            **named_resource_exprs("reserved_$r", "sum($r)"),
            **named_resource_exprs("demanded_$r", "sum($r - free_$r)"),
        )
    )
    hosts = with_column_exprs(
        inventory.hosts.where(IS_USABLE).join(host_totals, "host_id", "left"),
        **named_resource_exprs("free_$r", "$r - coalesce(reserved_$r, 0)"),
    )
    host_resources = hosts.selectExpr(
        "pool_id",
        f"{IS_IN_USE} AS active",
        explode_resources(
            size="$r",
            reserved="$r - free_$r",
            demanded="demanded_$r",
            util=UTILISATION_EXPR,
        ),
    )
    return host_resources.groupBy("pool_id", "resource").agg(
        *to_aliased_columns(
            capacity="sum(size)",
            active_capacity="sum(IF(active, size, 0))",
            reserved="sum(reserved)",
            demanded="coalesce(sum(demanded), 0)",
            hosts_over=f"count_if(util > {double(high)})",
            hosts_under=f"count_if(util < {double(low)})",
            efficiency="try_divide(sum(demanded), sum(reserved))",
        )
    )
