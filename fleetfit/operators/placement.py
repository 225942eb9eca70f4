"""Select hosts for VM requests.

An idle VM reserves no host capacity, so one placement never affects the next: requests are
evaluated independently against a single snapshot of their pool.
"""

from functools import partial

from pyspark.sql import DataFrame

from fleetfit.functions.resources import (
    FREE,
    HIGH_LOAD_THRESHOLD,
    RESOURCES,
    IS_USABLE,
    HAS_VALID_AMOUNTS,
    all_resources,
    any_resource,
    expand_per_resource,
    min_across_resources,
    tier,
)
from fleetfit.functions.sql import (
    with_column_exprs,
    to_aliased_columns,
    get_column_type,
)
from fleetfit.kernels.packing import reserve_in_order
from fleetfit.operators.best_fit import (
    FitRule,
    find_best_fit,
    add_dominant_resource,
    violates_guard,
    normalize_machines,
)
from fleetfit.partitioning.joins import salted_join, skew_join
from fleetfit.partitioning.timeline import Timeline, position
from fleetfit.partitioning.walk import process_sorted_groups

HAS_CAPACITY = all_resources("free_$r >= $r")


def get_pool_hosts(hosts: DataFrame) -> DataFrame:
    return normalize_machines(hosts, "host_id", ["pool_id"])


def request_dominant_resource(requests: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``importance_<r>`` and ``dominant``, which are null if any amount is null or negative."""
    return add_dominant_resource(requests, hosts, only_if=HAS_VALID_AMOUNTS)


def recommend_host(
    requests: DataFrame,
    hosts: DataFrame,
    guard: str | None = "size",
    high: float = HIGH_LOAD_THRESHOLD,
    exclude: str | None = None,
) -> DataFrame:
    """Add ``status``, ``host_id`` and ``host_state`` to rows of ``pool_id`` and three resource amounts.

    Candidates are ACTIVE hosts with capacity, falling back to IDLE ones. The guard applies after that
    choice, so an IDLE host is never activated just because the ACTIVE ones are too small. Status is
    PLACED, GUARDED, NO_CAPACITY or INVALID. ``exclude`` names a column holding a host ID to skip.

    Without ``exclude``, the result depends only on pool and size, so each pair is placed once and joined back.
    That takes a second, column-pruned scan of ``requests``; materialize it if it is expensive to compute.
    """
    rule = FitRule(guard=guard, high=high, exclude=exclude)

    def with_fit(df: DataFrame) -> DataFrame:
        demands = request_dominant_resource(df, hosts).drop(
            *expand_per_resource("importance_$r")
        )
        return find_best_fit(demands, get_pool_hosts(hosts), ["pool_id"], rule).drop(
            "dominant"
        )

    if exclude:
        fitted = with_fit(requests)
    else:
        size_keys = ["pool_id", *RESOURCES]
        fitted = skew_join(
            requests, with_fit(requests.select(*size_keys).distinct()), size_keys
        )
    return with_column_exprs(
        fitted,
        status=f"""CASE WHEN NOT {HAS_VALID_AMOUNTS} THEN 'INVALID' WHEN fit IS NULL THEN 'NO_CAPACITY'
                   WHEN fit.guarded THEN 'GUARDED' ELSE 'PLACED' END""",
        host_id="IF(NOT fit.guarded, fit.machine_id, NULL)",
        host_state="IF(NOT fit.guarded, IF(fit.tier = 0, 'ACTIVE', 'IDLE'), NULL)",
    ).drop("fit")


def host_candidates(
    requests: DataFrame,
    hosts: DataFrame,
    guard: str | None = "size",
    high: float = HIGH_LOAD_THRESHOLD,
) -> DataFrame:
    """Return every usable host with capacity for each valid request, with ``tier`` and ``guarded``."""
    usable_hosts = hosts.where(IS_USABLE).selectExpr(
        "pool_id",
        "host_id",
        f"{tier()} AS tier",
        *expand_per_resource("$r AS size_$r"),
        *FREE,
    )
    valid_requests = requests.where(HAS_VALID_AMOUNTS).select(
        "pool_id", "request_id", *RESOURCES
    )
    guarded_expr = violates_guard(guard, high, "size_$r", "free_$r")
    candidates = salted_join(
        valid_requests, usable_hosts, ["pool_id"], ["request_id"], HAS_CAPACITY
    )
    return candidates.selectExpr(
        "request_id", "host_id", "tier", f"{guarded_expr} AS guarded"
    )


def reserve_hosts(
    requests: DataFrame, hosts: DataFrame, high: float = HIGH_LOAD_THRESHOLD
) -> DataFrame:
    """Place each pool's requests in arrival order, assuming every new VM stays busy."""
    return process_sorted_groups(
        requests,
        keys=["pool_id"],
        fields=["request_id", *RESOURCES],
        order=["ts", "request_id"],
        decide=partial(reserve_in_order, high=high),
        output=f"request_id {get_column_type(requests, 'request_id')}, position bigint, status string, "
        f"host_id {get_column_type(hosts, 'host_id')}, woke_host boolean",
        context=[get_pool_hosts(hosts)],
    )


def pool_headroom(
    requests: DataFrame, hosts: DataFrame, high: float = HIGH_LOAD_THRESHOLD
) -> DataFrame:
    """Count how many more busy VMs fit on ACTIVE and IDLE hosts, per pool and requested size."""
    size_keys = ["pool_id", *RESOURCES]
    valid_requests = requests.where(f"{HAS_VALID_AMOUNTS} AND {any_resource('$r > 0')}")
    request_sizes = valid_requests.groupBy(*size_keys).agg(
        *to_aliased_columns(n_requests="count(*)")
    )
    usable_hosts = hosts.where(IS_USABLE).selectExpr(
        "pool_id", "state", *expand_per_resource("$r AS size_$r"), *FREE
    )
    host_groups = usable_hosts.groupBy(*usable_hosts.columns).agg(
        *to_aliased_columns(n_hosts="count(*)")
    )
    join_condition = (
        f"{HAS_CAPACITY} AND NOT {violates_guard('size', high, 'size_$r', 'free_$r')}"
    )
    candidates = salted_join(
        request_sizes.select(*size_keys),
        host_groups,
        ["pool_id"],
        RESOURCES,
        join_condition,
    )
    slots_expr = f"n_hosts * {min_across_resources('free_$r DIV nullif($r, 0)')}"
    headroom = candidates.groupBy(*size_keys).agg(
        *to_aliased_columns(
            active_slots=f"sum({slots_expr}) FILTER (WHERE state = 'ACTIVE')",
            idle_slots=f"sum({slots_expr}) FILTER (WHERE state = 'IDLE')",
        )
    )
    return request_sizes.join(headroom, size_keys, "left").fillna(
        0, ["active_slots", "idle_slots"]
    )


def create_vms(placements: DataFrame, last_vm_id: int) -> DataFrame:
    """Build one CREATED VM per PLACED request, with all capacity free and sequential IDs after ``last_vm_id``."""
    placed = placements.where("status = 'PLACED'")
    numbered = Timeline.of(placed, ["status"], ["request_id"]).scan(
        placed, nth=position()
    )
    return numbered.selectExpr(
        f"nth + {last_vm_id}L AS vm_id",
        "pool_id",
        "'CREATED' AS state",
        *RESOURCES,
        "user_id",
        "host_id",
        *expand_per_resource("$r AS free_$r"),
        "request_id",
    )
