"""DuckDB SQL equivalents of the load jobs."""

from fleetfit.plans.shared_sql import (
    IN_USE,
    OVERLOADED,
    RESOURCE_NAMES,
    DERIVED_STATE,
    UNDERLOADED,
    UTILISATION,
    argmax_resource,
    case_by_resource,
    expand_per_resource,
)


def recomputed_counters_sql(
    machines_sql: str, workloads_sql: str, join_key: str
) -> str:
    """Build a query that recomputes each machine's free capacity and state from its workloads.

    Adds ``n``, the workload count, and ``drifted``, which flags a mismatch with the stored values.
    """
    return f"""
    WITH used AS (SELECT {join_key}, count(*) AS n, {expand_per_resource("sum($r) AS used_$r")}
                  FROM ({workloads_sql}) GROUP BY {join_key}),
    counted AS (
        SELECT m.* REPLACE ({expand_per_resource("(m.$r - coalesce(used_$r, 0))::BIGINT AS free_$r")}),
               coalesce(used.n, 0) AS n, {expand_per_resource("m.free_$r AS stored_$r")}, state AS stored_state
        FROM ({machines_sql}) m LEFT JOIN used USING ({join_key})
    ),
    settled AS (SELECT * REPLACE ({DERIVED_STATE} AS state) FROM counted)
    SELECT *, state <> stored_state OR {expand_per_resource("free_$r <> stored_$r", " OR ")} AS drifted
    FROM settled
    """


HOST_UTILIZATION = f"""
SELECT host_id, pool_id, {expand_per_resource(f"{UTILISATION} AS util_$r")}, {IN_USE} AS in_use,
       {argmax_resource(UTILISATION)} AS bottleneck
FROM hosts
"""

CLASSIFY_HOST_LOAD = f"""
SELECT host_id, pool_id, state, {OVERLOADED} AS overloaded, {UNDERLOADED} AS underloaded FROM hosts
"""

VM_LOAD = f"""
SELECT vm_id, n AS n_tasks, state, {expand_per_resource("free_$r")}, drifted
FROM ({recomputed_counters_sql("FROM vms", "FROM tasks", "vm_id")})
"""

HOST_LOAD = f"""
SELECT host_id, n AS active_vms, state, {expand_per_resource("free_$r")}, drifted
FROM ({recomputed_counters_sql("FROM hosts", "FROM vms WHERE state = 'ACTIVE'", "host_id")})
"""

FLEET_BOTTLENECK = f"""
SELECT pool_id, n_hosts, {expand_per_resource(f"{UTILISATION} AS util_$r")},
       {argmax_resource(UTILISATION)} AS bottleneck
FROM (SELECT pool_id, count(*) AS n_hosts, {expand_per_resource("sum($r) AS $r, sum(free_$r) AS free_$r")}
      FROM hosts GROUP BY pool_id)
"""

FLEET_LOAD_ROLLUP = f"""
WITH busy AS (FROM ({recomputed_counters_sql("FROM vms", "FROM tasks", "vm_id")}) WHERE state = 'ACTIVE'),
demand AS (
    SELECT host_id, {expand_per_resource("sum(t.$r) AS demand_$r")}
    FROM busy JOIN tasks t USING (vm_id) GROUP BY host_id
),
per_host AS (
    SELECT pool_id, resource, state, {case_by_resource("resource", "$r")} AS size,
           {case_by_resource("resource", "$r - free_$r")} AS charge,
           {case_by_resource("resource", "coalesce(demand_$r, 0)")} AS wanted,
           {case_by_resource("resource", UTILISATION)} AS util
    FROM ({recomputed_counters_sql("FROM hosts", "FROM busy", "host_id")})
         LEFT JOIN demand USING (host_id), {RESOURCE_NAMES}
    WHERE state IN ('ACTIVE', 'IDLE')
)
SELECT pool_id, resource, sum(size)::BIGINT AS capacity,
       coalesce(sum(size) FILTER (state = 'ACTIVE'), 0)::BIGINT AS active_capacity,
       sum(charge)::BIGINT AS reserved, sum(wanted)::BIGINT AS demanded,
       count(*) FILTER (util > 0.9::DOUBLE) AS hosts_over,
       count(*) FILTER (util < 0.7::DOUBLE) AS hosts_under,
       sum(wanted)::DOUBLE / nullif(sum(charge), 0) AS efficiency
FROM per_host GROUP BY pool_id, resource
"""
