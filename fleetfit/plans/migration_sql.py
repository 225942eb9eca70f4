"""DuckDB SQL equivalents of the migration jobs."""

from fleetfit.plans.shared_sql import (
    HOSTS_WITH_FAILURES,
    IN_USE,
    OVERLOADED,
    DERIVED_STATE,
    lost_task_ids,
    host_placement_sql,
    expand_per_resource,
)

MIGRATION_APPLY = f"""
WITH up AS (SELECT host_id FROM ({HOSTS_WITH_FAILURES}) WHERE state <> 'DEAD'),
latest AS (
    FROM migration_orders
    QUALIFY row_number() OVER (PARTITION BY vm_id ORDER BY ts DESC, order_id DESC) = 1
),
judged AS (
    SELECT vm_id, v.host_id AS source_id, target_id, state AS stored_state, {IN_USE} AS busy,
           CASE WHEN state IS NULL OR state = 'DEAD' OR target_id IS NULL THEN 'SKIPPED'
                WHEN target_id IN (FROM up) THEN 'MOVED'
                WHEN v.host_id IN (FROM up) THEN 'RETURNED' ELSE 'STRANDED' END AS outcome
    FROM latest LEFT JOIN vms v USING (vm_id)
)
SELECT vm_id, source_id, target_id, outcome,
       CASE outcome WHEN 'MOVED' THEN target_id WHEN 'STRANDED' THEN NULL ELSE source_id END
           AS host_id,
       CASE WHEN outcome = 'SKIPPED' THEN stored_state WHEN outcome = 'STRANDED' THEN 'MIGRATING'
            WHEN busy THEN 'ACTIVE' ELSE 'IDLE' END AS state
FROM judged
"""

_VMS_WITHOUT_HOST = """
    SELECT vm_id, pool_id, user_id, cpu, ram, disk FROM vms
    WHERE state = 'MIGRATING' AND host_id IS NULL
"""

MIGRATION_RECOVERY = f"""
SELECT vm_id, user_id, CASE p.status WHEN 'PLACED' THEN 'PLACED' ELSE 'LOST' END AS status,
       host_id AS target_id,
       CASE p.status WHEN 'PLACED' THEN [] ELSE {lost_task_ids("p.vm_id")} END AS lost_task_ids
FROM ({host_placement_sql(_VMS_WITHOUT_HOST, "vm_id", HOSTS_WITH_FAILURES)}) p
"""


def _hosts_after_moves_sql(destinations_sql: str) -> str:
    """Build a query for the hosts after each VM in ``destinations_sql`` moves to its ``end_id``."""
    return f"""
    WITH moved AS (
        SELECT host_id, end_id, {expand_per_resource(f"CASE WHEN {IN_USE} THEN $r ELSE 0 END AS load_$r")}
        FROM ({destinations_sql}) JOIN vms USING (vm_id) WHERE host_id IS DISTINCT FROM end_id
    ),
    arrived AS (SELECT end_id, count(*) AS n, {expand_per_resource("sum(load_$r) AS load_$r")}
                FROM moved GROUP BY end_id),
    gone AS (SELECT host_id, count(*) AS n, {expand_per_resource("sum(load_$r) AS load_$r")}
             FROM moved GROUP BY host_id),
    counted AS (
        SELECT h.* REPLACE (
                   {expand_per_resource("free_$r + ifnull(g.load_$r, 0) - ifnull(a.load_$r, 0) AS free_$r")}),
               coalesce(a.n, 0) AS vms_in, coalesce(g.n, 0) AS vms_out
        FROM ({HOSTS_WITH_FAILURES}) h
        LEFT JOIN arrived a ON a.end_id = h.host_id LEFT JOIN gone g ON g.host_id = h.host_id
    )
    SELECT * REPLACE ({DERIVED_STATE} AS state) FROM counted
    """


_STRANDED_VMS = """
    SELECT vm_id, pool_id, cpu, ram, disk FROM outcomes JOIN vms USING (vm_id)
    WHERE outcome = 'STRANDED'
"""

MIGRATION_WAVE_LOAD = f"""
WITH outcomes AS ({MIGRATION_APPLY}),
midway AS ({_hosts_after_moves_sql("SELECT vm_id, host_id AS end_id FROM outcomes")}),
recovered AS ({host_placement_sql(_STRANDED_VMS, "vm_id", "FROM midway")}),
ends AS (
    SELECT vm_id, coalesce(o.host_id, r.host_id) AS end_id
    FROM outcomes o LEFT JOIN recovered r USING (vm_id)
)
SELECT host_id, state, {expand_per_resource("free_$r::BIGINT AS free_$r")}, vms_in, vms_out,
       {OVERLOADED} AS overloaded
FROM ({_hosts_after_moves_sql("FROM ends")})
"""
