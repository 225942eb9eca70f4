"""DuckDB SQL equivalents of the rebalancing jobs that can be expressed in plain SQL."""

from fleetfit.plans.shared_sql import (
    OVERLOADED,
    UTILISATION,
    any_ratio,
    argmax_resource,
    case_by_resource,
    host_placement_sql,
)


def _victims_sql(sort_direction: str) -> str:
    return f"""
    SELECT h.host_id AS source_id, h.pool_id, bottleneck, vm_id, v.state AS vm_state, cpu, ram, disk
    FROM (SELECT host_id, pool_id, {argmax_resource(UTILISATION)} AS bottleneck
          FROM hosts WHERE state <> 'DEAD' AND {OVERLOADED}) h
    LEFT JOIN vms v ON v.host_id = h.host_id AND v.state IN ('ACTIVE', 'IDLE')
    QUALIFY row_number() OVER (
        PARTITION BY h.host_id
        ORDER BY v.state, {case_by_resource("bottleneck", "$r")} {sort_direction}, vm_id) = 1
    """


def _relief_plan_sql(sort_direction: str) -> str:
    return f"""
    SELECT * REPLACE (CASE WHEN vm_id IS NULL THEN 'NO_VM' ELSE status END AS status),
           host_id AS target_id
    FROM ({host_placement_sql(_victims_sql(sort_direction), "source_id", allowed="h.host_id <> q.source_id")})
    """


MIGRATION_VICTIM = f"""
SELECT source_id AS host_id, s.bottleneck, s.vm_state, s.vm_id AS smallest_vm_id,
       l.vm_id AS largest_vm_id
FROM ({_victims_sql("ASC")}) s JOIN ({_victims_sql("DESC")}) l USING (source_id)
"""

OVERLOAD_RELIEF_PLAN = f"""
SELECT source_id, pool_id, bottleneck, vm_id, status, target_id FROM ({_relief_plan_sql("ASC")})
"""

_MOVED_LOAD = "CASE vm_state WHEN 'ACTIVE' THEN p.$r ELSE 0 END"

OVERLOAD_RELIEF_LARGEST = f"""
SELECT source_id, vm_id, status, target_id,
       CASE status WHEN 'PLACED'
            THEN NOT {any_ratio(f"s.$r - s.free_$r - {_MOVED_LOAD}", "s.$r", "> 0.9")}
       END AS source_relieved,
       CASE status WHEN 'PLACED'
            THEN {any_ratio(f"t.$r - t.free_$r + {_MOVED_LOAD}", "t.$r", "> 0.9")}
       END AS target_overloaded
FROM ({_relief_plan_sql("DESC")}) p
JOIN hosts s ON s.host_id = source_id LEFT JOIN hosts t ON t.host_id = target_id
"""
