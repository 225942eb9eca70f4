"""DuckDB reference queries for the failure handling jobs."""

from fleetfit.plans.load_sql import recomputed_counters_sql
from fleetfit.plans.shared_sql import (
    HOSTS_WITH_FAILURES,
    IN_USE,
    REPORTED_VMS,
    lost_task_ids,
    expand_per_resource,
)

_LOST_DEMAND = (
    "(SELECT coalesce(sum(t.$r), 0) FROM tasks t WHERE t.vm_id = v.vm_id)::BIGINT"
)

HOST_FAILURE_IMPACT = f"""
SELECT vm_id, host_id, user_id, state AS previous_state, failed_at,
       {lost_task_ids("v.vm_id")} AS lost_task_ids, {expand_per_resource(f"{_LOST_DEMAND} AS lost_$r")}
FROM vms v
JOIN (SELECT host_id, min(ts) AS failed_at FROM failure_reports GROUP BY host_id) USING (host_id)
WHERE host_id IN (SELECT host_id FROM hosts)
"""

_RELEASES_CAPACITY = (
    f"state <> 'DEAD' AND host_id IN (SELECT host_id FROM hosts) AND {IN_USE}"
)

VM_FAILURE_IMPACT = f"""
SELECT vm_id, user_id, host_id, state AS previous_state, failed_at,
       {lost_task_ids("v.vm_id")} AS lost_task_ids,
       {expand_per_resource(f"CASE WHEN {_RELEASES_CAPACITY} THEN $r ELSE 0 END AS released_$r")}
FROM vms v
JOIN (SELECT vm_id, min(ts) AS failed_at FROM failure_reports GROUP BY vm_id) USING (vm_id)
"""

RESTART_RECONCILIATION = f"""
WITH marked_hosts AS ({HOSTS_WITH_FAILURES}),
marked_vms AS (
    SELECT * REPLACE (
        CASE WHEN vm_id IN ({REPORTED_VMS})
               OR host_id IN (SELECT host_id FROM marked_hosts h WHERE h.state = 'DEAD')
             THEN 'DEAD' ELSE state END AS state), vms.state AS old_state
    FROM vms
),
dead AS (FROM marked_vms WHERE state = 'DEAD'),
kept_tasks AS (FROM tasks ANTI JOIN dead USING (vm_id)),
new_vms AS ({recomputed_counters_sql("FROM marked_vms", "FROM kept_tasks", "vm_id")})
SELECT host_id, pool_id, state, free_cpu, free_ram, free_disk,
       (SELECT count(*) FROM dead WHERE dead.host_id = h.host_id AND old_state <> 'DEAD')
           AS newly_dead_vms,
       (SELECT count(*) FROM dead JOIN tasks USING (vm_id) WHERE dead.host_id = h.host_id)
           AS deleted_tasks
FROM ({recomputed_counters_sql("FROM marked_hosts", "FROM new_vms WHERE state = 'ACTIVE'", "host_id")}) h
"""

HOST_BLAST_RADIUS = """
WITH live AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) = count(*) OVER (PARTITION BY user_id, host_id)
                  AS all_here
    FROM vms WHERE state <> 'DEAD'
),
counted AS (
    SELECT h.host_id, h.pool_id, count(DISTINCT v.vm_id) AS n_vms,
           count(DISTINCT v.user_id) AS n_users, count(t.task_id) AS n_tasks,
           count(DISTINCT v.user_id) FILTER (all_here) AS users_wiped_out
    FROM hosts h LEFT JOIN live v ON v.host_id = h.host_id LEFT JOIN tasks t ON t.vm_id = v.vm_id
    WHERE h.state <> 'DEAD' GROUP BY h.host_id, h.pool_id
)
SELECT *, row_number() OVER (PARTITION BY pool_id ORDER BY n_tasks DESC, host_id) AS pool_rank
FROM counted
"""
