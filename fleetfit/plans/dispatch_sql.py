"""DuckDB reference queries for the task queue jobs."""

from fleetfit.plans.shared_sql import (
    argmax_resource,
    importance,
    case_by_resource,
    expand_per_resource,
)

TASK_DOMINANT_RESOURCE = f"""
WITH pools AS (SELECT pool_id, {expand_per_resource("sum(free_$r) AS pool_$r")} FROM vms GROUP BY pool_id),
weighed AS (
    SELECT task_id, {expand_per_resource(f"{importance('$r', 'pool_$r')} AS importance_$r")}
    FROM tasks LEFT JOIN pools USING (pool_id)
)
SELECT *, {argmax_resource("importance_$r")} AS dominant FROM weighed
"""

VM_CANDIDATES = f"""
SELECT task_id, v.vm_id, (state = 'IDLE')::BIGINT AS tier
FROM tasks t JOIN vms v USING (pool_id, user_id)
WHERE t.vm_id IS NULL AND state IN ('ACTIVE', 'IDLE') AND {expand_per_resource("v.free_$r >= t.$r", " AND ")}
"""

PENDING_QUEUE = """
SELECT task_id, user_id, pool_id, seq,
       row_number() OVER (PARTITION BY user_id ORDER BY seq, task_id) AS position
FROM tasks WHERE vm_id IS NULL
"""

TASK_DISPATCH = f"""
WITH chosen AS (
    SELECT task_id, vm_id, state
    FROM ({VM_CANDIDATES}) JOIN ({TASK_DOMINANT_RESOURCE}) USING (task_id) JOIN vms USING (vm_id)
    QUALIFY row_number() OVER (
        PARTITION BY task_id ORDER BY tier, {case_by_resource("dominant", "free_$r")}, vm_id) = 1
)
SELECT task_id, pool_id, user_id,
       CASE WHEN c.vm_id IS NOT NULL THEN 'RUN'
            WHEN EXISTS (FROM vms v WHERE v.pool_id = t.pool_id AND v.user_id = t.user_id
                                      AND {expand_per_resource("v.$r >= t.$r", " AND ")}) THEN 'QUEUE'
            ELSE 'REJECT' END AS decision,
       c.vm_id, c.state AS vm_state
FROM tasks t LEFT JOIN chosen c USING (task_id) WHERE t.vm_id IS NULL
"""
