"""DuckDB SQL equivalents of the inventory jobs."""

from fleetfit.plans.shared_sql import (
    REPORTED_HOSTS,
    REPORTED_VMS,
    merged_machines,
    replayed_changes,
    expand_per_resource,
)


def _union_searches(table: str, columns: str, **conditions: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS search_name, {columns} FROM {table} WHERE {condition}"
        for name, condition in conditions.items()
    )


def _is_top_owner(table: str) -> str:
    ranking_sql = (
        f"SELECT user_id FROM {table} GROUP BY user_id ORDER BY count(*) DESC, user_id"
    )
    return f"user_id = ({ranking_sql} LIMIT 1)"


_HOST_HAS_CAPACITY = "free_cpu >= 8 AND free_ram >= 32 AND free_disk >= 320"
_VM_HAS_CAPACITY = "free_cpu >= 1 AND free_ram >= 4 AND free_disk >= 40"

FIND_HOSTS = _union_searches(
    "hosts",
    "host_id, pool_id, state, free_cpu, free_ram, free_disk",
    active_with_room=f"state = 'ACTIVE' AND {_HOST_HAS_CAPACITY}",
    idle_with_room=f"state = 'IDLE' AND {_HOST_HAS_CAPACITY}",
    active_with_room_unreported=f"""
        state = 'ACTIVE' AND {_HOST_HAS_CAPACITY} AND host_id NOT IN ({REPORTED_HOSTS})""",
    dead="state = 'DEAD'",
    reported=f"host_id IN ({REPORTED_HOSTS})",
)

FIND_VMS = _union_searches(
    "vms",
    "vm_id, user_id, host_id, state, free_cpu, free_ram, free_disk",
    top_owner=_is_top_owner("vms"),
    top_owner_active_with_room=f"{_is_top_owner('vms')} AND state = 'ACTIVE' AND {_VM_HAS_CAPACITY}",
    top_owner_idle_with_room=f"{_is_top_owner('vms')} AND state = 'IDLE' AND {_VM_HAS_CAPACITY}",
    active_on_reported_host=f"state = 'ACTIVE' AND host_id IN ({REPORTED_HOSTS})",
    reported=f"vm_id IN ({REPORTED_VMS})",
)

FIND_TASKS = _union_searches(
    "tasks",
    "task_id, user_id, vm_id, seq, cpu, ram, disk",
    waiting="vm_id IS NULL",
    top_user_waiting=f"vm_id IS NULL AND {_is_top_owner('tasks')}",
    on_reported_vm=f"vm_id IN ({REPORTED_VMS})",
)

INVENTORY_SNAPSHOT_LOAD = """
SELECT entity, id, pool_id, state, user_id, parent_id, cpu, ram, disk, free_cpu, free_ram,
       free_disk, duration_s, seq
FROM (SELECT 'host' AS entity, host_id AS id, * FROM hosts
      UNION ALL BY NAME SELECT 'vm' AS entity, vm_id AS id, host_id AS parent_id, * FROM vms
      UNION ALL BY NAME SELECT 'task' AS entity, task_id AS id, vm_id AS parent_id, * FROM tasks)
"""

INVENTORY_AUDIT = f"""
WITH listed AS ({INVENTORY_SNAPSHOT_LOAD}),
checked AS (
    SELECT c.entity, c.id, unnest([
        CASE WHEN c.entity <> 'task' AND least(c.cpu, c.ram, c.disk) <= 0 THEN 'BAD_SIZE' END,
        CASE WHEN least(c.free_cpu, c.free_ram, c.free_disk) < 0 THEN 'OVERCOMMITTED' END,
        CASE WHEN {expand_per_resource("c.free_$r > c.$r", " OR ")} THEN 'FREE_ABOVE_SIZE' END,
        CASE WHEN c.parent_id IS NOT NULL AND p.id IS NULL THEN 'UNKNOWN_PARENT' END,
        CASE WHEN p.state = 'DEAD' AND c.state IS DISTINCT FROM 'DEAD' THEN 'DEAD_PARENT' END,
        CASE WHEN p.pool_id <> c.pool_id THEN 'POOL_MISMATCH' END,
        CASE WHEN p.user_id <> c.user_id THEN 'OWNER_MISMATCH' END,
        CASE WHEN c.entity = 'vm' AND c.parent_id IS NULL
              AND c.state NOT IN ('MIGRATING', 'DEAD') THEN 'NO_HOST' END]) AS issue
    FROM listed c LEFT JOIN listed p
      ON p.id = c.parent_id AND p.entity = CASE c.entity WHEN 'vm' THEN 'host' ELSE 'vm' END
)
FROM checked WHERE issue IS NOT NULL
"""

INVENTORY_REGISTRATION = f"""
WITH inserts AS (
    SELECT DISTINCT *,
           CASE entity WHEN 'host' THEN host_id WHEN 'vm' THEN vm_id ELSE task_id END AS id
    FROM inventory_changes WHERE op = 'INSERT' AND entity IN ('host', 'vm', 'task')
),
checked AS (
    SELECT *, id IS NULL OR pool_id IS NULL OR {expand_per_resource("$r IS NULL", " OR ")}
              OR entity <> 'host' AND user_id IS NULL
              OR entity = 'task' AND duration_s IS NULL AS invalid
    FROM inserts
),
judged AS (
    SELECT c.*, CASE
        WHEN invalid THEN 'INVALID'
        WHEN known.id IS NOT NULL OR row_number()
             OVER (PARTITION BY c.entity, c.id, invalid ORDER BY change_seq) > 1 THEN 'DUPLICATE'
        ELSE 'INSERTED' END AS outcome
    FROM checked c
    LEFT JOIN ({INVENTORY_SNAPSHOT_LOAD}) known ON known.entity = c.entity AND known.id = c.id
)
SELECT change_seq, entity, id, outcome,
       CASE WHEN outcome = 'INSERTED'
            THEN CASE entity WHEN 'host' THEN 'IDLE' WHEN 'vm' THEN 'CREATED' END END AS state,
       {expand_per_resource("CASE WHEN outcome = 'INSERTED' AND entity <> 'task' THEN $r END AS free_$r")},
       CASE WHEN outcome = 'INSERTED' AND entity = 'task'
            THEN (SELECT coalesce(max(seq), 0) FROM tasks)
                 + row_number() OVER (PARTITION BY entity, outcome ORDER BY change_seq) END AS seq
FROM judged
"""

HOST_TABLE_MERGE = merged_machines(
    "host",
    "hosts",
    columns="host_id, pool_id, state, cpu, ram, disk, free_cpu, free_ram, free_disk",
    new_state="IDLE",
    on_insert="true",
)

TASK_TABLE_MERGE = f"""
WITH applied AS (
    {replayed_changes("task", "tasks", "user_id IS NOT NULL AND duration_s IS NOT NULL", "true")}
),
arrivals AS (
    SELECT task_id, seq FROM tasks
    UNION ALL
    SELECT task_id,
           (SELECT coalesce(max(seq), 0) FROM tasks) + row_number() OVER (ORDER BY change_seq)
    FROM applied WHERE op = 'INSERT'
),
latest AS (FROM applied QUALIFY change_seq = max(change_seq) OVER (PARTITION BY task_id))
SELECT task_id, pool_id, user_id, duration_s, cpu, ram, disk,
       (SELECT max(seq) FROM arrivals a WHERE a.task_id = latest.task_id) AS seq, vm_id,
       change_seq AS last_change_seq
FROM latest WHERE op <> 'DELETE'
UNION ALL
SELECT task_id, pool_id, user_id, duration_s, cpu, ram, disk, seq, vm_id, NULL
FROM tasks WHERE task_id NOT IN (SELECT task_id FROM latest)
"""
