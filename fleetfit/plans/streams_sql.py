"""DuckDB SQL for the final output of each streaming job after all input is processed."""

from fleetfit.plans.history_sql import HISTORY_LINES, IS_HISTORY_FILE
from fleetfit.plans.placement_sql import RIGHT_SIZED_PLACEMENTS
from fleetfit.plans.shared_sql import (
    ON_TIME,
    any_ratio,
    lost_task_ids,
    merged_machines,
    ratio,
    running_demand,
    running_host_load,
    expand_per_resource,
)

STREAM_USAGE_TIMELINE = running_demand(f"FROM task_events WHERE {ON_TIME}")

STREAM_LOAD_ALERTS = f"""
SELECT seq, host_id, ts, CASE kind WHEN 'FREE' THEN 'UNDERLOADED' ELSE 'OVERLOADED' END AS alert,
       {expand_per_resource(f"{ratio('load_$r', '$r')} AS util_$r")}
FROM ({running_host_load(f"FROM host_events WHERE {ON_TIME}")})
WHERE kind = 'ALLOCATE' AND {any_ratio("load_$r", "$r", "> 0.9")}
   OR kind = 'FREE' AND {any_ratio("load_$r", "$r", "< 0.7")}
"""

STREAM_TASK_THROUGHPUT = f"""
SELECT user_id, date_trunc('hour', ts) AS hour_start,
       count(DISTINCT task_id) FILTER (kind = 'SUBMITTED') AS submitted,
       count(DISTINCT task_id) FILTER (kind = 'FINISHED') AS finished,
       count(DISTINCT task_id) FILTER (kind = 'REJECTED') AS rejected,
       count(DISTINCT task_id) FILTER (kind = 'LOST') AS lost
FROM task_events WHERE {ON_TIME} AND kind IN ('SUBMITTED', 'FINISHED', 'REJECTED', 'LOST')
GROUP BY ALL
"""

STREAM_LIVE_VMS = """
WITH latest AS (
    FROM vm_events WHERE kind IN ('CREATED', 'DEAD')
    QUALIFY row_number() OVER (PARTITION BY user_id, vm_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT user_id, count(*) FILTER (kind = 'CREATED') AS live_vms,
       count(*) FILTER (kind = 'DEAD') AS dead_vms, max(ts) AS last_event_at
FROM latest GROUP BY user_id
"""

STREAM_RIGHT_SIZE = f"""
SELECT request_id, user_id, live_vms, {expand_per_resource("$r AS adjusted_$r")}, status, host_id
FROM ({RIGHT_SIZED_PLACEMENTS})
"""

STREAM_VM_TABLE_MERGE = merged_machines(
    "vm",
    "vms",
    columns="""vm_id, pool_id, state, cpu, ram, disk, user_id, host_id,
               free_cpu, free_ram, free_disk""",
    new_state="CREATED",
    on_insert="user_id IS NOT NULL",
)

STREAM_FAILURE_NOTICES = f"""
WITH hits AS (
    SELECT vm_id, report_id, ts, 'VM' AS cause FROM failure_reports
    UNION ALL
    SELECT v.vm_id, report_id, ts, 'HOST'
    FROM failure_reports JOIN hosts USING (host_id) JOIN vms v USING (host_id)
)
SELECT vm_id, user_id, report_id, ts AS reported_at, cause,
       {lost_task_ids("v.vm_id")} AS lost_task_ids
FROM vms v JOIN hits USING (vm_id) WHERE state <> 'DEAD'
QUALIFY row_number() OVER (PARTITION BY vm_id ORDER BY report_id, cause DESC) = 1
"""

STREAM_HISTORY_INGEST = f"""
SELECT file_name, CASE WHEN {IS_HISTORY_FILE} THEN 'LOADED' ELSE 'SKIPPED' END AS status,
       count(*) FILTER (is_valid) AS n_valid, count(*) FILTER (NOT is_valid) AS n_bad,
       min(ts) FILTER (is_valid) AS first_ts, max(ts) FILTER (is_valid) AS last_ts
FROM history_files LEFT JOIN ({HISTORY_LINES}) USING (file_name) GROUP BY file_name
"""
