"""DuckDB SQL implementations of the exact reports."""

from fleetfit.plans.shared_sql import (
    RESOURCE_NAMES,
    CLEAN_SAMPLES,
    any_ratio,
    effective_task_events,
    case_by_resource,
    ratio,
    running_host_load,
    seconds_between,
    expand_per_resource,
)

TASK_OUTCOMES = f"""
SELECT seq, user_id, task_id, ts AS submitted_at, cpu, ram, disk,
       coalesce(next_kind, 'OPEN') AS outcome, next_ts AS ended_at,
       {seconds_between("ts", "next_ts")} AS turnaround_s,
       CASE next_kind WHEN 'FINISHED' THEN turnaround_s - duration_s END AS delay_s
FROM ({effective_task_events()}) WHERE opens
"""

FLEET_DEMAND_PEAKS = f"""
WITH steps AS ({effective_task_events()}),
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM steps
),
levels AS (
    SELECT resource, ts, date_trunc('hour', ts) AS hour_start,
           (sum(coalesce(sum({case_by_resource("resource", "step_$r")}), 0))
                OVER (PARTITION BY resource ORDER BY ts))::BIGINT AS demand
    FROM (FROM steps UNION ALL BY NAME FROM hours), {RESOURCE_NAMES} GROUP BY resource, ts
)
SELECT hour_start, resource, first(demand ORDER BY ts) AS opening_demand,
       max(demand) AS peak_demand, first(ts ORDER BY demand DESC, ts) AS peak_at
FROM levels GROUP BY hour_start, resource
"""

LOST_WORK_REPORT = f"""
WITH notices AS (FROM vm_events WHERE kind = 'DEAD'),
listed AS (
    SELECT user_id, task_id, min(ts) AS lost_at
    FROM (SELECT user_id, ts, unnest(lost_task_ids) AS task_id FROM notices)
    WHERE task_id IS NOT NULL GROUP BY user_id, task_id
),
paired AS (
    SELECT l.*, outcome, cpu * {seconds_between("submitted_at", "lost_at")} AS cpu_seconds
    FROM listed l LEFT JOIN ({TASK_OUTCOMES}) r
      ON r.user_id = l.user_id AND r.task_id = l.task_id AND submitted_at <= lost_at
    QUALIFY row_number()
        OVER (PARTITION BY l.user_id, l.task_id ORDER BY submitted_at DESC, seq DESC) = 1
)
SELECT user_id, dead_vms, count(task_id) AS listed_tasks, count(outcome) AS matched_tasks,
       count(*) FILTER (outcome = 'OPEN') AS still_open,
       coalesce(sum(cpu_seconds) FILTER (outcome IN ('LOST', 'OPEN')), 0) AS lost_cpu_seconds
FROM (SELECT user_id, count(DISTINCT vm_id) AS dead_vms FROM notices GROUP BY user_id)
LEFT JOIN paired USING (user_id) GROUP BY user_id, dead_vms
"""

USAGE_DAILY_PROFILE = f"""
WITH points AS (
    SELECT user_id, resource, ts, arg_max(usage, seq) AS usage FROM ({CLEAN_SAMPLES}) GROUP BY ALL
),
midnights AS (
    SELECT user_id, resource, unnest(generate_series(
        min(ts)::DATE + INTERVAL 1 DAY, max(ts), INTERVAL 1 DAY)) AS ts
    FROM points GROUP BY user_id, resource
),
spans AS (
    SELECT user_id, resource, ts, usage, last_value(usage IGNORE NULLS) OVER series AS held,
           {seconds_between("ts", "coalesce(lead(ts) OVER series, ts::DATE + INTERVAL 1 DAY)")} AS s
    FROM points FULL JOIN midnights USING (user_id, resource, ts)
    WINDOW series AS (PARTITION BY user_id, resource ORDER BY ts)
)
SELECT user_id, resource, ts::DATE AS day, count(usage) AS n_samples, round(sum(s), 6) AS covered_s,
       sum(held * s) / sum(s) AS mean_usage, max(held) AS peak_usage
FROM spans GROUP BY user_id, resource, ts::DATE
"""

USER_DEMAND_VS_CAPACITY = f"""
WITH series AS (
    SELECT user_id, resource, max(usage) AS peak_usage,
           first(usage ORDER BY ts DESC, seq DESC) AS latest_usage
    FROM ({CLEAN_SAMPLES}) WHERE resource IN ('cpu', 'ram', 'disk') GROUP BY user_id, resource
),
held AS (
    SELECT user_id, resource, count(*) AS n, sum({case_by_resource("resource", "$r")}) AS size
    FROM vms, {RESOURCE_NAMES} WHERE state <> 'DEAD' GROUP BY user_id, resource
),
grid AS (FROM (SELECT user_id FROM series UNION SELECT user_id FROM held), {RESOURCE_NAMES})
SELECT user_id, resource, coalesce(n, 0) AS live_vms, coalesce(size, 0)::BIGINT AS provisioned,
       peak_usage, latest_usage, {ratio("peak_usage", "size")} AS peak_ratio
FROM grid LEFT JOIN held USING (user_id, resource) LEFT JOIN series USING (user_id, resource)
"""

HOST_OVERLOAD_EPISODES = f"""
WITH flagged AS (
    SELECT *, {any_ratio("load_$r", "$r", "> 0.9")} AS is_over,
           greatest({expand_per_resource(ratio("load_$r", "$r"))}) AS util
    FROM ({running_host_load()})
),
grouped AS (
    SELECT *, count(*) FILTER (NOT is_over) OVER host AS calm_before, lead(ts) OVER host AS next_ts
    FROM flagged WINDOW host AS (PARTITION BY host_id ORDER BY ts, seq)
)
SELECT host_id, first(seq ORDER BY ts, seq) AS start_seq, min(ts) AS started_at,
       CASE count(next_ts) WHEN count(*) THEN max(next_ts) END AS ended_at,
       count(*) AS n_events, max(util) AS peak_util
FROM grouped WHERE is_over GROUP BY host_id, calm_before
"""

ACTIVE_HOST_HOURS = f"""
WITH loads AS ({running_host_load()}),
states AS (
    SELECT pool_id, host_id, ts, arg_max(({expand_per_resource("load_$r <> 0", " OR ")})::INT, seq) AS busy
    FROM loads GROUP BY pool_id, host_id, ts
),
days AS (
    SELECT unnest(generate_series(min(ts)::DATE::TIMESTAMP, max(ts), INTERVAL 1 DAY)) AS ts
    FROM loads
),
flips AS (
    SELECT pool_id, ts, busy - lag(busy, 1, 0) OVER (PARTITION BY host_id ORDER BY ts) AS flip
    FROM states
    UNION ALL SELECT DISTINCT pool_id, ts, 0 FROM hosts, days
),
levels AS (
    SELECT pool_id, ts, count(*) FILTER (flip = 1) AS woke, sum(sum(flip)) OVER pool AS busy_hosts,
           coalesce(lead(ts) OVER pool, ts::DATE + INTERVAL 1 DAY) AS next_ts
    FROM flips GROUP BY pool_id, ts WINDOW pool AS (PARTITION BY pool_id ORDER BY ts)
)
SELECT pool_id, ts::DATE AS day,
       sum(busy_hosts * (epoch_us(next_ts) - epoch_us(ts))) / 1e6 / 3600 AS busy_hours,
       sum(woke)::BIGINT AS wakeups, max(busy_hosts)::BIGINT AS peak_busy_hosts
FROM levels GROUP BY pool_id, ts::DATE
"""

VM_MIGRATION_HISTORY = f"""
WITH moves AS (
    SELECT seq, vm_id, ts, lag(host_id) OVER (PARTITION BY vm_id ORDER BY ts, seq) AS source_id,
           host_id AS target_id
    FROM (SELECT DISTINCT * FROM host_events WHERE kind = 'ALLOCATE')
    QUALIFY source_id <> target_id
)
SELECT *, row_number() OVER vm AS move_no,
       {seconds_between("lag(ts) OVER vm", "ts")} AS since_last_s,
       coalesce(target_id = lag(source_id) OVER vm, false) AS bounced
FROM moves WINDOW vm AS (PARTITION BY vm_id ORDER BY ts, seq)
"""

RESERVATION_METERING = f"""
WITH used AS (
    SELECT DISTINCT * FROM host_events
    WHERE kind IN ('ALLOCATE', 'FREE') AND {expand_per_resource("$r IS NOT NULL", " AND ")}
),
effective AS (
    FROM used
    QUALIFY kind <> lag(kind, 1, 'FREE') OVER (PARTITION BY host_id, vm_id ORDER BY ts, seq)
),
spans AS (
    SELECT *, lead(ts) OVER (PARTITION BY host_id, vm_id ORDER BY ts, seq) AS freed_at,
           coalesce(freed_at, (SELECT max(ts)::DATE + INTERVAL 1 DAY FROM used)) AS closed_at
    FROM effective QUALIFY kind = 'ALLOCATE'
),
pieces AS (
    SELECT *, {seconds_between("greatest(ts, day)", "least(closed_at, day + INTERVAL 1 DAY)")}
              / 3600 AS hours
    FROM (SELECT *, unnest(range(ts::DATE::TIMESTAMP, closed_at, INTERVAL 1 DAY)) AS day FROM spans)
)
SELECT user_id, day::DATE AS day, count(DISTINCT vm_id) AS n_vms, sum(hours) AS vm_hours,
       coalesce(sum(hours) FILTER (freed_at IS NULL), 0) AS unclosed_hours,
       {expand_per_resource("sum(hours * pieces.$r) AS $r_hours")}
FROM pieces JOIN vms USING (vm_id) WHERE hours > 0 GROUP BY ALL
"""

RESERVATION_RECONCILIATION = f"""
WITH used AS (
    SELECT DISTINCT * FROM host_events
    WHERE kind IN ('ALLOCATE', 'FREE') AND {expand_per_resource("$r IS NOT NULL", " AND ")}
),
effective AS (
    FROM used
    QUALIFY kind <> lag(kind, 1, 'FREE') OVER (PARTITION BY host_id, vm_id ORDER BY ts, seq)
),
held AS (
    FROM effective
    QUALIFY kind = 'ALLOCATE'
        AND lead(seq) OVER (PARTITION BY host_id, vm_id ORDER BY ts, seq) IS NULL
),
compared AS (
    SELECT host_id, vm_id, ts AS opened_at,
           {expand_per_resource("coalesce(held.$r, 0) - coalesce(busy.$r, 0) AS excess_$r")}
    FROM held
    FULL JOIN (FROM vms WHERE state = 'ACTIVE' AND host_id IS NOT NULL) busy USING (host_id, vm_id)
)
SELECT compared.host_id, vm_id,
       CASE WHEN opened_at IS NULL THEN 'MISSING'
            WHEN state IS NULL THEN 'UNKNOWN_VM'
            WHEN state = 'DEAD' THEN 'DEAD_VM'
            WHEN vms.host_id IS DISTINCT FROM compared.host_id THEN 'WRONG_HOST'
            WHEN state <> 'ACTIVE' THEN 'NOT_BUSY'
            WHEN {expand_per_resource("excess_$r <> 0", " OR ")} THEN 'WRONG_SIZE'
            ELSE 'OK' END AS finding,
       opened_at, {expand_per_resource("excess_$r")}
FROM compared LEFT JOIN vms USING (vm_id)
"""
