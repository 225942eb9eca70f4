"""DuckDB reference queries for the usage history jobs."""

from fleetfit.plans.shared_sql import (
    CLEAN_SAMPLES,
    effective_task_events,
    running_demand,
    expand_per_resource,
)

USAGE_HISTORY_BUILD = running_demand()

_EVENTS_AND_LOSSES = """
    SELECT {is_notice: false, n: seq, place: 0, task: task_id, cause: kind} AS seq,
           ts, user_id, task_id, kind, cpu, ram, disk
    FROM task_events
    UNION ALL
    SELECT {is_notice: true, n: seq, place: place, task: task_id, cause: 'VM_DEAD'},
           ts, user_id, task_id, 'LOST', NULL, NULL, NULL
    FROM (SELECT *, unnest(lost_task_ids) AS task_id, generate_subscripts(lost_task_ids, 1) AS place
          FROM vm_events WHERE kind = 'DEAD')
"""

USAGE_HISTORY_WITH_LOSSES = f"""
SELECT record.cause, record.n AS seq, record.task AS task_id, resource, user_id, ts, usage
FROM ({running_demand(_EVENTS_AND_LOSSES)}) samples(record)
"""

_LOADED_BY_DAY = """
    SELECT * FROM loads JOIN task_events USING (user_id) WHERE logged_at::DATE <= load_day
"""

USAGE_HISTORY_INCREMENTAL = f"""
WITH loads AS (SELECT DISTINCT logged_at::DATE AS load_day, user_id FROM task_events)
SELECT load_day, user_id, count(seq) AS n_samples,
       count(seq) FILTER (opens) - count(seq) FILTER (NOT opens) AS open_tasks,
       {expand_per_resource("coalesce(sum(step_$r), 0)::BIGINT AS $r")}
FROM loads
LEFT JOIN ({effective_task_events(_LOADED_BY_DAY, "load_day, user_id")}) USING (load_day, user_id)
GROUP BY load_day, user_id
"""

IS_HISTORY_FILE = (
    r"regexp_full_match(file_name, '(cpu|ram|disk)_[0-9]{1,18}_history\.txt')"
)
_IS_VALID_LINE = (
    r"regexp_full_match(line, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?"
    r";-?\d+(\.\d+)?([eE][-+]?\d+)?') AND NOT starts_with(line, '0000')"
)
_NAMED_USER_FILE_PATTERN = r"(?s)(cpu|ram|disk)_(.+)_history\.txt"


def _parsed_lines_sql(file_filter: str) -> str:
    return rf"""
    WITH lines AS (
        SELECT file_name, unnest(regexp_split_to_array(content, '\r?\n')) AS line
        FROM history_files WHERE {file_filter}
    ),
    fields AS (SELECT *, split_part(line, ';', 1) AS stamp FROM lines WHERE line <> ''),
    typed AS (
        SELECT file_name, line, try_cast(split_part(line, ';', 2) AS DOUBLE) AS usage,
               try_cast(CASE length(stamp) WHEN 16 THEN stamp || ':00' ELSE left(stamp, 26) END
                        AS TIMESTAMP) AS ts
        FROM fields
    )
    SELECT *, coalesce({_IS_VALID_LINE} AND ts IS NOT NULL AND isfinite(usage), false) AS is_valid
    FROM typed
    """


HISTORY_LINES = _parsed_lines_sql(IS_HISTORY_FILE)
_IS_NAMED_USER_FILE = f"regexp_full_match(file_name, '{_NAMED_USER_FILE_PATTERN}')"

NAMED_USER_HISTORY_IMPORT = f"""
SELECT regexp_extract(file_name, '{_NAMED_USER_FILE_PATTERN}', 2) AS user_name,
       split_part(file_name, '_', 1) AS resource,
       count(*) FILTER (is_valid) AS n_samples, count(*) FILTER (NOT is_valid) AS n_bad,
       min(ts) FILTER (is_valid) AS first_ts, max(ts) FILTER (is_valid) AS last_ts,
       last(usage ORDER BY ts, usage) FILTER (is_valid) AS last_usage
FROM history_files LEFT JOIN ({_parsed_lines_sql(_IS_NAMED_USER_FILE)}) USING (file_name)
WHERE {_IS_NAMED_USER_FILE} GROUP BY file_name
"""

HISTORY_FILE_INGEST = f"""
SELECT split_part(file_name, '_', 2)::BIGINT AS user_id, split_part(file_name, '_', 1) AS resource,
       ts, usage
FROM ({HISTORY_LINES}) WHERE is_valid
"""

HISTORY_FILE_EXPORT = f"""
SELECT user_id, resource,
       row_number() OVER (PARTITION BY user_id, resource ORDER BY ts DESC, seq DESC) AS line_no,
       CASE WHEN ts = date_trunc('minute', ts) THEN strftime(ts, '%Y-%m-%dT%H:%M')
            WHEN ts = date_trunc('second', ts) THEN strftime(ts, '%Y-%m-%dT%H:%M:%S')
            WHEN ts = date_trunc('millisecond', ts) THEN strftime(ts, '%Y-%m-%dT%H:%M:%S.%g')
            ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') END AS time_text,
       usage
FROM ({CLEAN_SAMPLES}) WHERE resource IN ('cpu', 'ram', 'disk')
"""

HISTORY_BACKFILL_MERGE = f"""
SELECT user_id, resource, ts, usage, 'STORED' AS origin, seq FROM ({CLEAN_SAMPLES})
UNION ALL
SELECT DISTINCT user_id, resource, ts, usage, 'IMPORTED', NULL
FROM ({HISTORY_FILE_INGEST}) ANTI JOIN ({CLEAN_SAMPLES}) USING (user_id, resource, ts)
"""

LIVE_VM_COUNTS = """
WITH changes AS (
    FROM (SELECT DISTINCT seq, user_id, vm_id, ts, kind FROM vm_events
          WHERE kind IN ('CREATED', 'DEAD'))
    QUALIFY kind <> lag(kind, 1, 'DEAD') OVER (PARTITION BY user_id, vm_id ORDER BY ts, seq)
)
SELECT seq, user_id, vm_id, ts,
       (sum(CASE kind WHEN 'CREATED' THEN 1 ELSE -1 END)
            OVER (PARTITION BY user_id ORDER BY ts, seq))::BIGINT AS live_vms
FROM changes
"""
