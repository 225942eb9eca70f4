"""DuckDB SQL fragments shared by the ``*_sql`` modules, written for clarity rather than speed."""


def expand_per_resource(template: str, separator: str = ", ") -> str:
    """Substitute cpu, ram and disk for ``$r`` in the template and join the results."""
    return separator.join(
        template.replace("$r", resource) for resource in ("cpu", "ram", "disk")
    )


def argmax_resource(template: str) -> str:
    """Return SQL for the resource with the largest non-null value; ties prefer cpu, then ram."""
    return f"""CASE greatest({expand_per_resource(template)}) {expand_per_resource(f"WHEN {template} THEN '$r'", " ")} END"""


def case_by_resource(resource_col: str, template: str) -> str:
    return f"""CASE {resource_col} {expand_per_resource(f"WHEN '$r' THEN {template}", " ")} END"""


def ratio(amount: str, capacity: str) -> str:
    return f"CASE WHEN {capacity} > 0 THEN ({amount})::DOUBLE / {capacity} END"


def any_ratio(amount: str, capacity: str, comparison: str) -> str:
    return f"coalesce({expand_per_resource(f'{ratio(amount, capacity)} {comparison}::DOUBLE', ' OR ')}, false)"


def importance(demand: str, free: str) -> str:
    return f"CASE WHEN {free} = 0 THEN 1.7976931348623157e308 ELSE {demand}::DOUBLE / {free} END"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def lost_task_ids(vm_id: str) -> str:
    task_ids_sql = (
        f"SELECT list(task_id ORDER BY task_id) FROM tasks t WHERE t.vm_id = {vm_id}"
    )
    return f"coalesce(({task_ids_sql}), []::BIGINT[])"


RESOURCE_NAMES = "(VALUES ('cpu'), ('ram'), ('disk')) names(resource)"
UTILISATION = ratio("$r - free_$r", "$r")
OVERLOADED = any_ratio("$r - free_$r", "$r", "> 0.9")
UNDERLOADED = any_ratio("$r - free_$r", "$r", "< 0.7")
IN_USE = f"({expand_per_resource('free_$r <> $r', ' OR ')})"
DERIVED_STATE = f"""
    CASE WHEN state NOT IN ('ACTIVE', 'IDLE') THEN state WHEN {IN_USE} THEN 'ACTIVE' ELSE 'IDLE' END
"""
VALID_AMOUNTS = "coalesce(cpu >= 0 AND ram >= 0 AND disk >= 0, false)"
ON_TIME = "logged_at <= ts + INTERVAL 1 HOUR"

DISTINCT_REQUESTS = "SELECT DISTINCT * FROM vm_requests"
CLEAN_SAMPLES = "SELECT DISTINCT * FROM usage_samples WHERE isfinite(usage)"
REPORTED_HOSTS = "SELECT host_id FROM failure_reports WHERE host_id IS NOT NULL"
REPORTED_VMS = "SELECT vm_id FROM failure_reports WHERE vm_id IS NOT NULL"
HOSTS_WITH_FAILURES = f"""
    SELECT * REPLACE (CASE WHEN host_id IN ({REPORTED_HOSTS}) THEN 'DEAD' ELSE state END AS state)
    FROM hosts
"""


def host_placement_sql(
    requests: str,
    key: str,
    hosts: str = "FROM hosts",
    load: str = "q.$r",
    allowed: str = "true",
) -> str:
    """Return SQL that places ``requests`` by evaluating every host.

    The query adds ``status``, ``host_id`` and ``host_state`` to each request.
    """
    return f"""
    WITH asked AS ({requests}),
    offered AS ({hosts}),
    pools AS (SELECT pool_id, {expand_per_resource("sum(free_$r) AS pool_$r")} FROM offered GROUP BY pool_id),
    weighed AS (
        SELECT *, {argmax_resource(importance("$r", "pool_$r"))} AS dominant
        FROM asked JOIN pools USING (pool_id) WHERE {VALID_AMOUNTS}
    ),
    candidates AS (
        SELECT q.{key}, h.host_id, h.state, {case_by_resource("dominant", "h.free_$r")} AS free,
               {any_ratio(load, "h.$r", ">= 0.9")} AS guarded
        FROM weighed q JOIN offered h USING (pool_id)
        WHERE h.state IN ('ACTIVE', 'IDLE') AND {expand_per_resource("h.free_$r >= q.$r", " AND ")}
          AND {allowed}
        QUALIFY h.state = min(h.state) OVER (PARTITION BY q.{key})
    ),
    chosen AS (
        SELECT {key}, host_id, state AS host_state FROM candidates WHERE NOT guarded
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY free, host_id) = 1
    )
    SELECT *, CASE WHEN NOT {VALID_AMOUNTS} THEN 'INVALID'
                   WHEN host_id IS NOT NULL THEN 'PLACED'
                   WHEN {key} IN (SELECT {key} FROM candidates) THEN 'GUARDED'
                   ELSE 'NO_CAPACITY' END AS status
    FROM asked LEFT JOIN chosen USING ({key})
    """


def effective_task_events(
    events: str = "FROM task_events", partition_by: str = "user_id"
) -> str:
    """Return SQL for the events that open or close a task, with their signed demand deltas."""
    task_window = f"PARTITION BY {partition_by}, task_id ORDER BY ts, seq"
    return f"""
    WITH counted AS (
        SELECT DISTINCT *, kind = 'SUBMITTED' AS opens FROM ({events})
        WHERE kind IN ('FINISHED', 'REJECTED', 'LOST')
           OR kind = 'SUBMITTED' AND {expand_per_resource("$r IS NOT NULL", " AND ")}
    ),
    effective AS (FROM counted QUALIFY opens <> lag(opens, 1, false) OVER ({task_window}))
    SELECT *, {expand_per_resource("CASE WHEN opens THEN $r ELSE -lag($r) OVER task END AS step_$r")},
           lead(kind) OVER task AS next_kind, lead(ts) OVER task AS next_ts
    FROM effective WINDOW task AS ({task_window})
    """


def running_demand(events: str = "FROM task_events") -> str:
    return f"""
    SELECT seq, resource, user_id, ts,
           (sum({case_by_resource("resource", "step_$r")})
                OVER (PARTITION BY user_id, resource ORDER BY ts, seq))::DOUBLE AS usage
    FROM ({effective_task_events(events)}), {RESOURCE_NAMES}
    """


def running_host_load(events: str = "FROM host_events") -> str:
    """Return SQL for valid events on known hosts, with host capacity and load after each event."""
    load_delta = "CASE kind WHEN 'ALLOCATE' THEN e.$r ELSE -e.$r END"
    return f"""
    SELECT seq, ts, kind, host_id, pool_id, {expand_per_resource("h.$r")},
           {expand_per_resource(f"sum({load_delta}) OVER (PARTITION BY host_id ORDER BY ts, seq) AS load_$r")}
    FROM (SELECT DISTINCT * FROM ({events})) e JOIN hosts h USING (host_id)
    WHERE kind IN ('ALLOCATE', 'FREE') AND {expand_per_resource("e.$r IS NOT NULL", " AND ")}
    """


def replayed_changes(entity: str, table: str, on_insert: str, on_update: str) -> str:
    """Return SQL that replays each key's changes in order and selects those that take effect."""
    key = f"{entity}_id"
    return f"""
    WITH RECURSIVE numbered AS (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY change_seq) AS n
        FROM (SELECT DISTINCT * FROM inventory_changes)
        WHERE entity = '{entity}' AND {key} IS NOT NULL AND (
            op = 'DELETE' OR pool_id IS NOT NULL AND {expand_per_resource("$r IS NOT NULL", " AND ")}
            AND {on_insert} AND (op = 'INSERT' OR op = 'UPDATE' AND {on_update}))
    ),
    replay(id, n, present, applied) AS (
        SELECT DISTINCT {key}, 0::BIGINT, {key} IN (SELECT {key} FROM {table}), false FROM numbered
        UNION ALL
        SELECT r.id, c.n, CASE op WHEN 'INSERT' THEN true WHEN 'DELETE' THEN false ELSE present END,
               CASE op WHEN 'INSERT' THEN NOT present ELSE present END
        FROM replay r JOIN numbered c ON c.{key} = r.id AND c.n = r.n + 1
    )
    SELECT c.* FROM numbered c JOIN replay r ON c.{key} = r.id AND c.n = r.n WHERE applied
    """


def merged_machines(
    entity: str, table: str, columns: str, new_state: str, on_insert: str
) -> str:
    key = f"{entity}_id"
    on_update = (
        f"state IS NOT NULL AND {expand_per_resource('free_$r IS NOT NULL', ' AND ')}"
    )
    return f"""
    WITH latest AS (
        SELECT * REPLACE (
            CASE op WHEN 'INSERT' THEN '{new_state}' ELSE state END AS state,
            {expand_per_resource("CASE op WHEN 'INSERT' THEN $r ELSE free_$r END AS free_$r")})
        FROM ({replayed_changes(entity, table, on_insert, on_update)})
        QUALIFY change_seq = max(change_seq) OVER (PARTITION BY {key})
    )
    SELECT {columns}, change_seq AS last_change_seq FROM latest WHERE op <> 'DELETE'
    UNION ALL
    SELECT {columns}, NULL FROM {table} WHERE {key} NOT IN (SELECT {key} FROM latest)
    """
