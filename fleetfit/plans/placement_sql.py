"""DuckDB SQL equivalents of the placement jobs."""

from fleetfit.plans.shared_sql import (
    HOSTS_WITH_FAILURES,
    IN_USE,
    DISTINCT_REQUESTS,
    CLEAN_SAMPLES,
    VALID_AMOUNTS,
    any_ratio,
    argmax_resource,
    importance,
    host_placement_sql,
    expand_per_resource,
)


def _truncate_to_bigint(expr: str) -> str:
    clamped_expr = f"trunc(greatest(least({expr}, 1e19), -1e19))::HUGEINT"
    return f"greatest(least({clamped_expr}, {2**63 - 1}), {-(2**63)})::BIGINT"


_HAS_CAPACITY = expand_per_resource("h.free_$r >= q.$r", " AND ")
_EXCEEDS_GUARD = any_ratio("q.$r", "h.$r", ">= 0.9")

REQUEST_DOMINANT_RESOURCE = f"""
WITH pools AS (SELECT pool_id, {expand_per_resource("sum(free_$r) AS pool_$r")} FROM hosts GROUP BY pool_id),
weighed AS (
    SELECT request_id, {expand_per_resource(f"{importance('$r', 'pool_$r')} AS importance_$r")}
    FROM ({DISTINCT_REQUESTS}) q LEFT JOIN pools ON pools.pool_id = q.pool_id AND {VALID_AMOUNTS}
)
SELECT *, {argmax_resource("importance_$r")} AS dominant FROM weighed
"""

HOST_CANDIDATES = f"""
SELECT request_id, host_id, (state = 'IDLE')::BIGINT AS tier, {_EXCEEDS_GUARD} AS guarded
FROM ({DISTINCT_REQUESTS} WHERE {VALID_AMOUNTS}) q JOIN hosts h USING (pool_id)
WHERE state IN ('ACTIVE', 'IDLE') AND {_HAS_CAPACITY}
"""

VM_PLACEMENT = f"""
SELECT request_id, pool_id, user_id, status, host_id, host_state
FROM ({host_placement_sql(DISTINCT_REQUESTS, "request_id")})
"""

VM_ATTACHMENT = f"""
SELECT vm_id, user_id, host_id, CASE WHEN up THEN 'ATTACHED' ELSE 'HOST_DOWN' END AS outcome,
       CASE WHEN up AND {IN_USE} THEN 'ACTIVE' WHEN up THEN 'IDLE' ELSE 'CREATED' END AS state
FROM vms
LEFT JOIN (SELECT host_id, state <> 'DEAD' AS up FROM ({HOSTS_WITH_FAILURES})) USING (host_id)
WHERE vms.state = 'CREATED'
"""

VM_PLACEMENT_PROJECTED = f"""
SELECT request_id, p.status, p.host_id,
       p.status <> s.status OR p.host_id IS DISTINCT FROM s.host_id AS changed
FROM ({host_placement_sql(DISTINCT_REQUESTS, "request_id", load="h.$r - h.free_$r + q.$r")}) p
JOIN ({VM_PLACEMENT}) s USING (request_id)
"""

POOL_HEADROOM = f"""
WITH sizes AS (
    SELECT pool_id, cpu, ram, disk, count(*) AS n_requests FROM ({DISTINCT_REQUESTS})
    WHERE {VALID_AMOUNTS} AND greatest(cpu, ram, disk) > 0 GROUP BY ALL
),
offers AS (
    SELECT q.*, h.state, least({expand_per_resource("h.free_$r // nullif(q.$r, 0)")}) AS slots
    FROM sizes q LEFT JOIN hosts h ON h.pool_id = q.pool_id AND {_HAS_CAPACITY} AND NOT {_EXCEEDS_GUARD}
)
SELECT pool_id, cpu, ram, disk, n_requests,
       coalesce(sum(slots) FILTER (state = 'ACTIVE'), 0)::BIGINT AS active_slots,
       coalesce(sum(slots) FILTER (state = 'IDLE'), 0)::BIGINT AS idle_slots
FROM offers GROUP BY pool_id, cpu, ram, disk, n_requests
"""

_SERIES_ASOF_JOIN = """
    ASOF LEFT JOIN (FROM series WHERE resource = '$r') s_$r
      ON s_$r.user_id = q.user_id AND s_$r.ts < q.ts
"""

REQUEST_CONTEXT = f"""
WITH series AS (
    SELECT user_id, resource, ts, arg_max(usage, seq) AS usage,
           sum(count(*)) OVER (PARTITION BY user_id, resource ORDER BY ts) AS n
    FROM ({CLEAN_SAMPLES}) GROUP BY user_id, resource, ts
),
spells AS (
    SELECT user_id, kind, ts,
           lead(ts, 1, 'infinity') OVER (PARTITION BY user_id, vm_id ORDER BY ts, seq) AS next_ts
    FROM vm_events WHERE kind IN ('CREATED', 'DEAD')
)
SELECT request_id, q.user_id, q.ts, {expand_per_resource("s_$r.usage AS value_$r")},
       {expand_per_resource("coalesce(s_$r.n, 0)::BIGINT AS n_samples_$r")},
       (SELECT count(*) FROM spells v
        WHERE v.user_id = q.user_id AND kind = 'CREATED' AND v.ts < q.ts AND q.ts <= next_ts
       ) AS live_vms
FROM ({DISTINCT_REQUESTS}) q {expand_per_resource(_SERIES_ASOF_JOIN, " ")}
"""

_FORECAST_PER_VM = f"({_truncate_to_bigint('value_$r')} // live_vms)"
_ADJUSTED_AMOUNT = f"""
    CASE WHEN NOT {VALID_AMOUNTS} THEN NULL
         WHEN live_vms = 0 OR value_$r IS NULL OR {_FORECAST_PER_VM} = 0 THEN $r
         ELSE {_truncate_to_bigint(f"abs(0.2::DOUBLE * {_FORECAST_PER_VM} + 0.8::DOUBLE * $r)")} END
"""

RIGHT_SIZE_REQUESTS = f"""
SELECT request_id, live_vms, {expand_per_resource("value_$r AS forecast_$r")},
       {expand_per_resource(f"{_ADJUSTED_AMOUNT} AS adjusted_$r")}
FROM ({REQUEST_CONTEXT}) JOIN ({DISTINCT_REQUESTS}) USING (request_id)
"""

RIGHT_SIZED_PLACEMENTS = host_placement_sql(
    f"""
    SELECT request_id, pool_id, user_id, live_vms, {expand_per_resource("adjusted_$r AS $r")}
    FROM ({RIGHT_SIZE_REQUESTS}) JOIN ({DISTINCT_REQUESTS}) USING (request_id)
    """,
    "request_id",
)

RIGHT_SIZING_EFFECT = f"""
SELECT q.pool_id, count(*) AS n_requests,
       count(*) FILTER ({expand_per_resource("a.$r <> q.$r", " OR ")}) AS n_changed,
       {expand_per_resource("sum(q.$r)::BIGINT AS requested_$r")}, {expand_per_resource("sum(a.$r)::BIGINT AS adjusted_$r")},
       count(*) FILTER (b.status = 'PLACED') AS placed_before,
       count(*) FILTER (a.status = 'PLACED') AS placed_after,
       count(*) FILTER (b.status = 'PLACED' AND a.status <> 'PLACED') AS newly_unplaced
FROM ({DISTINCT_REQUESTS} WHERE {VALID_AMOUNTS}) q
JOIN ({VM_PLACEMENT}) b USING (request_id) JOIN ({RIGHT_SIZED_PLACEMENTS}) a USING (request_id)
GROUP BY q.pool_id
"""
