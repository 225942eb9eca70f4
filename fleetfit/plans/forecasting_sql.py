"""DuckDB reference queries for the forecasting jobs that do not need a trained model."""

from fleetfit.plans.shared_sql import CLEAN_SAMPLES

_RANKED_SAMPLES = f"""
    SELECT *, row_number() OVER (PARTITION BY user_id, resource ORDER BY ts DESC, seq DESC) AS age
    FROM ({CLEAN_SAMPLES})
"""

LAG_FEATURES = f"""
SELECT seq, user_id, resource, ts, usage AS label,
       {", ".join(f"lag(usage, {n}) OVER series AS lag_{n}" for n in range(1, 11))}
FROM ({_RANKED_SAMPLES}) WHERE age <= 1000
WINDOW series AS (PARTITION BY user_id, resource ORDER BY ts, seq)
QUALIFY row_number() OVER series > 10
"""

LATEST_FEATURES = f"""
SELECT user_id, resource, count(*) AS n_samples, max(ts) AS last_ts,
       {", ".join(f"max(usage) FILTER (age = {n}) AS lag_{n}" for n in range(1, 11))}
FROM ({_RANKED_SAMPLES}) GROUP BY user_id, resource
"""

FORECAST_ERROR = f"""
WITH errors AS (
    SELECT *, usage - lag(usage) OVER (PARTITION BY user_id, resource ORDER BY ts, seq) AS miss
    FROM ({CLEAN_SAMPLES}) QUALIFY miss IS NOT NULL
)
SELECT 'SERIES' AS scope, resource, user_id, count(*) AS n, sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY resource, user_id
UNION ALL
SELECT 'RESOURCE', resource, NULL, count(*), sqrt(avg(miss * miss)) FROM errors GROUP BY resource
"""
