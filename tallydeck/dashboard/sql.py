"""Reference DuckDB queries for the dashboard panels. Tests run them on the input tables to verify the Spark results."""

from tallydeck.functions.requests import WATCHED_STATUSES
from tallydeck.sources.schemas import ENTITIES

FINISHED_TASKS_SQL = "FROM tache WHERE fin - debut IS NOT NULL"

TASK_DURATION_DAILY_SQL = f"""
SELECT debut::DATE::TIMESTAMP AS Jour, avg(epoch_us(fin) - epoch_us(debut)) / 1e6 AS mean_seconds
FROM ({FINISHED_TASKS_SQL}) GROUP BY ALL
"""

TASK_VOLUME_DAILY_SQL = f"""
SELECT fin::DATE AS Date, count(*) AS runs, sum(requetes)::BIGINT AS calls FROM ({FINISHED_TASKS_SQL}) GROUP BY ALL
"""

TASK_ENTITY_DELTAS_DAILY_SQL = f"""
SELECT fin::DATE AS Date, {", ".join(f"sum(fin_{e}::BIGINT - debut_{e})::BIGINT AS {e.title()}" for e in ENTITIES)}
FROM ({FINISHED_TASKS_SQL}) GROUP BY ALL
"""

METERED_REQUESTS_SQL = "FROM requests_logs WHERE ratelimit_limit >= 0"

TRAFFIC_KPIS_SQL = f"""
WITH metered AS ({METERED_REQUESTS_SQL})
SELECT 1 AS id,
       (SELECT count(*) FROM requests_logs) AS total_requests,
       (SELECT count(*) FROM metered WHERE path = '/v1/status') AS status_requests,
       (SELECT count(DISTINCT hashed_ip) FROM requests_logs) AS unique_ips,
       (SELECT count(key) FROM metered) AS requests_with_key,
       (SELECT count(DISTINCT key) FROM metered) AS distinct_keys
"""

RATELIMIT_KPIS_SQL = """
SELECT 1 AS id,
       max(ratelimit_used) AS max_ratelimit_used,
       avg(ratelimit_used) FILTER (ratelimit_used >= 0) AS avg_ratelimit_used,
       max(ratelimit_limit) FILTER (ratelimit_limit >= 0) AS max_ratelimit_limit,
       (SELECT count(*) FROM rate_buckets) AS bucket_count
FROM requests_logs
"""

STATUS_BREAKDOWN_SQL = f"""
SELECT 1 AS id, {", ".join(f'count(*) FILTER (status = {status}) AS "{status}"' for status in WATCHED_STATUSES)}
FROM ({METERED_REQUESTS_SQL})
"""

REQUESTS_BY_API_VERSION_SQL = f"""
SELECT api_version AS Version, count(*) AS Total FROM ({METERED_REQUESTS_SQL}) GROUP BY ALL
"""

REQUESTS_BY_METHOD_SQL = f"SELECT method AS Method, count(*) AS Total FROM ({METERED_REQUESTS_SQL}) GROUP BY ALL"

HOURLY_MEASURES_SQL = """
SELECT date_trunc('hour', created_at) AS hour,
       count(*) AS requests,
       count(DISTINCT hashed_ip) AS visitors,
       count(*) FILTER (ratelimit_limit >= 0) AS metered,
       100 * count(*) FILTER (status >= 400) / count(*) AS error_pct,
       100 * count(*) FILTER (process_time < 200) / count(*) AS under_200ms_pct,
       avg(process_time) FILTER (ratelimit_limit >= 0) AS mean_ms,
       avg(ratelimit_used) FILTER (ratelimit_limit >= 0) AS mean_used
FROM requests_logs GROUP BY ALL
"""

HOURLY_ERROR_RATE_SQL = f"SELECT hour AS Hour, error_pct FROM ({HOURLY_MEASURES_SQL})"

HOURLY_UNDER_200MS_SQL = (
    f"SELECT hour AS Hour, under_200ms_pct FROM ({HOURLY_MEASURES_SQL})"
)

HOURLY_TRAFFIC_SQL = (
    f"SELECT hour AS Hour, requests, visitors FROM ({HOURLY_MEASURES_SQL})"
)

HOURLY_METERED_MEANS_SQL = f"SELECT hour AS Heure, mean_ms, mean_used FROM ({HOURLY_MEASURES_SQL}) WHERE metered > 0"

HOURLY_SERVICE_BOARD_SQL = f"""
WITH days AS (SELECT DISTINCT created_at::DATE AS day FROM requests_logs WHERE created_at IS NOT NULL),
     hours AS (SELECT day + to_hours(unnest(range(24))) AS hour FROM days)
SELECT hour, coalesce(requests, 0) AS requests, coalesce(visitors, 0) AS visitors, coalesce(metered, 0) AS metered,
       error_pct, under_200ms_pct, mean_ms, mean_used
FROM hours LEFT JOIN ({HOURLY_MEASURES_SQL}) USING (hour)
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT hour(created_at) AS hour, count(*) AS requests, count(DISTINCT hashed_ip) AS unique_ips
FROM ({METERED_REQUESTS_SQL}) GROUP BY ALL ORDER BY 1 NULLS LAST LIMIT 24
"""

LAST_24_HOURS_PROFILE_SQL = f"""
SELECT hour(created_at) AS hour, count(*) AS requests, count(DISTINCT hashed_ip) AS unique_ips
FROM ({METERED_REQUESTS_SQL})
WHERE created_at >= TIMESTAMP '2025-03-26 11:30:00' AND created_at < TIMESTAMP '2025-03-27 11:30:00'
GROUP BY ALL
"""

DAILY_STATUS_COUNTS_SQL = f"""
SELECT created_at::DATE::TIMESTAMP AS Jour, status, count(*) AS requests
FROM ({METERED_REQUESTS_SQL}) WHERE status IN {WATCHED_STATUSES} GROUP BY ALL
"""

PARAM_OBJECTS_SQL = """
SELECT *, CASE WHEN json_type(TRY_CAST(params AS JSON)) = 'OBJECT' THEN params END AS object FROM requests_logs
"""

PARAM_NAMES_SQL = f"SELECT created_at, unnest(list_distinct(json_keys(object))) AS param FROM ({PARAM_OBJECTS_SQL})"

TOP_PARAMS_SQL = f"""
SELECT param AS Param, count(*) AS Total FROM ({PARAM_NAMES_SQL}) GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""

PARAM_TOP_VALUES_SQL = f"""
WITH lists AS (SELECT json_keys(object) AS names, json_extract(object, '$.*') AS sent FROM ({PARAM_OBJECTS_SQL})),
     members AS (SELECT names, unnest(names) AS param, unnest(sent) AS value, generate_subscripts(names, 1) AS place
                 FROM lists),
     counts AS (SELECT param, value ->> '$' AS value, count(*) AS requests FROM members
                WHERE json_type(value) = 'VARCHAR' AND NOT list_contains(names[place + 1:], param) GROUP BY ALL)
SELECT param, (row_number() OVER (PARTITION BY param ORDER BY requests DESC, value))::INT AS position, value, requests,
       count(*) OVER (PARTITION BY param) AS distinct_values
FROM counts QUALIFY position <= 3
"""
