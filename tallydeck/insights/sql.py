"""Reference DuckDB SQL for the drill-down reports, used by the tests to validate the Spark code. Not built to scale."""

from tallydeck.dashboard.sql import (
    HOURLY_SERVICE_BOARD_SQL,
    METERED_REQUESTS_SQL,
    PARAM_NAMES_SQL,
)
from tallydeck.sources.schemas import ENTITIES

DATED_REQUESTS_SQL = """
SELECT *, date_trunc('hour', created_at) AS hour, created_at::DATE AS day, date_trunc('week', created_at)::DATE AS week
FROM requests_logs WHERE created_at IS NOT NULL
"""

VISITOR_REQUESTS_SQL = (
    f"SELECT DISTINCT * FROM ({DATED_REQUESTS_SQL}) WHERE hashed_ip IS NOT NULL"
)

ROUTE_DAILY_HEALTH_SQL = f"""
WITH routes AS (
    SELECT day, array_to_string([if(s SIMILAR TO '[0-9]+', ':id', s) FOR s IN string_split(path, '/')], '/') AS route,
           count(*) AS requests, count(DISTINCT hashed_ip) AS visitors,
           100 * count(*) FILTER (status >= 400) / count(*) AS error_pct,
           list(process_time ORDER BY process_time) FILTER (process_time IS NOT NULL) AS ms
    FROM ({DATED_REQUESTS_SQL}) GROUP BY ALL)
SELECT * EXCLUDE (ms), ms[ceil(50 * len(ms) / 100)::INT] AS p50_ms, ms[ceil(95 * len(ms) / 100)::INT] AS p95_ms
FROM routes
"""

TRAFFIC_CUBE_SQL = f"""
SELECT grouping(api_version, method, status)::INT AS level, api_version, method, status, count(*) AS requests,
       count(DISTINCT hashed_ip) AS visitors, avg(process_time) AS mean_ms
FROM ({METERED_REQUESTS_SQL}) GROUP BY CUBE (api_version, method, status) HAVING count(*) > 0
"""

ERROR_INCIDENTS_SQL = f"""
WITH dated AS ({DATED_REQUESTS_SQL}),
     bad AS (SELECT hour, 100 * count(*) FILTER (status >= 400) / count(*) AS pct FROM dated
             GROUP BY hour HAVING pct >= 30),
     numbered AS (SELECT *, hour - to_hours(row_number() OVER (ORDER BY hour)) AS incident FROM bad)
SELECT min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, count(*) AS requests,
       count(*) FILTER (status >= 400) AS errors, max(pct) AS peak_error_pct,
       count(DISTINCT hashed_ip) FILTER (status >= 400) AS visitors_hit
FROM dated JOIN numbered USING (hour) GROUP BY incident
"""

TRAILING_SERVICE_LEVELS_SQL = f"""
WITH dated AS ({DATED_REQUESTS_SQL})
SELECT ends.hour, count(*) AS requests, count(DISTINCT hashed_ip) AS visitors,
       100 * count(*) FILTER (status >= 400) / count(*) AS error_pct,
       100 * count(*) FILTER (process_time < 200) / count(*) AS under_200ms_pct
FROM (SELECT DISTINCT hour FROM dated) ends JOIN dated ON dated.hour BETWEEN ends.hour - INTERVAL 23 HOUR AND ends.hour
GROUP BY ALL
"""

HOURLY_TRAFFIC_ANOMALIES_SQL = f"""
SELECT hour, requests, median(requests) OVER (PARTITION BY isodow(hour), hour(hour)) AS usual,
       CASE WHEN requests > 3 * usual THEN 'spike' WHEN 3 * requests < usual THEN 'drop' END AS kind
FROM ({HOURLY_SERVICE_BOARD_SQL}) QUALIFY kind IS NOT NULL
"""

LOG_QUALITY_DAILY_SQL = """
SELECT created_at::DATE AS day, count(*) AS total, count(*) - count(DISTINCT id) AS repeats,
       count(*) - count(hashed_ip) AS no_ip, count(*) - count(status) AS no_status,
       count(*) - count(process_time) AS no_process_time,
       count(*) FILTER (coalesce(ratelimit_limit, -1) < 0) AS unmetered,
       count(*) FILTER (ratelimit_limit >= 0 AND ratelimit_used < 0) AS uncounted,
       count(*) FILTER (loaded_at > created_at + INTERVAL 1 HOUR) AS late,
       max(epoch_us(loaded_at) - epoch_us(created_at)) / 1e6 AS max_delay_seconds
FROM requests_logs GROUP BY ALL
"""

LOG_SETTLING_SQL = f"""
WITH tried AS (SELECT *, unnest([0, 5, 15, 30, 60, 120, 360, 1440, 10080]) AS wait_minutes
               FROM ({DATED_REQUESTS_SQL}) WHERE loaded_at IS NOT NULL),
     judged AS (SELECT *, loaded_at > hour + to_minutes(60 + wait_minutes) AS is_missing FROM tried)
SELECT wait_minutes, count(*) FILTER (is_missing) AS rows_missing, 100 - 100 * rows_missing / count(*) AS rows_pct,
       100 - 100 * count(DISTINCT hour) FILTER (is_missing) / count(DISTINCT hour) AS hours_pct
FROM judged GROUP BY wait_minutes
"""

DUPLICATE_KEYS_SQL = """
SELECT table_name, key_value, count(*) AS copies
FROM (SELECT 'requests_logs', id::VARCHAR FROM requests_logs
      UNION ALL SELECT 'web_sessions', session_id::VARCHAR FROM web_sessions
      UNION ALL SELECT 'rate_buckets', key FROM rate_buckets
      UNION ALL SELECT 'geo_data', city FROM geo_data) AS keyed(table_name, key_value)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

API_KEY_USAGE_SQL = f"""
SELECT key, count(id) AS requests, count(*) FILTER (status = 429) AS throttled, count(DISTINCT hashed_ip) AS visitors,
       max(ratelimit_used) AS peak_used, max(created_at) AS last_seen, count(bucket_id) AS bucket_count,
       max(request_limit) AS request_limit
FROM ({METERED_REQUESTS_SQL} UNION ALL BY NAME FROM rate_buckets) WHERE key IS NOT NULL GROUP BY ALL
"""

API_VERSION_ADOPTION_SQL = f"""
WITH weekly AS (FROM ({DATED_REQUESTS_SQL}) WHERE ratelimit_limit >= 0 AND key <> '' AND api_version IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY key, week ORDER BY created_at DESC, id DESC) = 1),
     paired AS (SELECT *, lag(api_version) OVER (PARTITION BY key ORDER BY week) AS earlier FROM weekly)
SELECT week AS week_start, api_version, count(*) AS key_count, count(*) - count(earlier) AS first_seen,
       count(*) FILTER (earlier <> api_version) AS switched
FROM paired GROUP BY ALL
"""

CLIENT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE
    uses AS MATERIALIZED (SELECT DISTINCT hashed_ip, key FROM requests_logs WHERE hashed_ip IS NOT NULL AND key <> ''),
    links AS MATERIALIZED (SELECT DISTINCT a.key AS here, b.key AS there FROM uses a JOIN uses b USING (hashed_ip)),
    reach(key, other) AS (FROM links UNION SELECT key, there FROM reach JOIN links ON other = here),
    grouped AS (FROM uses JOIN (SELECT key, min(other) AS label FROM reach GROUP BY ALL) USING (key))
SELECT DISTINCT hashed_ip, min(hashed_ip) OVER client AS group_ip, count(DISTINCT hashed_ip) OVER client AS group_ips,
       count(DISTINCT key) OVER client AS group_keys
FROM grouped WINDOW client AS (PARTITION BY label)
"""

ACTIVE_VISITORS_ROLLING_SQL = f"""
WITH seen AS (SELECT DISTINCT hashed_ip, day AS seen_on, min(day) OVER (PARTITION BY hashed_ip) AS first_day
              FROM ({VISITOR_REQUESTS_SQL}))
SELECT day, count(DISTINCT hashed_ip) FILTER (seen_on = day) AS visitors_1d,
       count(DISTINCT hashed_ip) FILTER (seen_on > day - 7) AS visitors_7d,
       count(DISTINCT hashed_ip) FILTER (seen_on > day - 28) AS visitors_28d,
       count(DISTINCT hashed_ip) FILTER (first_day = day) AS new_visitors,
       count(DISTINCT hashed_ip) AS visitors_ever
FROM (SELECT DISTINCT seen_on AS day FROM seen) JOIN seen ON seen_on <= day GROUP BY ALL
"""

VISITOR_RETENTION_WEEKLY_SQL = f"""
WITH requests AS ({VISITOR_REQUESTS_SQL}),
     cohorts AS (SELECT hashed_ip, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS members
                 FROM requests GROUP BY hashed_ip)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT hashed_ip) AS visitors,
       100 * count(DISTINCT hashed_ip) / max(members) AS retained_pct
FROM requests JOIN cohorts USING (hashed_ip) GROUP BY ALL
"""

TOP_VISITORS_DAILY_SQL = f"""
WITH counts AS (SELECT day, hashed_ip, count(*) AS requests, count(*) FILTER (status = 429) AS throttled,
                       100 * count(*) / sum(count(*)) OVER (PARTITION BY day) AS share_pct
                FROM ({DATED_REQUESTS_SQL}) GROUP BY day, hashed_ip)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY requests DESC, hashed_ip))::INT AS position, * EXCLUDE (day)
FROM counts WHERE hashed_ip IS NOT NULL QUALIFY position <= 10
"""

VISITOR_VISITS_SQL = f"""
WITH marked AS (SELECT *, created_at >= lag(created_at) OVER (PARTITION BY hashed_ip ORDER BY created_at, id)
                                        + INTERVAL 30 MINUTE AS opens
                FROM ({VISITOR_REQUESTS_SQL})),
     numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hashed_ip ORDER BY created_at, id) AS visit
                  FROM marked)
SELECT hashed_ip, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS requests,
       count(*) FILTER (status >= 400) AS errors, first(path ORDER BY created_at, id) AS entry_path
FROM numbered GROUP BY hashed_ip, visit
"""

VISITOR_PEAK_RATE_SQL = f"""
WITH rates AS (SELECT *, count(*) OVER (PARTITION BY hashed_ip ORDER BY epoch_us(created_at)
                                        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
               FROM ({VISITOR_REQUESTS_SQL}))
SELECT hashed_ip, count(*) AS requests, max(rate) AS peak_rate,
       first(created_at ORDER BY rate DESC, created_at) AS peak_at
FROM rates GROUP BY ALL
"""

RATELIMIT_WHAT_IF_SQL = f"""
WITH queued AS (SELECT hashed_ip, row_number() OVER (PARTITION BY hashed_ip, date_trunc('minute', created_at)) AS place
                FROM ({VISITOR_REQUESTS_SQL}) WHERE ratelimit_limit >= 0),
     tried AS (SELECT *, unnest([5, 10, 20, 30, 60, 100, 200, 500, 1000]) AS limit_per_minute FROM queued)
SELECT limit_per_minute, count(*) FILTER (place > limit_per_minute) AS refused, 100 * refused / count(*) AS refused_pct,
       count(DISTINCT hashed_ip) FILTER (place > limit_per_minute) AS visitors_hit
FROM tried GROUP BY limit_per_minute
"""

THROTTLE_EPISODES_SQL = f"""
WITH numbered AS (SELECT *, count(*) FILTER (status IS DISTINCT FROM 429) OVER visitor AS episode,
                         lead(created_at) OVER visitor AS next_at
                  FROM ({VISITOR_REQUESTS_SQL}) WHERE ratelimit_limit >= 0
                  WINDOW visitor AS (PARTITION BY hashed_ip ORDER BY created_at, id))
SELECT first(id ORDER BY created_at, id) AS first_id, hashed_ip, min(created_at) AS started_at,
       max(created_at) AS ended_at, count(*) AS refused, last(next_at ORDER BY created_at, id) AS recovered_at
FROM numbered WHERE status = 429 GROUP BY hashed_ip, episode
"""

TASK_RUN_TRAFFIC_SQL = """
SELECT tache.id, count(created_at) AS requests, count(*) FILTER (status >= 400) AS errors,
       count(*) FILTER (process_time >= 200) AS slow
FROM tache LEFT JOIN requests_logs ON created_at >= debut AND created_at < fin
WHERE debut IS NOT NULL AND fin IS NOT NULL GROUP BY ALL
"""

TASK_CONCURRENCY_DAILY_SQL = """
WITH covered AS (SELECT debut, fin, unnest(range(debut::DATE::TIMESTAMP, fin, INTERVAL 1 DAY)) AS midnight
                 FROM tache WHERE fin > debut),
     pieces AS (SELECT midnight, greatest(debut, midnight) AS since, least(fin, midnight + INTERVAL 1 DAY) AS upto
                FROM covered),
     moments AS (SELECT DISTINCT midnight, unnest([since, upto]) AS moment FROM pieces),
     levels AS (SELECT *, (SELECT count(*) FROM pieces p WHERE p.midnight = m.midnight) AS runs,
                       (SELECT count(*) FROM pieces p
                        WHERE p.midnight = m.midnight AND since <= moment AND moment < upto) AS active,
                       epoch_us(lead(moment) OVER (PARTITION BY midnight ORDER BY moment)) - epoch_us(moment) AS lasts
                FROM moments m)
SELECT midnight::DATE AS day, max(runs) AS active_runs, max(active) AS peak_runs,
       first(moment ORDER BY active DESC, moment) AS peak_at, sum(lasts) FILTER (active > 0) / 1e6 AS busy_seconds
FROM levels GROUP BY ALL
"""

TASK_FAULTS_DAILY_SQL = f"""
SELECT coalesce(debut, fin)::DATE AS day, count(*) AS runs, count(*) - count(debut) AS never_started,
       count(*) - count(fin) AS never_ended, count(*) FILTER (fin <= debut) AS no_duration,
       count(*) FILTER ({" OR ".join(f"fin_{e} < debut_{e}" for e in ENTITIES)}) AS shrinking,
       count(fin - debut) FILTER ({" OR ".join(f"(fin_{e} = debut_{e}) IS NULL" for e in ENTITIES)}) AS uncounted
FROM tache GROUP BY ALL
"""

FEED_DUE_TIMES_SQL = """
SELECT feed_name, interval_minutes, max(refreshed_at) AS last_refreshed,
       max(refreshed_at) + to_minutes(interval_minutes) AS due_since,
       coalesce(max(refreshed_at) + to_minutes(interval_minutes) <= TIMESTAMP '2025-03-30 09:00:00', true) AS is_due
FROM feed_intervals LEFT JOIN feed_times USING (feed_name) GROUP BY feed_name, interval_minutes
"""

STALE_FEEDS_SQL = rf"""
SELECT feed_name, interval_minutes, last_refreshed,
       CASE WHEN NOT regexp_full_match(feed_name, '[^\W\d]\w*') THEN 'invalid' WHEN is_due THEN 'due'
            ELSE 'fresh' END AS state
FROM ({FEED_DUE_TIMES_SQL})
"""

REFRESH_GAPS_SQL = """
WITH times AS (SELECT DISTINCT feed_name, epoch_us(refreshed_at) AS us FROM feed_times WHERE refreshed_at IS NOT NULL),
     gaps AS (SELECT *, (us - lag(us) OVER (PARTITION BY feed_name ORDER BY us)) / 1e6 AS gap FROM times)
SELECT feed_name, count(us) AS refreshes, avg(gap) AS mean_gap_seconds, max(gap) AS max_gap_seconds,
       count(*) FILTER (gap > 60 * interval_minutes::BIGINT) AS late_gaps
FROM feed_intervals LEFT JOIN gaps USING (feed_name) GROUP BY ALL
"""

DISTINCT_BY_PERIOD_SQL = f"""
SELECT grain, period_start, count(id) AS requests, count(DISTINCT hashed_ip) AS visitors,
       count(DISTINCT key) FILTER (ratelimit_limit >= 0) AS keys
FROM (SELECT unnest(['day', 'week']) AS grain, unnest([day, week]) AS period_start, * FROM ({DATED_REQUESTS_SQL})
      UNION ALL BY NAME SELECT 'all' AS grain, * FROM requests_logs
      UNION ALL BY NAME SELECT 'all' AS grain)
GROUP BY ALL
"""

HOURLY_SORTED_LATENCIES_SQL = f"""
SELECT hour, list(process_time ORDER BY process_time) AS ms FROM ({DATED_REQUESTS_SQL})
WHERE ratelimit_limit >= 0 AND process_time IS NOT NULL GROUP BY ALL
"""

ITEM_COUNTS_SQL = f"""
SELECT dimension, item, count(*) AS requests
FROM (SELECT unnest(['hashed_ip', 'path']) AS dimension, unnest([hashed_ip, path]) AS item FROM requests_logs
      UNION ALL SELECT 'param', param FROM ({PARAM_NAMES_SQL}))
WHERE item IS NOT NULL GROUP BY ALL
"""
