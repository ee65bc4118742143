"""DuckDB reference queries for the exact model inputs and ground truth, used by the tests to evaluate the models."""

HELD_OUT_HOURS_SQL = """
SELECT hour, count(id) AS actual
FROM range(TIMESTAMP '2025-03-24', TIMESTAMP '2025-03-31', INTERVAL 1 HOUR) AS week(hour)
LEFT JOIN requests_logs ON date_trunc('hour', created_at) = hour GROUP BY ALL
"""

HELD_OUT_REQUESTS_SQL = """
SELECT DISTINCT id, process_time >= 200 AS slow FROM requests_logs
WHERE created_at >= TIMESTAMP '2025-03-24' AND process_time IS NOT NULL
"""

RUN_WORK_SQL = """
SELECT id, (epoch_us(fin) - epoch_us(debut)) / 1e6 AS seconds, requetes, abs(fin_menus::BIGINT - debut_menus) AS menus
FROM tache WHERE fin > debut AND requetes IS NOT NULL AND menus IS NOT NULL ORDER BY id
"""

VISITOR_FEATURES_SQL = """
SELECT hashed_ip, log10(count(*)) AS log_requests, count(*) FILTER (status >= 400) / count(*) AS error_share,
       count(key) / count(*) AS keyed_share
FROM requests_logs WHERE hashed_ip IS NOT NULL GROUP BY ALL
"""

CLIENT_SIZES_SQL = """
SELECT kind, client, count(DISTINCT id) AS requests, count(DISTINCT hashed_ip) AS addresses
FROM (SELECT 'visitor' AS kind, hashed_ip AS client, * FROM requests_logs WHERE hashed_ip IS NOT NULL
      UNION ALL SELECT 'key', key, * FROM requests_logs WHERE key <> '')
GROUP BY ALL
"""
