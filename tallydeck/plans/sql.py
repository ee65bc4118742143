"""Reference DuckDB SQL for the batch jobs over the input tables. Tests compare the job results against it."""

from tallydeck.dashboard import sql as panels
from tallydeck.functions.requests import WATCHED_STATUSES
from tallydeck.places import sql as places

# One query per stored rollup, using the rollup's output column names.
STORED_ROLLUPS_SQL = {
    "v_gf_tache_duree_jour": f'SELECT Jour, mean_seconds AS "Durée" FROM ({panels.TASK_DURATION_DAILY_SQL})',
    "v_gf_tache_requetes_jour": f'SELECT Date, calls AS "Requêtes" FROM ({panels.TASK_VOLUME_DAILY_SQL})',
    "v_gf_tache_nb_jour": f'SELECT Date, runs AS "Tâches" FROM ({panels.TASK_VOLUME_DAILY_SQL})',
    "v_gf_tache_delta_jour": f"""
        SELECT * RENAME (Regions AS "Régions", Types_Restaurants AS "Types Restaurants", Categories AS "Catégories")
        FROM ({panels.TASK_ENTITY_DELTAS_DAILY_SQL})""",
    **{
        f"v_gf_{metric}": f"SELECT id, {metric} AS Total FROM ({panels.TRAFFIC_KPIS_SQL})"
        for metric in (
            "total_requests",
            "status_requests",
            "unique_ips",
            "requests_with_key",
            "distinct_keys",
        )
    },
    "v_gf_max_ratelimit_used": f"SELECT id, max_ratelimit_used AS Max FROM ({panels.RATELIMIT_KPIS_SQL})",
    "v_gf_avg_ratelimit_used": f"SELECT id, avg_ratelimit_used AS Moyenne FROM ({panels.RATELIMIT_KPIS_SQL})",
    "v_gf_max_ratelimit_limit": f"SELECT id, max_ratelimit_limit AS Max FROM ({panels.RATELIMIT_KPIS_SQL})",
    "v_gf_bucket_count": f"SELECT id, bucket_count AS Total FROM ({panels.RATELIMIT_KPIS_SQL})",
    **{
        f"v_gf_status_{status}": f'SELECT id, "{status}" AS Total FROM ({panels.STATUS_BREAKDOWN_SQL})'
        for status in (200, 404, 500, 503)
    },
    "v_gf_status_breakdown": panels.STATUS_BREAKDOWN_SQL,
    "v_gf_requests_by_api_version": panels.REQUESTS_BY_API_VERSION_SQL,
    "v_gf_requests_by_method": panels.REQUESTS_BY_METHOD_SQL,
    "v_gf_hourly_error_rate": f"""FROM ({panels.HOURLY_ERROR_RATE_SQL}) AS t(Hour, "Taux d'erreurs en %")""",
    "v_gf_hourly_requests": f'SELECT Hour AS Heure, requests AS "Requêtes" FROM ({panels.HOURLY_TRAFFIC_SQL})',
    "v_gf_hourly_ratelimit_used": f"""
        SELECT Heure, mean_used AS "Ratelimit Utilisée" FROM ({panels.HOURLY_METERED_MEANS_SQL})""",
    "v_gf_hourly_process_time": f'SELECT Heure, mean_ms AS "Process Time" FROM ({panels.HOURLY_METERED_MEANS_SQL})',
    "v_gf_hourly_under_200ms": f'FROM ({panels.HOURLY_UNDER_200MS_SQL}) AS t(Hour, "% < 200ms")',
    "v_gf_hourly_unique_visitors": f'SELECT Hour, visitors AS "Visiteurs uniques" FROM ({panels.HOURLY_TRAFFIC_SQL})',
    "v_gf_hourly_total_24h": f"SELECT hour, requests AS Total FROM ({panels.HOUR_OF_DAY_PROFILE_SQL})",
    "v_gf_hourly_unique_ips_24h": f"SELECT hour, unique_ips AS Total FROM ({panels.HOUR_OF_DAY_PROFILE_SQL})",
    **{
        f"v_gf_daily_status_{status}": f"""
            SELECT Jour, requests AS "{status}" FROM ({panels.DAILY_STATUS_COUNTS_SQL}) WHERE status = {status}"""
        for status in WATCHED_STATUSES
    },
    "v_gf_top_params": panels.TOP_PARAMS_SQL,
}

ROLLUP_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rollup_name, count(*) AS row_count FROM ({sql})"
    for name, sql in STORED_ROLLUPS_SQL.items()
)

LOADED_ROWS_BY_DAY_SQL = f"""
WITH judged AS (SELECT *, created_at IS NOT NULL AND params IS NOT DISTINCT FROM object AS is_valid
                FROM ({panels.PARAM_OBJECTS_SQL}))
SELECT created_at::DATE AS day, count(*) AS rows_read, count(*) - count(DISTINCT id) AS repeats,
       count(DISTINCT id) FILTER (NOT is_valid) AS rejected, count(DISTINCT id) FILTER (is_valid) AS stored
FROM judged GROUP BY ALL
"""

NEW_PLACES_SQL = f"""
SELECT * EXCLUDE (response_id) FROM ({places.EXTRACT_PLACES_SQL})
SEMI JOIN ({places.CITIES_TO_GEOCODE_SQL}) USING (city)
QUALIFY response_id = min(response_id) OVER (PARTITION BY city)
"""

ENRICHED_PLACES_SQL = f"SELECT *, false AS is_new FROM geo_data UNION ALL SELECT *, true FROM ({NEW_PLACES_SQL})"

SCHEDULED_RUN_REPORTS_SQL = f"""
WITH counts AS MATERIALIZED (
    SELECT (SELECT count(*) FROM geo_data) AS known, (SELECT count(*) FROM ({places.TRACKED_SESSIONS_SQL})) AS loaded,
           (SELECT count(*) FROM ({places.GEOCODABLE_CITIES_SQL})) AS found,
           (SELECT count(*) FROM ({places.CITIES_TO_GEOCODE_SQL})) AS asked,
           (SELECT count(*) FROM ({NEW_PLACES_SQL})) AS added)
SELECT TIMESTAMP '2025-03-31 06:00:00' AS run_at, 37::BIGINT AS refreshed, 0::BIGINT AS skipped, known AS known_places,
       loaded AS sessions_loaded, found AS cities_found, asked AS cities_asked, added AS places_added
FROM counts
UNION ALL SELECT TIMESTAMP '2025-03-31 06:05:00', 16, 21, known + added, loaded, found, asked - added, 0 FROM counts
"""

HIT_OUTCOMES_SQL = f"""
SELECT response_id, hit.city,
       CASE WHEN known.city IS NOT NULL THEN 'known' WHEN row_number() OVER same_city = 1 THEN 'inserted'
            ELSE 'repeat' END AS outcome,
       if(known.city IS NULL, first(hit.latitude) OVER same_city, known.latitude) AS stored_latitude,
       if(known.city IS NULL, first(hit.longitude) OVER same_city, known.longitude) AS stored_longitude
FROM ({places.EXTRACT_PLACES_SQL}) hit LEFT JOIN geo_data known ON hit.city = known.city
WINDOW same_city AS (PARTITION BY hit.city ORDER BY response_id)
"""

REJECTED_RESPONSES_SQL = f"""
SELECT response_id, city, verdict AS reason FROM ({places.RESPONSE_VERDICTS_SQL}) WHERE verdict NOT IN ('hit', 'miss')
"""
