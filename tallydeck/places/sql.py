"""Reference DuckDB SQL for the place reports over the input tables. Tests compare the Spark results against it."""


def _last_json_member_sql(json_expr: str, key: str) -> str:
    """Build SQL for the last value of a key in a JSON object. DuckDB's JSON paths return the first duplicate."""
    return f"list_where(json_extract({json_expr}, '$.*'), [k = '{key}' FOR k IN json_keys({json_expr})])[-1]"


RESPONSE_VERDICTS_SQL = f"""
WITH bodies AS (SELECT *, TRY_CAST(response_json AS JSON) AS body FROM geocoder_responses),
     lists AS (SELECT *, {_last_json_member_sql("body", "features")} AS features FROM bodies),
     firsts AS (SELECT *, json_extract(features, '$[0]') AS feature FROM lists),
     parts AS (SELECT *, {_last_json_member_sql("feature", "properties")} AS props, {_last_json_member_sql("feature", "geometry")} AS shape
               FROM firsts),
     leaves AS (SELECT *, {_last_json_member_sql("shape", "coordinates")} AS point, {_last_json_member_sql("props", "countrycode")} AS code,
                       {_last_json_member_sql("props", "state")} AS state
                FROM parts)
SELECT response_id, city, fetched_at,
       CASE WHEN body IS NULL THEN 'unparsable'
            WHEN features IS NULL THEN 'no features key'
            WHEN features::VARCHAR IN ('null', '[]') THEN 'miss'
            WHEN json_type(feature) IS DISTINCT FROM 'OBJECT' THEN 'bad feature'
            WHEN json_type(props) <> 'OBJECT' THEN 'properties null'
            WHEN json_type(shape) <> 'OBJECT' THEN 'geometry null'
            WHEN point IS NULL THEN 'hit'
            WHEN json_type(point, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND json_type(point, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'hit'
            ELSE 'bad coordinates' END AS verdict,
       if(code IS NULL, '', json_extract_string(code, '$')) AS country_code,
       if(state IS NULL, '', json_extract_string(state, '$')) AS region,
       coalesce(TRY_CAST(json_extract(point, '$[1]') AS DOUBLE), 0) AS latitude,
       coalesce(TRY_CAST(json_extract(point, '$[0]') AS DOUBLE), 0) AS longitude
FROM leaves
"""

EXTRACT_PLACES_SQL = f"""
SELECT response_id, city, country_code, region, latitude, longitude FROM ({RESPONSE_VERDICTS_SQL}) WHERE verdict = 'hit'
"""

TRACKED_SESSIONS_SQL = """
FROM web_sessions WHERE website_id IN ('site-main', 'site-app', 'site-docs') AND city IS NOT NULL
"""

GEOCODABLE_CITIES_SQL = f"""
SELECT city, count(DISTINCT session_id) AS sessions FROM ({TRACKED_SESSIONS_SQL})
WHERE country = 'FR' AND city <> '' GROUP BY ALL
"""

CITIES_TO_GEOCODE_SQL = (
    f"FROM ({GEOCODABLE_CITIES_SQL}) ANTI JOIN geo_data USING (city)"
)

SESSIONS_BY_PLACE_SQL = f"""
SELECT city, region, latitude, longitude, sessions,
       100 * sessions / sum(sessions) OVER (PARTITION BY region) AS region_share_pct
FROM ({GEOCODABLE_CITIES_SQL}) JOIN geo_data USING (city)
"""

GEOCODE_COVERAGE_SQL = """
WITH states AS (
    SELECT *, CASE WHEN coalesce(city, '') = '' THEN 'no_city'
                   WHEN country IS DISTINCT FROM 'FR' THEN 'not_fr'
                   WHEN city IN (SELECT city FROM geo_data) THEN 'placed'
                   WHEN city IN (SELECT city FROM geocoder_responses) THEN 'asked'
                   ELSE 'never_asked' END AS state
    FROM web_sessions)
SELECT website_id, state, count(DISTINCT session_id) AS sessions, count(DISTINCT nullif(city, '')) AS cities
FROM states GROUP BY ALL
"""

GEOCODER_DAILY_HEALTH_SQL = f"""
SELECT fetched_at::DATE AS day, count(*) AS lookups, count(*) FILTER (attempt = 1) AS first_lookups,
       count(*) FILTER (verdict = 'hit') AS hits, count(*) FILTER (verdict = 'miss') AS misses,
       lookups - hits - misses AS broken
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at NULLS LAST) AS attempt
      FROM ({RESPONSE_VERDICTS_SQL}))
GROUP BY day
"""

CITY_SPELLING_GROUPS_SQL = r"""
WITH spelled AS (
    SELECT city, trim(regexp_replace(lower(strip_accents(city)), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS folded,
           count(DISTINCT session_id) AS n
    FROM web_sessions WHERE country = 'FR' GROUP BY ALL)
SELECT folded, count(*) AS spellings, sum(n)::BIGINT AS sessions, first(city ORDER BY n DESC, city) AS main_city,
       count(*) FILTER (city IN (SELECT city FROM geo_data)) AS known_spellings
FROM spelled WHERE folded <> '' GROUP BY folded HAVING count(*) > 1
"""

SUSPECT_PLACES_SQL = """
SELECT city,
       CASE WHEN latitude + longitude IS NULL THEN 'no_point'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero_point'
            WHEN country_code IS DISTINCT FROM 'FR' THEN 'not_fr'
            WHEN region IS NULL OR region = '' THEN 'no_region' END AS problem,
       (SELECT count(DISTINCT session_id) FROM web_sessions s WHERE s.city = g.city AND country = 'FR') AS sessions
FROM geo_data g WHERE problem IS NOT NULL
"""

PLACE_CLUSTERS_SQL = """
WITH RECURSIVE
    points AS (SELECT city, radians(latitude) AS lat, radians(longitude) AS lon FROM geo_data
               WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)),
    links AS MATERIALIZED (
        SELECT p.city AS here, q.city AS there
        FROM points p JOIN points q ON q.lat BETWEEN p.lat - 0.0001 AND p.lat + 0.0001
        WHERE 2 * 6371000 * asin(sqrt(least(1, sin((p.lat - q.lat) / 2) ** 2
                                               + cos(p.lat) * cos(q.lat) * sin((p.lon - q.lon) / 2) ** 2))) <= 200),
    reach(city, other) AS (FROM links UNION SELECT city, there FROM reach JOIN links ON other = here)
SELECT city, min(other) AS cluster_city, count(*) AS cluster_size FROM reach GROUP BY ALL
"""
