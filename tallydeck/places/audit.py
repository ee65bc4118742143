"""Data quality audits of the visitor map's place table. Enrichment stores unvalidated hits and uses exact matching."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, row_number

from tallydeck.functions.clock import day_of
from tallydeck.functions.text import fold_spelling
from tallydeck.operators.keyed import lookup_join
from tallydeck.operators.proximity import with_cluster
from tallydeck.places.cities import COUNTRY, sessions_per_city
from tallydeck.places.responses import IS_BROKEN

EARTH_RADIUS_METRES = 6_371_000
LINK_DISTANCE_METRES = 200

_IS_IN_RANGE = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
_IS_PLACEHOLDER = "latitude = 0 AND longitude = 0"


def geocode_coverage(
    sessions_df: DataFrame, places_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Count sessions and cities per website and ``state``: no_city, not_fr, placed, asked (no match) or never_asked."""
    session_counts_df = sessions_df.groupBy(
        "website_id",
        F.expr("nullif(city, '') AS city"),
        F.expr(f"country <=> '{COUNTRY}' AS in_country"),
    ).agg(F.expr("count(DISTINCT session_id) AS sessions"))
    city_status_df = (
        places_df.selectExpr("city", "true AS placed")
        .union(responses_df.selectExpr("city", "false AS placed"))
        .groupBy("city")
        .agg(F.expr("bool_or(placed) AS placed"))
    )
    state_expr = """CASE WHEN city IS NULL THEN 'no_city' WHEN NOT in_country THEN 'not_fr'
                    WHEN placed THEN 'placed' WHEN NOT placed THEN 'asked' ELSE 'never_asked' END AS state"""
    return (
        lookup_join(session_counts_df, city_status_df, "city")
        .groupBy("website_id", F.expr(state_expr))
        .agg(F.expr("sum(sessions) AS sessions"), F.expr("count(city) AS cities"))
    )


def geocoder_daily_health(classified_df: DataFrame) -> DataFrame:
    """Count geocoder hits, misses, broken responses and first-time city lookups per day of ``fetched_at``.

    Every run retries the cities without a hit, so ``lookups`` minus ``first_lookups`` is the load caused by retries.
    """
    conditions = {
        "hits": "verdict = 'hit'",
        "misses": "verdict = 'miss'",
        "broken": IS_BROKEN,
    }
    is_first = (
        row_number().over(Window.partitionBy("city").orderBy(asc_nulls_last("day")))
        == 1
    )
    return (
        classified_df.groupBy("city", day_of("fetched_at").alias("day"))
        .agg(
            F.expr("count(*) AS lookups"),
            *[
                F.expr(f"count_if({expr}) AS {name}")
                for name, expr in conditions.items()
            ],
        )
        .withColumn("first_lookups", is_first.cast("int"))
        .groupBy("day")
        .agg(
            *[
                F.expr(f"sum({name}) AS {name}")
                for name in ("lookups", "first_lookups", *conditions)
            ]
        )
    )


def city_spelling_groups(sessions_df: DataFrame, places_df: DataFrame) -> DataFrame:
    """Find French cities with several spellings across sessions that differ only in case, accents or punctuation."""
    return (
        _count_french_city_sessions(sessions_df)
        .join(places_df.selectExpr("city", "true AS known"), "city", "left")
        .withColumn("folded", fold_spelling("city"))
        .groupBy("folded")
        .agg(
            F.expr("count_if(folded <> '') AS spellings"),
            F.expr("sum(sessions) AS sessions"),
            F.expr("min_by(city, struct(-sessions, city)) AS main_city"),
            F.expr("count(known) AS known_spellings"),
        )
        .filter("spellings > 1")
    )


def suspect_places(places_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Return places with a ``problem`` in their coordinates, country or region, and their French session counts."""
    problem_expr = f"""CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_point'
                       WHEN NOT ({_IS_IN_RANGE}) THEN 'out_of_range'
                       WHEN {_IS_PLACEHOLDER} THEN 'zero_point'
                       WHEN NOT country_code <=> '{COUNTRY}' THEN 'not_fr'
                       WHEN coalesce(region, '') = '' THEN 'no_region' END AS problem"""
    suspects_df = places_df.selectExpr("city", problem_expr).filter(
        "problem IS NOT NULL"
    )
    return suspects_df.join(
        _count_french_city_sessions(sessions_df), "city", "left"
    ).fillna(0, ["sessions"])


def place_clusters(
    places_df: DataFrame, link_metres: float = LINK_DISTANCE_METRES
) -> DataFrame:
    """Cluster places by great-circle distance (single linkage), labelling each cluster with its first city by name.

    Places without valid coordinates are excluded. The rest are converted to 3D Cartesian coordinates and compared by
    chord length, so the poles and the date line need no special handling.
    """
    points_df = places_df.filter(
        f"{_IS_IN_RANGE} AND NOT ({_IS_PLACEHOLDER})"
    ).selectExpr(
        "city",
        f"{EARTH_RADIUS_METRES} * cos(radians(latitude)) * cos(radians(longitude)) AS x",
        f"{EARTH_RADIUS_METRES} * cos(radians(latitude)) * sin(radians(longitude)) AS y",
        f"{EARTH_RADIUS_METRES} * sin(radians(latitude)) AS z",
    )
    chord_length = (
        2 * EARTH_RADIUS_METRES * math.sin(link_metres / (2 * EARTH_RADIUS_METRES))
    )
    members_df = with_cluster(points_df, chord_length)
    clusters_df = members_df.groupBy("cluster").agg(
        F.expr("min(city) AS cluster_city"), F.expr("count(*) AS cluster_size")
    )
    return lookup_join(members_df, clusters_df, "cluster").select(
        "city", "cluster_city", "cluster_size"
    )


def _count_french_city_sessions(sessions_df: DataFrame) -> DataFrame:
    return sessions_per_city(
        sessions_df.filter(f"country = '{COUNTRY}' AND city IS NOT NULL")
    )
