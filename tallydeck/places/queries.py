"""Reports on visitor cities and places, computed from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallydeck.places import audit
from tallydeck.sources.tables import read_table, read_tables


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each website's geocoded sessions, and break down the rest by the reason they were not geocoded."""
    return audit.geocode_coverage(
        *read_tables(spark, data_dir, "web_sessions", "geo_data", "geocoder_responses")
    )


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city spellings that are geocoded separately but differ only in case, accents or punctuation."""
    return audit.city_spelling_groups(
        *read_tables(spark, data_dir, "web_sessions", "geo_data")
    )


def suspect_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return places with invalid or placeholder coordinates, a foreign country or no region, with session counts."""
    return audit.suspect_places(
        *read_tables(spark, data_dir, "geo_data", "web_sessions")
    )


def place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places within 200 metres of each other, directly or transitively, into a single map marker."""
    return audit.place_clusters(read_table(spark, data_dir, "geo_data"))
