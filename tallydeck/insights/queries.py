"""Entry points for the drill-down reports, each computed from the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallydeck.dashboard.tallies import read_request_measures
from tallydeck.insights import (
    api_keys,
    audience,
    crawler,
    feeds,
    quality,
    sequences,
    service,
    sketches,
)
from tallydeck.operators.keyed import union_all
from tallydeck.sources.tables import read_log, read_table, read_tables

# Reports never read the system clock, so reruns are deterministic.
DEFAULT_FEED_CHECK_TIME = datetime(2025, 3, 30, 9, 0)


def route_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, visitors, error rate and exact latency percentiles per API route and day."""
    return service.route_daily_health(read_log(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metered traffic by API version, method and status, with all subtotals."""
    return service.traffic_cube(read_request_measures(spark, data_dir))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hours with an error rate of 30% or more into incidents, with volume and affected visitors."""
    return service.error_incidents(read_request_measures(spark, data_dir))


def trailing_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour requests, exact visitors, error rate and latency target compliance for each hour."""
    return service.trailing_service_levels(read_request_measures(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with traffic far above or below the median for that weekday and hour."""
    return service.hourly_traffic_anomalies(read_request_measures(spark, data_dir))


def log_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls, sentinel values and late-arriving rows in the raw log per day."""
    return quality.log_quality_daily(read_log(spark, data_dir))


def log_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data completeness at fixed delays after each hour ends, to help tune intervals and watermarks."""
    return quality.log_settling(read_log(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the request log, session, rate-limit bucket and geolocation tables."""
    return union_all(
        quality.find_duplicate_keys(table, read_table(spark, data_dir, table))
        for table in quality.SOURCE_KEYS
    )


def api_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage, throttling and rate-limit buckets per API key."""
    return api_keys.api_key_usage(
        *read_tables(spark, data_dir, "requests_logs", "rate_buckets")
    )


def api_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API keys per week and version, including how many switched to that version."""
    return api_keys.api_version_adoption(read_log(spark, data_dir))


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IP addresses into clients by shared API keys."""
    return api_keys.client_identity_groups(read_log(spark, data_dir))


def active_visitors_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day, 28-day and all-time unique visitors for each day, plus new visitors."""
    return audience.active_visitors_rolling(read_log(spark, data_dir))


def visitor_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new visitors."""
    return audience.visitor_retention_weekly(read_log(spark, data_dir))


def top_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten visitors by request count, with their share of daily traffic."""
    return audience.top_visitors_daily(read_log(spark, data_dir))


def visitor_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests into visits using a 30-minute inactivity gap, with length, errors and entry path."""
    return sequences.sessionize_visits(read_log(spark, data_dir))


def visitor_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's peak request count in any 60-second window, to help tune rate limits."""
    return sequences.visitor_peak_rate(read_log(spark, data_dir))


def ratelimit_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and visitors that each candidate rate limit would have throttled."""
    return sequences.simulate_rate_limits(read_log(spark, data_dir))


def throttle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each visitor's episodes of consecutive throttled requests, with their recovery times."""
    return sequences.throttle_episodes(read_log(spark, data_dir))


def task_run_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API requests, errors and slow responses during each finished crawler run."""
    return crawler.run_traffic(*read_tables(spark, data_dir, "tache", "requests_logs"))


def task_concurrency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak crawler concurrency and total busy time per day."""
    return crawler.concurrency_daily(read_table(spark, data_dir, "tache"))


def task_faults_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawler runs per day that never started, never ended, or have decreasing or missing entity counts."""
    return crawler.run_faults_daily(read_table(spark, data_dir, "tache"))


def stale_feeds(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_FEED_CHECK_TIME
) -> DataFrame:
    """Classify each dashboard feed as fresh, due for a refresh or invalidly named as of a given time."""
    intervals_df, refreshes_df = read_tables(
        spark, data_dir, "feed_intervals", "feed_times"
    )
    return feeds.feed_states(intervals_df, feeds.latest_refreshes(refreshes_df), now)


def refresh_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gaps between each feed's refreshes with its configured interval."""
    return feeds.refresh_gaps(
        *read_tables(spark, data_dir, "feed_intervals", "feed_times")
    )


def approx_hourly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per hour, per trailing 24 hours and per hour of day."""
    return sketches.hourly_visitor_estimates(read_request_measures(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and tail latency of metered requests, which the hourly mean does not capture."""
    return sketches.hourly_latency_percentiles(read_log(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors, paths and parameter names that occur in at least 0.2% of requests, using approximate counts."""
    return sketches.heavy_hitters(read_log(spark, data_dir))
