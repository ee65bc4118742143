"""Dashboard panel queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallydeck.dashboard import headline, params, series
from tallydeck.dashboard.tallies import read_request_measures, to_request_measures
from tallydeck.functions.clock import day_start
from tallydeck.sources.tables import read_log, read_table

# Reports never read the system clock, so reruns are deterministic.
DEFAULT_PROFILE_END = datetime(2025, 3, 27, 11, 30)


def traffic_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time requests, status-page calls, unique visitors, keyed requests and distinct API keys."""
    return headline.traffic_kpis(read_request_measures(spark, data_dir))


def ratelimit_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time maximum and mean rate-limit usage, maximum limit and bucket count."""
    return headline.ratelimit_kpis(
        read_request_measures(spark, data_dir),
        read_table(spark, data_dir, "rate_buckets"),
    )


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time metered requests for each of the eight watched HTTP statuses."""
    return headline.status_breakdown(read_request_measures(spark, data_dir))


def requests_by_api_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metered requests per API version."""
    return headline.requests_by_api_version(read_request_measures(spark, data_dir))


def requests_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metered requests per HTTP method."""
    return headline.requests_by_method(read_request_measures(spark, data_dir))


def hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly percentage of failed requests."""
    return series.hourly_service(read_request_measures(spark, data_dir)).selectExpr(
        "hour AS Hour", "error_pct"
    )


def hourly_under_200ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly percentage of requests that met the latency target."""
    return series.hourly_service(read_request_measures(spark, data_dir)).selectExpr(
        "hour AS Hour", "under_200ms_pct"
    )


def hourly_metered_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean processing time and rate-limit usage for each hour with metered requests."""
    metered_df = read_request_measures(spark, data_dir).filter("is_metered")
    return series.hourly_service(metered_df).selectExpr(
        "hour AS Heure", "mean_ms", "mean_used"
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and exact unique visitors per hour."""
    return series.hourly_traffic(
        read_request_measures(spark, data_dir)
    ).withColumnRenamed("hour", "Hour")


def hourly_service_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all hourly metrics, including hours with no traffic."""
    return series.hourly_service_board(read_request_measures(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metered requests and unique visitors per hour of day over the full history."""
    return series.hour_of_day_profile(read_request_measures(spark, data_dir))


def last_24_hours_profile(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_PROFILE_END
) -> DataFrame:
    """Count metered requests and unique visitors per hour of day over the 24 hours before a given time."""
    return series.hour_of_day_profile(
        to_request_measures(series.filter_last_24_hours(read_log(spark, data_dir), now))
    )


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metered requests per day for each watched HTTP status."""
    daily_df = series.daily_status_counts(read_request_measures(spark, data_dir))
    return daily_df.select(day_start("day").alias("Jour"), "status", "requests")


def top_params(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the ten most frequent query parameters.

    With ``strict``, params that are neither null nor a JSON object fail the job instead of being skipped.
    """
    return params.top_params(
        params.count_params(read_log(spark, data_dir), strict=strict)
    )


def param_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent string values for each query parameter."""
    return params.param_top_values(read_log(spark, data_dir))
