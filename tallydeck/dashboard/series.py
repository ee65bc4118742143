"""Hourly and daily time series over request measures.

Unless noted otherwise, requests with a null timestamp are grouped under a null hour or day.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from tallydeck.dashboard.tallies import metric_aggregates
from tallydeck.functions.clock import timestamp_ntz_lit
from tallydeck.functions.requests import WATCHED_STATUSES
from tallydeck.operators.calendar import fill_missing_hours
from tallydeck.operators.keyed import null_safe_join

HOURS_PER_DAY = 24


def hourly_service(measures_df: DataFrame) -> DataFrame:
    """Compute hourly service metrics. No distinct counts are needed, so streaming input is supported.

    The two percentages cover all requests; the two means cover only metered requests.
    """
    return measures_df.groupBy("hour").agg(
        *metric_aggregates(
            "requests",
            "metered",
            "error_pct",
            "under_200ms_pct",
            "mean_ms",
            "mean_used",
        )
    )


def hourly_requests(measures_df: DataFrame) -> DataFrame:
    """Count requests per hour."""
    return measures_df.groupBy("hour").agg(*metric_aggregates("requests"))


def hourly_traffic(measures_df: DataFrame) -> DataFrame:
    """Count requests and exact unique visitors per hour."""
    return measures_df.groupBy("hour").agg(*metric_aggregates("requests", "visitors"))


def hourly_service_board(measures_df: DataFrame) -> DataFrame:
    """Compute every hourly metric for all 24 hours of each day with traffic, excluding null timestamps.

    Visitors are counted separately to keep the eight other sums out of the shuffle by hour and visitor.
    """
    hourly_df = null_safe_join(
        hourly_traffic(measures_df),
        hourly_service(measures_df).drop("requests"),
        ["hour"],
    )
    return fill_missing_hours(hourly_df, ["requests", "visitors", "metered"])


def hour_of_day_profile(measures_df: DataFrame) -> DataFrame:
    """Count metered requests and unique visitors per hour of day."""
    by_hour = measures_df.filter("is_metered").groupBy(
        expr("bigint(hour(hour)) AS hour")
    )
    return limit_hour_of_day_profile(
        by_hour.agg(*metric_aggregates("requests", unique_ips="visitors"))
    )


def limit_hour_of_day_profile(profile_df: DataFrame) -> DataFrame:
    """Limit the profile to the panel's 24 rows. The null hour appears only if some hour of the day has no traffic."""
    return profile_df.orderBy(asc_nulls_last("hour")).limit(HOURS_PER_DAY)


def filter_last_24_hours(log_df: DataFrame, now: datetime) -> DataFrame:
    """Filter to rows created in the 24 hours before ``now``. A log partitioned by ``day`` is pruned to two days."""
    since = now - timedelta(hours=HOURS_PER_DAY)
    recent_df = log_df.filter(
        (col("created_at") >= timestamp_ntz_lit(since))
        & (col("created_at") < timestamp_ntz_lit(now))
    )
    return (
        recent_df.filter(col("day").between(since.date(), now.date()))
        if "day" in log_df.columns
        else recent_df
    )


def daily_status_counts(measures_df: DataFrame) -> DataFrame:
    """Count metered requests per day and watched status, omitting zero counts. Supports streaming input."""
    watched_df = measures_df.filter(f"is_metered AND status IN {WATCHED_STATUSES}")
    return watched_df.groupBy("day", "status").agg(*metric_aggregates("requests"))
