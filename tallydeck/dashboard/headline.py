"""All-time metrics. Single-row results are keyed by ``id = 1`` and contain that row even for an empty log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallydeck.dashboard.tallies import (
    HEADLINE_MEASURES,
    RATELIMIT_MEASURES,
    aggregate_measures,
    metric_aggregates,
)
from tallydeck.functions.requests import WATCHED_STATUSES

RATELIMIT_METRICS = ("max_ratelimit_used", "avg_ratelimit_used", "max_ratelimit_limit")


def compute_headline_metrics(measures_df: DataFrame) -> DataFrame:
    """Return one row with request counts, exact distinct visitor and API key counts, and rate-limit usage.

    Two distinct counts in one aggregation triple its input, so the measures are pre-aggregated by visitor and key.
    """
    return aggregate_measures(
        measures_df, "hashed_ip", "metered_key", measures=HEADLINE_MEASURES
    ).agg(
        *metric_aggregates(total_requests="requests"),
        *metric_aggregates(
            "status_requests", "status_200", "requests_with_key", unique_ips="visitors"
        ),
        *metric_aggregates("distinct_keys", *RATELIMIT_METRICS),
    )


def traffic_kpis(measures_df: DataFrame) -> DataFrame:
    """Count all requests and visitors, plus status-page calls, keyed requests and distinct keys in metered traffic."""
    return compute_headline_metrics(measures_df).selectExpr(
        "1 AS id",
        "total_requests",
        "status_requests",
        "unique_ips",
        "requests_with_key",
        "distinct_keys",
    )


def ratelimit_kpis(measures_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Compute the maximum and mean rate-limit usage, maximum limit and bucket count."""
    union_df = measures_df.select(*RATELIMIT_MEASURES).unionByName(
        buckets_df.selectExpr("1 AS bucket"), allowMissingColumns=True
    )
    return union_df.agg(
        expr("1 AS id"),
        *metric_aggregates(*RATELIMIT_METRICS),
        expr("count(bucket) AS bucket_count"),
    )


def status_breakdown(measures_df: DataFrame) -> DataFrame:
    """Count metered requests for each watched status, pivoted into one column per status code."""
    count_exprs = [
        f"coalesce(sum(IF(status = {status}, requests, 0)), 0) AS `{status}`"
        for status in WATCHED_STATUSES
    ]
    return measures_df.filter("is_metered").selectExpr("1 AS id", *count_exprs)


def requests_by_api_version(measures_df: DataFrame) -> DataFrame:
    """Count metered requests per API version. Null versions form their own group."""
    return _count_metered_requests_by(measures_df, "api_version AS Version")


def requests_by_method(measures_df: DataFrame) -> DataFrame:
    """Count metered requests per HTTP method. Null methods form their own group."""
    return _count_metered_requests_by(measures_df, "method AS Method")


def _count_metered_requests_by(measures_df: DataFrame, group_expr: str) -> DataFrame:
    return (
        measures_df.filter("is_metered")
        .groupBy(expr(group_expr))
        .agg(*metric_aggregates(Total="requests"))
    )
