"""Request measures: a projection of the request log that can be aggregated in any order and in any number of stages.

Each row holds dimensions, sum measures and max measures. :func:`to_request_measures` produces one row per request
without a shuffle, and :func:`aggregate_measures` rolls them up by a set of dimensions. Every dashboard metric is an
aggregate over these rows, so one definition works for the raw log, a summary shared by multiple rollups, stored daily
partial aggregates and streaming state. Spark prunes the columns that a metric does not use, down to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydeck.functions.clock import day_of, hour_start
from tallydeck.functions.requests import (
    IS_COUNTED,
    IS_ERROR,
    IS_FAST,
    IS_METERED,
    STATUS_PAGE,
)
from tallydeck.sources.tables import read_log

# Per-request SQL expression for each additive measure.
_SUM_MEASURES = {
    "requests": "1L",
    "errors": f"IF({IS_ERROR}, 1L, 0L)",
    "fast": f"IF({IS_FAST}, 1L, 0L)",
    "metered": f"IF({IS_METERED}, 1L, 0L)",
    "status_requests": f"IF({IS_METERED} AND path = '{STATUS_PAGE}', 1L, 0L)",
    "status_200": f"IF({IS_METERED} AND status = 200, 1L, 0L)",
    "requests_with_key": f"IF({IS_METERED} AND key IS NOT NULL, 1L, 0L)",
    "metered_ms_sum": f"IF({IS_METERED}, process_time, NULL)",
    "metered_ms_count": f"IF({IS_METERED} AND process_time IS NOT NULL, 1L, 0L)",
    "metered_use_sum": f"IF({IS_METERED}, bigint(ratelimit_used), NULL)",
    "metered_use_count": f"IF({IS_METERED} AND ratelimit_used IS NOT NULL, 1L, 0L)",
    "counted_use_sum": f"IF({IS_COUNTED}, bigint(ratelimit_used), NULL)",
    "counted_use_count": f"IF({IS_COUNTED}, 1L, 0L)",
}
_MAX_MEASURES = {
    "max_ratelimit_used": "ratelimit_used",
    "max_ratelimit_limit": f"IF({IS_METERED}, ratelimit_limit, NULL)",
}
_METRIC_EXPRS = {
    "requests": "coalesce(sum(requests), 0)",
    "errors": "coalesce(sum(errors), 0)",
    "metered": "coalesce(sum(metered), 0)",
    "status_requests": "coalesce(sum(status_requests), 0)",
    "status_200": "coalesce(sum(status_200), 0)",
    "requests_with_key": "coalesce(sum(requests_with_key), 0)",
    "visitors": "count(DISTINCT hashed_ip)",
    "distinct_keys": "count(DISTINCT metered_key)",
    "error_pct": "100D * sum(errors) / sum(requests)",
    "under_200ms_pct": "100D * sum(fast) / sum(requests)",
    "mean_ms": "try_divide(sum(metered_ms_sum), sum(metered_ms_count))",
    "mean_used": "try_divide(sum(metered_use_sum), sum(metered_use_count))",
    "avg_ratelimit_used": "try_divide(sum(counted_use_sum), sum(counted_use_count))",
    "max_ratelimit_used": "max(max_ratelimit_used)",
    "max_ratelimit_limit": "max(max_ratelimit_limit)",
}

ALL_MEASURES = (*_SUM_MEASURES, *_MAX_MEASURES)
RATELIMIT_MEASURES = ("counted_use_sum", "counted_use_count", *_MAX_MEASURES)
HEADLINE_MEASURES = (
    "requests",
    "status_requests",
    "status_200",
    "requests_with_key",
    *RATELIMIT_MEASURES,
)
SERVICE_MEASURES = (
    "requests",
    "errors",
    "fast",
    "metered",
    "metered_ms_sum",
    "metered_ms_count",
    "metered_use_sum",
    "metered_use_count",
    *RATELIMIT_MEASURES,
)


def to_request_measures(log_df: DataFrame) -> DataFrame:
    """Project each log row to its dimensions and measures.

    The dimensions are day, hour, is_metered, status, api_version, method, hashed_ip and metered_key.
    """
    return log_df.withColumns(
        {"day": day_of("created_at"), "hour": hour_start("created_at")}
    ).selectExpr(
        "day",
        "hour",
        f"{IS_METERED} AS is_metered",
        "status",
        "api_version",
        "method",
        "hashed_ip",
        f"IF({IS_METERED}, key, NULL) AS metered_key",
        *[
            f"{expr} AS {name}"
            for name, expr in (_SUM_MEASURES | _MAX_MEASURES).items()
        ],
    )


def read_request_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log from ``data_dir`` and return one row of measures per log row."""
    return to_request_measures(read_log(spark, data_dir))


def aggregate_measures(
    measures_df: DataFrame, *dimensions: str, measures: Sequence[str] = ALL_MEASURES
) -> DataFrame:
    """Group by ``dimensions`` and aggregate the given measures."""
    return measures_df.groupBy(*dimensions).agg(*measure_aggregates(measures))


def measure_aggregates(measures: Sequence[str]) -> list[Column]:
    """Return the aggregate expression (sum or max) for each measure."""
    return [
        F.expr(f"{'max' if name in _MAX_MEASURES else 'sum'}({name}) AS {name}")
        for name in measures
    ]


def metric_aggregates(*names: str, **aliased_names: str) -> list[Column]:
    """Return aggregate expressions for the named metrics. Use a keyword to set an alias, e.g. ``Total="requests"``."""
    aliases = {name: name for name in names} | aliased_names
    return [
        F.expr(f"{_METRIC_EXPRS[name]} AS {alias}") for alias, name in aliases.items()
    ]
