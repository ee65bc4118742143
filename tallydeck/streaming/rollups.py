"""Streaming rollups that include arbitrarily late data.

No watermark is set. Time series keep one state row per period, and only the exact distinct counts need a row per
visitor and key. All rollups use partial aggregation before the shuffle, so a high-volume visitor does not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from tallydeck.dashboard import series
from tallydeck.dashboard.headline import RATELIMIT_METRICS
from tallydeck.dashboard.tallies import (
    HEADLINE_MEASURES,
    metric_aggregates,
    measure_aggregates,
    to_request_measures,
)
from tallydeck.functions.requests import IS_SERVER_ERROR
from tallydeck.insights.feeds import latest_refreshes
from tallydeck.session import limit_shuffle_partitions
from tallydeck.storage.store import TableStore, Version
from tallydeck.streaming.sinks import write_stream_to_store, upsert_stream_to_store

HOURLY_SERVICE = "hourly_service"
DAILY_STATUS = "daily_status"
ERROR_ALERTS = "error_alerts"
LATEST_REFRESHES = "latest_refreshes"
HEADLINE = "headline"

FEED_BUCKETS = 32

# Use few partitions: each state partition writes files in every micro-batch, and time series state is only a few rows
# per hour regardless of input volume.
_SERIES_STATE_PARTITIONS = 4


def keep_hourly_service(
    log: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly request counts, error and latency ratios, and metered averages, excluding undated requests."""
    hourly_df = series.hourly_service(
        to_request_measures(log.filter("created_at IS NOT NULL"))
    ).drop("metered")
    return _upsert_series(hourly_df, store, HOURLY_SERVICE, ["hour"], every)


def keep_daily_status(
    log: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain metered request counts by day and monitored status code."""
    return _upsert_series(
        series.daily_status_counts(to_request_measures(log)),
        store,
        DAILY_STATUS,
        ["day", "status"],
        every,
    )


def read_daily_status(store: TableStore) -> DataFrame:
    """Read the daily status counts and add the ``all_time`` total for each status."""
    return store.read(DAILY_STATUS).withColumn(
        "all_time", F.sum("requests").over(Window.partitionBy("status"))
    )


def keep_error_alerts(
    log: DataFrame,
    store: TableStore,
    every: str | None = None,
    min_requests: int = 5,
    error_pct: int = 20,
) -> StreamingQuery:
    """Maintain alerts for server error spikes, using 15-minute windows that slide every 5 minutes.

    An alert is retracted when later rows bring its window's error rate back below ``error_pct``.
    """
    window_counts_df = (
        log.groupBy(window("created_at", "15 minutes", "5 minutes"))
        .agg(
            expr("count(*) AS requests"),
            expr(f"count_if({IS_SERVER_ERROR}) AS server_errors"),
        )
        .selectExpr("window.start AS period_start", "requests", "server_errors")
    )
    alert_condition = (
        f"requests >= {min_requests} AND 100 * server_errors >= {error_pct} * requests"
    )
    return _upsert_series(
        window_counts_df,
        store,
        ERROR_ALERTS,
        ["period_start"],
        every,
        keep=alert_condition,
    )


def keep_latest_refreshes(
    times: DataFrame,
    store: TableStore,
    every: str | None = None,
    buckets: int = FEED_BUCKETS,
) -> StreamingQuery:
    """Maintain each feed's latest refresh time. A late-arriving older record never overwrites a newer one."""
    return upsert_stream_to_store(
        latest_refreshes(times),
        store,
        LATEST_REFRESHES,
        ["feed_name"],
        every,
        buckets=buckets,
    )


def keep_headline(
    log: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain a single row of all-time headline metrics, including exact distinct visitor and key counts.

    Structured Streaming does not support distinct counts, so the state has one row per visitor, one per key and one for
    the totals. In a stream, ``current_timestamp`` is the batch timestamp, so a row is new if its minimum and maximum
    batch timestamps match. Each batch adds its new rows to the published counts, so the cost scales with the batch
    size rather than the full history.
    """
    unpivot_expr = "stack(3, 'totals', '', 'visitor', hashed_ip, 'key', metered_key) (kind, subject)"
    state_df = (
        to_request_measures(log)
        .selectExpr(
            unpivot_expr, "current_timestamp() AS batch_time", *HEADLINE_MEASURES
        )
        .filter("subject IS NOT NULL")
        .groupBy("kind", "subject")
        .agg(
            expr("min(batch_time) = max(batch_time) AS is_new"),
            *measure_aggregates(HEADLINE_MEASURES),
        )
    )
    with store.updating() as version:
        if HEADLINE not in version:
            _publish_headline(version, version.read_or_empty(HEADLINE, state_df))
    return write_stream_to_store(
        state_df, store, HEADLINE, _publish_changed_headline, every, is_aggregate=True
    )


def _upsert_series(
    aggregate_df: DataFrame,
    store: TableStore,
    name: str,
    keys: list[str],
    every: str | None,
    keep: str = "true",
) -> StreamingQuery:
    with limit_shuffle_partitions(aggregate_df.sparkSession, _SERIES_STATE_PARTITIONS):
        return upsert_stream_to_store(aggregate_df, store, name, keys, every, keep)


def _publish_changed_headline(version: Version, changed: DataFrame) -> None:
    if not changed.isEmpty():
        _publish_headline(version, changed)


def _publish_headline(version: Version, changed: DataFrame) -> None:
    increments_df = changed.filter("is_new").selectExpr(
        "bigint(kind = 'visitor') AS unique_ips",
        "bigint(kind = 'key') AS distinct_keys",
    )
    combined_df = (
        version.read_or_empty(HEADLINE, increments_df)
        .select(*increments_df.columns)
        .union(increments_df)
        .unionByName(changed.filter("kind = 'totals'"), allowMissingColumns=True)
    )
    headline_df = combined_df.agg(
        expr("1 AS id"),
        *metric_aggregates(total_requests="requests"),
        *metric_aggregates("status_requests", "requests_with_key"),
        *[
            expr(f"coalesce(sum({column}), 0) AS {column}")
            for column in increments_df.columns
        ],
        *metric_aggregates(*RATELIMIT_METRICS),
    )
    version.replace(HEADLINE, headline_df)
