"""Sequence analysis of each visitor's requests. Duplicate requests are counted once.

The log can be heavily skewed toward one visitor, even at a single timestamp, so no window here covers all of a
visitor's requests. Each report pre-aggregates requests in blocks, then merges the results using one or two rows per
block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, expr, lag, when

from tallydeck.functions.clock import window_start
from tallydeck.functions.requests import IS_ERROR, IS_METERED, IS_THROTTLED
from tallydeck.operators.running import range_partition_into_blocks

VISIT_GAP_MINUTES = 30
CANDIDATE_LIMITS = (5, 10, 20, 30, 60, 100, 200, 500, 1000)


def sessionize_visits(
    log_df: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES
) -> DataFrame:
    """Sessionize each visitor's requests, starting a new visit after at least ``gap_minutes`` of inactivity.

    Requests are first bucketed into blocks of ``gap_minutes``. A visit boundary cannot fall between two requests in
    the same block, so a plain aggregation reduces each block to one partial visit.
    """
    partial_visits_df = (
        _select_visitor_requests(log_df, "path", f"{IS_ERROR} AS is_error")
        .distinct()
        .groupBy(window_start("created_at", gap_minutes).alias("block"), "hashed_ip")
        .agg(
            expr("min(created_at) AS started_at"),
            expr("max(created_at) AS ended_at"),
            expr("count(*) AS requests"),
            expr("count_if(is_error) AS errors"),
            expr("min_by(path, struct(created_at, id)) AS entry_path"),
        )
    )
    visitor_window = Window.partitionBy("hashed_ip").orderBy("block")
    is_same_visit = col("started_at") - lag("ended_at").over(visitor_window) < expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return (
        partial_visits_df.withColumn("opens", when(is_same_visit, 0).otherwise(1))
        .withColumn("visit", F.sum("opens").over(visitor_window))
        .groupBy("hashed_ip", "visit")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(requests) AS requests"),
            expr("sum(errors) AS errors"),
            expr("min_by(entry_path, block) AS entry_path"),
        )
        .drop("visit")
    )


def visitor_peak_rate(log_df: DataFrame) -> DataFrame:
    """Compute each visitor's peak request count in any 60-second window and the time it was first reached.

    Each request emits +1 on arrival and -1 on expiry, so the rate is a running sum. A sliding window frame would
    instead rescan a burst for every request in it. Expiries sort before arrivals at the same timestamp to avoid
    overcounting. A block's peak is its maximum local running sum plus the net change of all preceding blocks.
    """
    deltas_df = _select_visitor_requests(log_df).selectExpr(
        "id",
        "hashed_ip",
        "stack(2, created_at, 1, created_at + INTERVAL 60 SECONDS, -1) AS (at, step)",
    )
    running_window = (
        Window.partitionBy("block", "hashed_ip")
        .orderBy("at", "step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_stats_df = (
        range_partition_into_blocks(deltas_df, "hashed_ip", "at", "step", "id")
        .withColumn("rise", F.sum("step").over(running_window))
        .groupBy("block", "hashed_ip")
        .agg(
            expr("count_if(step > 0) AS requests"),
            expr("sum(step) AS net"),
            expr("max(rise) AS rise"),
            expr("min_by(at, struct(-rise, at)) AS at"),
        )
    )
    block_offset = F.sum("net").over(
        Window.partitionBy("hashed_ip").orderBy("block")
    ) - col("net")
    return (
        block_stats_df.withColumn("rate", block_offset + col("rise"))
        .groupBy("hashed_ip")
        .agg(
            expr("sum(requests) AS requests"),
            expr("max(rate) AS peak_rate"),
            expr("min_by(at, struct(-rate, at)) AS peak_at"),
        )
    )


def simulate_rate_limits(
    log_df: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Count the metered requests and visitors that each candidate rate limit would have throttled.

    Limits apply per visitor in fixed one-minute windows.
    """
    excess_sql = ", ".join(
        f"{limit}, sum(greatest(requests - {limit}, 0))" for limit in limits
    )
    return (
        _select_visitor_requests(log_df.filter(IS_METERED))
        .distinct()
        .groupBy("hashed_ip", window_start("created_at", 1))
        .agg(expr("count(*) AS requests"))
        .groupBy("hashed_ip")
        .agg(expr("sum(requests) AS total"), expr(f"map({excess_sql}) AS excess"))
        .selectExpr("total", "explode(excess) AS (limit_per_minute, refused)")
        .groupBy("limit_per_minute")
        .agg(
            expr("sum(refused) AS refused"),
            expr("100D * sum(refused) / sum(total) AS refused_pct"),
            expr("count_if(refused > 0) AS visitors_hit"),
        )
    )


def throttle_episodes(log_df: DataFrame) -> DataFrame:
    """Find episodes of consecutive throttling in each visitor's metered requests, with their recovery times.

    An episode consists of the throttled requests that share a ``recovery``, the next allowed request. Throttled
    requests at the end of a block are backfilled with the first recovery from a later block. Only those rows and each
    block's first recovery share the visitor's cross-block window partition (null ``lane``). All other partial episodes
    use their own block as the ``lane``.
    """
    desc_window = Window.partitionBy("block", "hashed_ip").orderBy(
        desc("created_at"), desc("id")
    )
    first_allowed = F.min(expr("IF(is_refused, NULL, struct(created_at, id))"))
    requests_df = _select_visitor_requests(
        log_df.filter(IS_METERED), f"({IS_THROTTLED}) IS TRUE AS is_refused"
    )
    partial_episodes_df = (
        range_partition_into_blocks(requests_df, "hashed_ip", "created_at", "id")
        .withColumns(
            {
                "recovery": first_allowed.over(
                    desc_window.rowsBetween(
                        Window.unboundedPreceding, Window.currentRow
                    )
                ),
                "first_recovery": first_allowed.over(
                    desc_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        .filter("is_refused OR id = first_recovery.id")
        .groupBy(
            "block",
            "hashed_ip",
            "recovery",
            expr("IF(recovery > first_recovery, block, NULL) AS lane"),
        )
        .agg(
            expr("min(IF(is_refused, struct(created_at, id), NULL)) AS first"),
            expr("max(IF(is_refused, created_at, NULL)) AS ended_at"),
            expr("count_if(is_refused) AS refused"),
        )
    )
    backfill_window = Window.partitionBy("hashed_ip", "lane").orderBy(
        desc("block"), desc_nulls_first("recovery")
    )
    return (
        partial_episodes_df.withColumn(
            "recovery", F.min("recovery").over(backfill_window)
        )
        .filter("refused > 0")
        .groupBy("hashed_ip", "lane", "recovery")
        .agg(
            expr("min(first) AS first"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(refused) AS refused"),
        )
        .selectExpr(
            "first.id AS first_id",
            "hashed_ip",
            "first.created_at AS started_at",
            "ended_at",
            "refused",
            "recovery.created_at AS recovered_at",
        )
    )


def _select_visitor_requests(log_df: DataFrame, *extra_exprs: str) -> DataFrame:
    valid_df = log_df.dropna(subset=["hashed_ip", "created_at"])
    return valid_df.selectExpr("id", "hashed_ip", "created_at", *extra_exprs)
