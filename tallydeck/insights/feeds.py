"""Freshness checks that compare dashboard feed refreshes with their configured intervals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, isnull, lag, try_divide, when

from tallydeck.functions.clock import timestamp_ntz_lit, seconds_between
from tallydeck.functions.text import is_identifier
from tallydeck.operators.keyed import lookup_join
from tallydeck.operators.running import range_partition_into_blocks


def latest_refreshes(refreshes_df: DataFrame) -> DataFrame:
    """Return the ``last_refreshed`` time of each feed with a refresh record. Also supports streaming input."""
    return refreshes_df.groupBy("feed_name").agg(
        expr("max(refreshed_at) AS last_refreshed")
    )


def feed_states(
    intervals_df: DataFrame, latest_df: DataFrame, now: datetime
) -> DataFrame:
    """Return each configured feed's ``state``: invalid if its name is not a plain identifier, else due or fresh."""
    state = (
        when(~is_identifier("feed_name"), "invalid")
        .when(_is_due(now), "due")
        .otherwise("fresh")
    )
    return (
        _with_due_time(intervals_df, latest_df)
        .withColumn("state", state)
        .drop("due_since")
    )


def overdue_feeds(
    intervals_df: DataFrame, latest_df: DataFrame, now: datetime
) -> DataFrame:
    """Return configured feeds that were never refreshed or whose interval has elapsed, without validating names."""
    return (
        _with_due_time(intervals_df, latest_df)
        .filter(_is_due(now))
        .drop("interval_minutes")
    )


def refresh_gaps(intervals_df: DataFrame, refreshes_df: DataFrame) -> DataFrame:
    """Compute each configured feed's distinct refresh count, mean and max gap, and number of gaps over its interval.

    Records are pre-aggregated in equal-sized blocks, so the per-feed window processes only one row per block.
    """
    valid_refreshes_df = refreshes_df.filter("refreshed_at IS NOT NULL").select(
        "feed_name", "refreshed_at"
    )
    block_window = Window.partitionBy("feed_name", "block").orderBy("refreshed_at")
    gaps_df = (
        range_partition_into_blocks(valid_refreshes_df, "feed_name", "refreshed_at")
        .withColumn("before", lag("refreshed_at").over(block_window))
        .withColumn("gap", seconds_between("before", "refreshed_at"))
    )
    block_stats_df = (
        lookup_join(gaps_df, intervals_df, "feed_name")
        .groupBy("feed_name", "block")
        .agg(
            expr("count(*) AS records"),
            expr("min(refreshed_at) AS first"),
            expr("max(refreshed_at) AS last"),
            expr("max(gap) AS longest_inside"),
            expr("count_if(gap > 60L * interval_minutes) AS late_inside"),
        )
        .withColumn(
            "before", lag("last").over(Window.partitionBy("feed_name").orderBy("block"))
        )
        .withColumn("lead_in", seconds_between("before", "first"))
    )
    span_seconds = seconds_between("min(first)", "max(last)").cast("double")
    return (
        intervals_df.join(block_stats_df, "feed_name", "left")
        .groupBy("feed_name")
        .agg(
            expr("coalesce(sum(records), 0) AS refreshes"),
            try_divide(span_seconds, expr("sum(records) - 1")).alias(
                "mean_gap_seconds"
            ),
            expr("double(max(greatest(lead_in, longest_inside))) AS max_gap_seconds"),
            expr(
                "coalesce(sum(late_inside), 0) + count_if(lead_in > 60L * interval_minutes) AS late_gaps"
            ),
        )
    )


def _with_due_time(intervals_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    due_since = expr("last_refreshed + interval_minutes * INTERVAL 1 MINUTE")
    return intervals_df.join(latest_df, "feed_name", "left").withColumn(
        "due_since", due_since
    )


def _is_due(now: datetime) -> Column:
    return isnull("due_since") | (col("due_since") <= timestamp_ntz_lit(now))
