"""Reports on active visitors, retention and top visitors. Visitors are identified by ``hashed_ip``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag

from tallydeck.functions.clock import day_of, week_start
from tallydeck.functions.requests import IS_THROTTLED
from tallydeck.operators.ranking import top_per_group
from tallydeck.operators.running import trailing_window_contributions

TOP_VISITORS = 10


def active_visitors_rolling(log_df: DataFrame) -> DataFrame:
    """Compute exact daily, rolling 7-day, rolling 28-day, cumulative and new visitor counts for each day."""
    is_new = lag("day").over(Window.partitionBy("hashed_ip").orderBy("day")).isNull()
    activity_df = _distinct_visitor_periods(
        log_df, day_of("created_at").alias("day")
    ).withColumn("new", is_new.cast("int"))
    # The unpartitioned window is safe because its input has only one row per day.
    return (
        trailing_window_contributions(
            activity_df, "hashed_ip", "day", "DAY", 28, ["new"]
        )
        .groupBy("day")
        .agg(
            *[
                expr(f"sum(IF(age < {days}, entities, 0)) AS visitors_{days}d")
                for days in (1, 7, 28)
            ],
            expr("sum(IF(age = 0, new, 0)) AS new_visitors"),
        )
        .filter("visitors_1d > 0")
        .withColumn("visitors_ever", F.sum("new_visitors").over(Window.orderBy("day")))
    )


def visitor_retention_weekly(log_df: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping visitors by the week of their first request."""
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_week"))
    return (
        _distinct_visitor_periods(log_df, week_start("created_at").alias("week"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("hashed_ip")))
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later")
        )
        .agg(expr("count(*) AS visitors"))
        .withColumn("retained_pct", 100.0 * col("visitors") / cohort_size)
    )


def top_visitors_daily(log_df: DataFrame, top_n: int = TOP_VISITORS) -> DataFrame:
    """Return each day's ``top_n`` visitors by log row count, with their share of the daily total.

    The daily total includes anonymous rows.
    """
    requests_df = log_df.filter("created_at IS NOT NULL").withColumn(
        "day", day_of("created_at")
    )
    visitor_counts_df = (
        requests_df.filter("hashed_ip IS NOT NULL")
        .groupBy("day", "hashed_ip")
        .agg(
            expr("count(*) AS requests"), expr(f"count_if({IS_THROTTLED}) AS throttled")
        )
    )
    return (
        top_per_group(
            visitor_counts_df, ["day"], [desc("requests"), "hashed_ip"], top_n
        )
        .join(requests_df.groupBy("day").agg(expr("count(*) AS of_day")), "day")
        .selectExpr(
            "day",
            "position",
            "hashed_ip",
            "requests",
            "throttled",
            "100D * requests / of_day AS share_pct",
        )
    )


def _distinct_visitor_periods(log_df: DataFrame, period: Column) -> DataFrame:
    """Return one row per visitor and period.

    This bounds per-visitor window partitions by the number of periods rather than by request volume.
    """
    return (
        log_df.dropna(subset=["hashed_ip", "created_at"])
        .select("hashed_ip", period)
        .distinct()
    )
