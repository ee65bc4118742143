"""Operators for DataFrames keyed by day or hour, whose row count is bounded by the date range."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, hour, map_from_entries, struct

from tallydeck.functions.clock import day_of, timestamp_at_hour


def collect_distinct_days(df: DataFrame, day_col: Column) -> list[date | None]:
    """Collect the distinct days in ascending order, with ``None`` first if any row has a null day."""
    days = [row[0] for row in df.select(day_col).distinct().collect()]
    return sorted(days, key=lambda day: (day is not None, day))


def fill_missing_hours(hourly_df: DataFrame, count_cols: list[str]) -> DataFrame:
    """Fill in all 24 hours of each day present in a DataFrame with one row per ``hour``, and drop the null hour.

    Added rows have 0 in ``count_cols`` and null in the other columns. Each day is aggregated into a map of at most 24
    entries, because joining the DataFrame with its own distinct days would compute it twice.
    """
    values = struct(*[column for column in hourly_df.columns if column != "hour"])
    return (
        hourly_df.filter("hour IS NOT NULL")
        .groupBy(day_of("hour").alias("day"))
        .agg(
            map_from_entries(collect_list(struct(hour("hour"), values))).alias(
                "by_hour"
            )
        )
        .withColumn("hour_of_day", expr("explode(sequence(0, 23))"))
        .select(
            timestamp_at_hour("day", "hour_of_day").alias("hour"),
            expr("try_element_at(by_hour, hour_of_day) AS found"),
        )
        .select("hour", "found.*")
        .fillna(0, count_cols)
    )
