"""A seasonal forecast of hourly requests."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, median, when

from tallydeck.dashboard.series import hourly_requests
from tallydeck.functions.clock import timestamp_at_hour, timestamp_ntz_lit
from tallydeck.operators.calendar import fill_missing_hours

HOURS_PER_WEEK = 168

# Weeks of history at which the day-of-week median gets the same weight as its prior, the workday or weekend median.
_PRIOR_WEEKS = 4


def forecast_hourly_requests(
    hourly_df: DataFrame, first_day: date, horizon_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Return ``predicted`` and ``actual`` requests for ``horizon_hours`` from ``first_day``, trained on earlier data.

    ``hourly_df`` holds the ``requests`` for each ``hour`` with traffic. The prediction is the median for the same hour
    and day of week, shrunk toward that hour's median over all workdays or all weekend days when history is short.
    Medians make the forecast robust to spikes and outages.
    """
    start = datetime.combine(first_day, time())
    is_history, is_before_end = (
        col("hour") < timestamp_ntz_lit(bound)
        for bound in (start, start + timedelta(hours=horizon_hours))
    )
    horizon_df = hourly_df.sparkSession.range(0, horizon_hours, 1, 1).select(
        timestamp_at_hour(f"'{first_day}'", "id"), lit(0)
    )
    timeline_df = hourly_requests(
        hourly_df.select("hour", "requests").union(horizon_df)
    )

    hour_window = Window.partitionBy("hour_of_day")
    day_type_window = Window.partitionBy("hour_of_day", "is_weekend")
    day_of_week_window = Window.partitionBy("hour_of_day", "is_weekend", "weekday")
    blend_expr = f"(weeks * on_weekday + {_PRIOR_WEEKS} * on_similar_days) / (weeks + {_PRIOR_WEEKS})"
    return (
        fill_missing_hours(timeline_df, ["requests"])
        .withColumn("known", when(is_history, col("requests")))
        .selectExpr(
            "*",
            "hour(hour) AS hour_of_day",
            "weekday(hour) AS weekday",
            "weekday(hour) >= 5 AS is_weekend",
        )
        .repartition("hour_of_day")
        .withColumns(
            {
                "on_any_day": median("known").over(hour_window),
                "on_similar_days": median("known").over(day_type_window),
                "on_weekday": median("known").over(day_of_week_window),
                "weeks": count("known").over(day_of_week_window),
            }
        )
        .filter(~is_history & is_before_end)
        .selectExpr(
            "hour",
            "requests AS actual",
            f"coalesce({blend_expr}, on_similar_days, on_any_day, 0D) AS predicted",
        )
    )
