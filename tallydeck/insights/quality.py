"""Data quality checks on the raw tables, used to explain discrepancies and changes in dashboard metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallydeck.functions.clock import day_of, hour_start, seconds_between
from tallydeck.functions.requests import IS_COUNTED, IS_METERED
from tallydeck.operators.keyed import null_safe_join, repeated_keys

# Expected unique key column of each source table.
SOURCE_KEYS = {
    "requests_logs": "id",
    "web_sessions": "session_id",
    "rate_buckets": "key",
    "geo_data": "city",
}

WAIT_MINUTES = (0, 5, 15, 30, 60, 120, 360, 1440, 10080)


def log_quality_daily(log_df: DataFrame) -> DataFrame:
    """Count duplicates, nulls, rate-limit sentinel values and late-arriving log rows per day.

    Distinct ids are counted in a separate aggregation so that the only large shuffle contains just the day and id.
    """
    grouped_by_day = log_df.groupBy(day_of("created_at").alias("day"))
    metrics_df = grouped_by_day.agg(
        expr("count(*) AS total"),
        expr("count_if(hashed_ip IS NULL) AS no_ip"),
        expr("count_if(status IS NULL) AS no_status"),
        expr("count_if(process_time IS NULL) AS no_process_time"),
        expr(f"count(*) - count_if({IS_METERED}) AS unmetered"),
        expr(f"count_if({IS_METERED} AND NOT {IS_COUNTED}) AS uncounted"),
        expr("count_if(loaded_at - created_at > INTERVAL 1 HOUR) AS late"),
        F.max(seconds_between("created_at", "loaded_at"))
        .cast("double")
        .alias("max_delay_seconds"),
    )
    joined_df = null_safe_join(
        metrics_df, grouped_by_day.agg(expr("count(DISTINCT id) AS ids")), ["day"]
    )
    return joined_df.selectExpr(
        "day", "total", "total - ids AS repeats", "* EXCEPT (day, total, ids)"
    )


def log_settling(
    log_df: DataFrame, wait_minutes: Sequence[int] = WAIT_MINUTES
) -> DataFrame:
    """Measure hourly rollup completeness at each delay in ``wait_minutes`` after the hour ends.

    ``rows_pct`` is the percentage of rows loaded by then. ``hours_pct`` is the percentage of hours that were fully
    loaded and therefore final. Rows with a null ``created_at`` or ``loaded_at`` are excluded.
    """
    is_loaded_template = "loaded_at <= hour + INTERVAL 1 HOUR + INTERVAL {} MINUTES"
    loaded_counts_sql = ", ".join(
        f"{wait}, count_if({is_loaded_template.format(wait)})" for wait in wait_minutes
    )
    return (
        log_df.dropna(subset=["created_at", "loaded_at"])
        .withColumn("hour", hour_start("created_at"))
        .groupBy("hour")
        .agg(expr("count(*) AS total"), expr(f"map({loaded_counts_sql}) AS loaded_by"))
        .selectExpr("total", "explode(loaded_by) AS (wait_minutes, loaded)")
        .groupBy("wait_minutes")
        .agg(
            expr("sum(total - loaded) AS rows_missing"),
            expr("100D * sum(loaded) / sum(total) AS rows_pct"),
            expr("100D * count_if(loaded = total) / count(*) AS hours_pct"),
        )
    )


def find_duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    """Return a source table's duplicate key values as strings, with their row counts."""
    key = SOURCE_KEYS[table]
    return repeated_keys(df, key).selectExpr(
        f"'{table}' AS table_name", f"string({key}) AS key_value", "copies"
    )
