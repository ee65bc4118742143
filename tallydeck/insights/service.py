"""API health metrics by route, by dimension and over time. As on the dashboard, log rows are not deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, hour, median, weekday

from tallydeck.dashboard.series import HOURS_PER_DAY, hourly_requests
from tallydeck.dashboard.tallies import aggregate_measures, metric_aggregates
from tallydeck.functions.clock import day_of
from tallydeck.functions.requests import IS_ERROR, route_of
from tallydeck.operators.calendar import fill_missing_hours
from tallydeck.operators.keyed import null_safe_join
from tallydeck.operators.ranking import band_of, exact_percentiles
from tallydeck.operators.running import trailing_window_contributions
from tallydeck.storage.scratch import materialized

INCIDENT_ERROR_PCT = 30
ANOMALY_FACTOR = 3


def route_daily_health(log_df: DataFrame) -> DataFrame:
    """Compute requests, visitors, error rate and exact p50 and p95 latency per day and route.

    The first scan counts visitors and builds a latency histogram. The second fetches the latencies in the histogram
    buckets that contain the percentiles.
    """
    keys = ["day", "route"]
    requests_df = log_df.filter("created_at IS NOT NULL").withColumns(
        {"day": day_of("created_at"), "route": route_of("path")}
    )
    histogram_df = (
        requests_df.withColumn("band", band_of("process_time"))
        .selectExpr(
            *keys,
            "status",
            "stack(2, 1, band, NULL, 0, NULL, hashed_ip) AS (weight, band, visitor)",
        )
        .groupBy(*keys, "band")
        .agg(
            expr("sum(weight) AS requests"),
            expr("count(DISTINCT visitor) AS visitors"),
            expr(f"sum(IF({IS_ERROR}, weight, 0)) AS errors"),
        )
    )
    histogram_df = materialized(histogram_df, "route-bands")
    traffic_df = histogram_df.groupBy(keys).agg(
        *metric_aggregates("requests"),
        expr("sum(visitors) AS visitors"),
        *metric_aggregates("error_pct"),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95}
    latency_df = exact_percentiles(
        requests_df,
        keys,
        "process_time",
        percentiles,
        histogram_df.select(*keys, "band", "requests"),
    )
    return null_safe_join(traffic_df, latency_df, keys, "left")


def traffic_cube(measures_df: DataFrame) -> DataFrame:
    """Aggregate metered traffic by version, method and status, with all subtotals.

    ``level`` is a grouping ID bitmask of the rolled-up dimensions (version = 4, method = 2, status = 1), which
    distinguishes a subtotal from a null in the data.

    ``cube`` would shuffle eight copies of every visitor for the distinct count. Instead, each visitor's few dimension
    combinations are co-located first, so the copies are generated, merged and counted within one task.
    """
    grouping_bits = {"api_version": 4, "method": 2, "status": 1}
    measure_cols = ("requests", "metered_ms_sum", "metered_ms_count")
    expanded_df = (
        aggregate_measures(
            measures_df.filter("is_metered"),
            "hashed_ip",
            *grouping_bits,
            measures=measure_cols,
        )
        .repartition("hashed_ip")
        .withColumn(
            "level", expr(f"explode(sequence(0, {sum(grouping_bits.values())}))")
        )
        .withColumns(
            {
                name: expr(f"IF(level & {bit} = 0, {name}, NULL)")
                for name, bit in grouping_bits.items()
            }
        )
    )
    return (
        aggregate_measures(
            expanded_df, "hashed_ip", "level", *grouping_bits, measures=measure_cols
        )
        .groupBy("level", *grouping_bits)
        .agg(
            *metric_aggregates("requests"),
            expr("count(hashed_ip) AS visitors"),
            *metric_aggregates("mean_ms"),
        )
    )


def error_incidents(
    measures_df: DataFrame, min_error_pct: int = INCIDENT_ERROR_PCT
) -> DataFrame:
    """Group consecutive hours with an error rate of at least ``min_error_pct`` percent into incidents."""
    valid_df = measures_df.filter("hour IS NOT NULL")
    # The unpartitioned window is safe because its input has only one row per incident hour.
    incident_hours_df = (
        valid_df.groupBy("hour")
        .agg(*metric_aggregates("requests", "errors", "error_pct"))
        .filter(f"100 * errors >= {min_error_pct} * requests")
        .withColumn(
            "incident",
            expr("hour - row_number() OVER (ORDER BY hour) * INTERVAL 1 HOUR"),
        )
    )
    incidents_df = incident_hours_df.groupBy("incident").agg(
        expr("min(hour) AS started_at"),
        expr("max(hour) + INTERVAL 1 HOUR AS ended_at"),
        expr("sum(requests) AS requests"),
        expr("sum(errors) AS errors"),
        expr("max(error_pct) AS peak_error_pct"),
    )
    affected_visitors_df = (
        valid_df.filter("errors > 0")
        .select("hour", "hashed_ip")
        .distinct()
        .join(incident_hours_df.select("hour", "incident"), "hour")
        .groupBy("incident")
        .agg(*metric_aggregates(visitors_hit="visitors"))
    )
    return incidents_df.join(affected_visitors_df, "incident").drop("incident")


def trailing_service_levels(
    measures_df: DataFrame, window_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Compute service levels over the trailing ``window_hours`` for each hour with traffic.

    Returns the request count, exact visitor count, error rate and percentage of requests under 200 ms.
    """
    measure_cols = ("requests", "errors", "fast")
    activity_df = aggregate_measures(
        measures_df.filter("hour IS NOT NULL"),
        "hashed_ip",
        "hour",
        measures=measure_cols,
    )
    return (
        trailing_window_contributions(
            activity_df, "hashed_ip", "hour", "HOUR", window_hours, measure_cols
        )
        .groupBy("hour")
        .agg(
            *metric_aggregates("requests"),
            expr("sum(entities) AS visitors"),
            *metric_aggregates("error_pct", "under_200ms_pct"),
            expr("min(age) = 0 AS has_traffic"),
        )
        .filter("has_traffic")
        .drop("has_traffic")
    )


def hourly_traffic_anomalies(
    measures_df: DataFrame, factor: float = ANOMALY_FACTOR
) -> DataFrame:
    """Find hours with traffic more than ``factor`` times above or below the median for that weekday and hour.

    Hours with no traffic are included.
    """
    anomaly_type = f"CASE WHEN requests > {factor} * usual THEN 'spike' WHEN {factor} * requests < usual THEN 'drop' END"
    return (
        fill_missing_hours(hourly_requests(measures_df), ["requests"])
        .withColumn(
            "usual",
            median("requests").over(Window.partitionBy(weekday("hour"), hour("hour"))),
        )
        .withColumn("kind", expr(anomaly_type))
        .filter("kind IS NOT NULL")
    )
