"""Approximate aggregations that shuffle mergeable, bounded-size sketches instead of each group's raw values."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    percentile_approx,
)

from tallydeck.dashboard.params import with_param_map
from tallydeck.dashboard.series import HOURS_PER_DAY
from tallydeck.dashboard.tallies import metric_aggregates
from tallydeck.functions.clock import hour_start, week_start
from tallydeck.functions.requests import IS_METERED
from tallydeck.operators.keyed import union_all

# 2^14 HyperLogLog registers use at most 16 KB with a 0.8% standard error, so a 5% error is six standard deviations.
HLL_PRECISION = 14

# Approximate percentiles have a relative rank error of at most 1 / 2000.
PERCENTILE_ACCURACY = 2000

HEAVY_HITTER_MIN_SHARE = 0.002

# A frequent-items sketch with m counters overestimates a count by at most 3.5 / m of its total input. This many
# counters per heavy hitter limits the error to about 1/14 of the heavy-hitter threshold.
_COUNTERS_PER_HEAVY_ITEM = 48

# A row can contain many parameter names, so names are hash-partitioned across multiple sketches.
NAME_SKETCHES = 64

# Frequent-items sketches are large, so pre-merge them in batches of this many input partitions to avoid merging them
# all in one task.
_MERGE_FAN_IN = 512


def daily_sketches(measures_df: DataFrame) -> DataFrame:
    """Compute exact request counts and HyperLogLog sketches of visitors and metered API keys per day."""
    return measures_df.groupBy("day").agg(
        *metric_aggregates("requests"),
        _build_hll_sketch("hashed_ip").alias("visitors"),
        _build_hll_sketch("metered_key").alias("keys"),
    )


def period_estimates(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct visitors and API keys using only :func:`daily_sketches` output."""
    dated_df = sketches_df.filter("day IS NOT NULL")
    agg_exprs = [
        *metric_aggregates("requests"),
        _estimate_distinct_count("visitors").alias("visitors_estimate"),
        _estimate_distinct_count("keys").alias("keys_estimate"),
    ]
    estimates_by_grain = {
        "day": dated_df.groupBy(col("day").alias("period_start")).agg(*agg_exprs),
        "week": dated_df.groupBy(week_start("day").alias("period_start")).agg(
            *agg_exprs
        ),
        "all": sketches_df.agg(expr("date(NULL) AS period_start"), *agg_exprs),
    }
    return union_all(
        df.selectExpr(f"'{grain}' AS grain", "*")
        for grain, df in estimates_by_grain.items()
    )


def hourly_visitor_estimates(measures_df: DataFrame) -> DataFrame:
    """Estimate distinct visitors for each hour with traffic, its trailing 24 hours and its hour of day.

    The hour-of-day estimate uses only metered requests, matching the hour-of-day profile. All three estimates are
    computed in a single pass over the log.
    """
    hour_of_day_sketch = hll_union_agg("metered_visitors").over(
        Window.partitionBy(hour("hour"))
    )
    return (
        measures_df.filter("hour IS NOT NULL")
        .groupBy("hour")
        .agg(
            *metric_aggregates("requests"),
            _build_hll_sketch("hashed_ip").alias("visitors"),
            _build_hll_sketch("IF(is_metered, hashed_ip, NULL)").alias(
                "metered_visitors"
            ),
        )
        .withColumn("hour_of_day_estimate", hll_sketch_estimate(hour_of_day_sketch))
        .withColumn("age", expr(f"explode(sequence(0, {HOURS_PER_DAY - 1}))"))
        .groupBy(expr("hour + age * INTERVAL 1 HOUR AS hour"))
        .agg(
            expr("max(IF(age = 0, requests, NULL)) AS requests"),
            expr(
                "max(IF(age = 0, hll_sketch_estimate(visitors), NULL)) AS hour_estimate"
            ),
            _estimate_distinct_count("visitors").alias("trailing_estimate"),
            expr(
                "max(IF(age = 0, hour_of_day_estimate, NULL)) AS hour_of_day_estimate"
            ),
        )
        .filter("requests IS NOT NULL")
    )


def hourly_latency_percentiles(log_df: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency and exact maximum latency of metered requests per hour."""
    return (
        log_df.filter(
            f"{IS_METERED} AND created_at IS NOT NULL AND process_time IS NOT NULL"
        )
        .groupBy(hour_start("created_at").alias("hour"))
        .agg(
            expr("count(*) AS samples"),
            percentile_approx(
                "process_time", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
            ).alias("ms"),
            expr("max(process_time) AS max_ms"),
        )
        .selectExpr(
            "hour",
            "samples",
            "ms[0] AS p50_ms",
            "ms[1] AS p95_ms",
            "ms[2] AS p99_ms",
            "max_ms",
        )
    )


def heavy_hitters(
    log_df: DataFrame,
    min_share: float = HEAVY_HITTER_MIN_SHARE,
    num_param_sketches: int = NAME_SKETCHES,
) -> DataFrame:
    """Find visitors, paths and parameter names that occur in at least ``min_share`` of log rows, in a single scan.

    Every item that meets the threshold is returned, and none below half of it. The error in each count is less than
    ``min_share / 2`` of the total row count. For parameter names, the last two guarantees hold as long as rows average
    at most ``3.5 * num_param_sketches`` names.
    """
    num_counters = math.ceil(_COUNTERS_PER_HEAVY_ITEM / min_share)
    items_sql = "concat(array(hashed_ip, path), coalesce(map_keys(param_map), array()))"
    sketch_sql = f"approx_top_k_accumulate(item, {num_counters}) FILTER (WHERE item IS NOT NULL) AS frequent"
    # Sketch 0 tracks visitors and receives one item per log row, so its input count is the total row count.
    # Sketch 1 tracks paths, and the remaining sketches track parameter names.
    return (
        with_param_map(
            log_df.withColumn("params", expr("IF(contains(params, ':'), params, NULL)"))
        )
        .selectExpr(f"posexplode({items_sql}) AS (position, item)")
        .groupBy(
            expr(
                f"IF(position < 2, position, 2 + pmod(hash(item), {num_param_sketches})) AS sketch"
            ),
            expr(f"spark_partition_id() DIV {_MERGE_FAN_IN} AS batch"),
        )
        .agg(expr(sketch_sql), expr("count(*) AS offered"))
        .groupBy("sketch")
        .agg(
            expr(f"approx_top_k_combine(frequent, {num_counters}) AS frequent"),
            expr("sum(offered) AS offered"),
        )
        .selectExpr(
            "sketch", "frequent", "sum(IF(sketch = 0, offered, 0)) OVER () AS log_rows"
        )
        .selectExpr(
            "elt(least(sketch, 2) + 1, 'hashed_ip', 'path', 'param') AS dimension",
            f"inline(approx_top_k_estimate(frequent, {num_counters})) (item, requests_estimate)",
            "log_rows",
        )
        .filter(col("requests_estimate") >= 0.75 * min_share * col("log_rows"))
        .drop("log_rows")
    )


def _build_hll_sketch(value_sql: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first because ``hll_sketch_agg`` ignores empty strings."""
    return expr(
        f"hll_sketch_agg(IF({value_sql} IS NULL, NULL, xxhash64({value_sql})), {HLL_PRECISION})"
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return expr(f"coalesce(hll_sketch_estimate(hll_union_agg({sketch_col})), 0)")
