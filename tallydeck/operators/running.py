"""Running and trailing totals over time, computed without sorting a whole timeline in one task."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lead, spark_partition_id

from tallydeck.functions.clock import day_of, window_start
from tallydeck.session import run_concurrently
from tallydeck.storage.scratch import materialized

# A task needs 300 to 400 MB to deduplicate this many narrow rows.
ROWS_PER_BLOCK = 1_000_000


def range_partition_into_blocks(df: DataFrame, *order_cols: str) -> DataFrame:
    """Deduplicate and range-partition rows into blocks of similar size, with ``block`` increasing by ``order_cols``.

    Boundaries follow the data rather than fixed time intervals, so a hot key is split even within one timestamp, while
    most entities stay in one block. Spark resamples the boundaries for each action, so use the result once per plan.

    Rows are counted first so that larger inputs produce more blocks rather than larger ones. Each block is a partition,
    and windows or aggregations whose keys include ``block`` run within it, regardless of the shuffle partition count.
    """
    min_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(min_blocks, math.ceil(df.count() / ROWS_PER_BLOCK))
    partitioned_df = df.repartitionByRange(n_blocks, *order_cols).withColumn(
        "block", spark_partition_id()
    )
    return partitioned_df.distinct().repartitionById(n_blocks, "block")


def running_totals(
    events_df: DataFrame, measures: Sequence[str], restart_daily: bool = False
) -> DataFrame:
    """Return one row per timestamp ``at``, with each measure's sum and its inclusive running ``total_<measure>``.

    Each total combines three parts: previous days, previous minutes of the day, and the running sum within the minute.
    Only the last part grows with data volume, and it is partitioned by minute.
    """
    sum_exprs = [expr(f"sum({measure}) AS {measure}") for measure in measures]
    minute = window_start("at", 1).alias("minute")

    def sum_preceding(window: WindowSpec, measure: str) -> Column:
        return F.sum(measure).over(window) - col(measure)

    minutes_df = events_df.groupBy(day_of("at").alias("day"), minute).agg(*sum_exprs)
    offsets = {
        measure: sum_preceding(Window.partitionBy("day").orderBy("minute"), measure)
        for measure in measures
    }
    if not restart_daily:
        days_df = minutes_df.groupBy("day").agg(*sum_exprs)
        day_offsets = [
            sum_preceding(Window.orderBy("day"), measure).alias(f"earlier_{measure}")
            for measure in measures
        ]
        minutes_df = minutes_df.join(days_df.select("day", *day_offsets), "day")
        offsets = {
            measure: offset + col(f"earlier_{measure}")
            for measure, offset in offsets.items()
        }
    offsets_df = minutes_df.select(
        "minute",
        *[offset.alias(f"opening_{measure}") for measure, offset in offsets.items()],
    )

    running_window = Window.partitionBy("minute").orderBy("at")
    return (
        events_df.groupBy("at")
        .agg(*sum_exprs)
        .withColumn("minute", minute)
        .withColumns(
            {
                f"within_{measure}": F.sum(measure).over(running_window)
                for measure in measures
            }
        )
        .join(offsets_df, "minute")
        .selectExpr(
            "at",
            *measures,
            *[
                f"opening_{measure} + within_{measure} AS total_{measure}"
                for measure in measures
            ],
        )
    )


def totals_before(
    events_df: DataFrame, cutoffs_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure over the events strictly before each distinct timestamp ``at`` in ``cutoffs_df``.

    The first scan aggregates events by second, so its output is bounded by the time range. The second scan selects
    events in the seconds that contain a cutoff, and only those are shuffled as individual rows.
    """
    second = F.window("at", "1 second")["start"].alias("second")
    minute = window_start("at", 1).alias("minute")
    second_bit = expr("shiftleft(1L, int((at - minute) DIV INTERVAL 1 SECOND))")
    cutoffs_df = cutoffs_df.select("at").distinct()
    markers_df = cutoffs_df.selectExpr("at", *["0"] * len(measures), "false")
    timeline_df = events_df.selectExpr("at", *measures, "true AS is_event").union(
        markers_df
    )

    seconds_df = (
        timeline_df.groupBy(second)
        .agg(*[F.sum(measure) for measure in measures])
        .toDF("at", *measures)
    )
    # Encode the seconds that contain a cutoff as one bitmask per minute, which is small enough for Spark to broadcast.
    bitmasks_df = (
        cutoffs_df.select("at", minute)
        .groupBy("minute")
        .agg(bit_or(second_bit).alias("seconds"))
    )
    writes = [
        partial(materialized, seconds_df, "seconds"),
        partial(materialized, bitmasks_df, "wanted-seconds"),
    ]
    seconds_df, bitmasks_df = run_concurrently(events_df.sparkSession, writes)

    offset_exprs = [
        f"total_{measure} - {measure} AS opening_{measure}" for measure in measures
    ]
    running_window = (
        Window.partitionBy("second")
        .orderBy("at", "is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline_df.select("*", minute)
        .join(bitmasks_df, "minute")
        .filter(col("seconds").bitwiseAND(second_bit) != 0)
        .select("at", second, "is_event", *measures)
        .withColumns(
            {measure: F.sum(measure).over(running_window) for measure in measures}
        )
        .filter("NOT is_event")
        .join(
            running_totals(seconds_df, measures).selectExpr(
                "at AS second", *offset_exprs
            ),
            "second",
        )
        .selectExpr(
            "at",
            *[f"opening_{measure} + {measure} AS {measure}" for measure in measures],
        )
    )


def trailing_window_contributions(
    activity_df: DataFrame,
    entity_col: str,
    period_col: str,
    unit: str,
    window_size: int,
    measures: Sequence[str],
) -> DataFrame:
    """Compute each period's contribution to the trailing windows covering it, for exact sliding distinct counts.

    ``activity_df`` has one row per entity and period, a date or timestamp at ``unit`` granularity (DAY or HOUR). In the
    result, ``period_col`` is the end of a window of ``window_size`` periods, and ``age`` is the number of periods from
    the contribution to that end. Summed per window, ``measures`` give the window's totals and ``entities`` its distinct
    non-null entity count, because each entity counts only in its last active period within the window.

    Rows are pre-aggregated by period and gap to the entity's next activity, so the cost of exploding them into
    ``window_size`` windows does not grow with data volume.
    """
    interval = f"INTERVAL 1 {unit}"
    return (
        activity_df.withColumn(
            "_next",
            lead(period_col).over(Window.partitionBy(entity_col).orderBy(period_col)),
        )
        .groupBy(
            period_col,
            expr(
                f"least((_next - {period_col}) DIV {interval}, {window_size}) AS _reach"
            ),
        )
        .agg(
            expr(f"count({entity_col}) AS _entities"),
            *[expr(f"sum({name}) AS {name}") for name in measures],
        )
        .withColumn("age", expr(f"explode(sequence(0, {window_size - 1}))"))
        .selectExpr(
            f"{period_col} + CAST(age AS INTERVAL {unit}) AS {period_col}",
            "age",
            "IF(age < _reach, _entities, 0) AS entities",
            *measures,
        )
    )
