"""Incrementally refresh day-partitioned rollups, rewriting only the partitions whose source rows changed.

Every row has ``written_in``, the store version that wrote it, so consumers can read incrementally.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    input_file_name,
    lit,
    xxhash64,
)

from tallydeck.dashboard import tasks
from tallydeck.dashboard.tallies import metric_aggregates, to_request_measures
from tallydeck.functions.clock import day_of, is_in_days, seconds_between
from tallydeck.operators.calendar import collect_distinct_days
from tallydeck.operators.keyed import apply_changes, diff_by_key, require_unique
from tallydeck.session import cached
from tallydeck.storage.store import TableStore, Version

HOURLY_ROLLUP = "hourly_rollup"
RUNS = "runs"
RUN_TOTALS = "run_totals"
DAILY_RUNS = "daily_runs"


def refresh_changed_days(
    store: TableStore, log: DataFrame, by_file_names: bool = False
) -> list[date | None]:
    """Refresh the hourly rollup after inserts and deletes in the log, and return the rewritten days.

    Changes are detected with a stored checksum of each day's ids. Unlike a high-water mark on ``loaded_at``, this
    also detects deleted rows and rows whose load time is missing or out of order.

    If the log is partitioned by ``day`` and a changed file always gets a new name, pass ``by_file_names``. The
    checksums then come from file names and footers, and only the changed partitions are scanned.
    """
    day = col("day") if "day" in log.columns else day_of("created_at")
    hashes = log.select(
        day.alias("day"),
        xxhash64(input_file_name() if by_file_names else "id").alias("mark"),
    )
    checksums = hashes.groupBy("day").agg(
        expr("concat_ws(' ', count(*), bit_xor(mark), sum(mark >> 40))")
    )
    new_checksums = {
        _format_day(value): checksum for value, checksum in checksums.collect()
    }
    with store.updating() as version:
        old_checksums = version.notes.get("rows_taken_in", {})
        changed_keys = sorted(
            k
            for k in new_checksums | old_checksums
            if new_checksums.get(k) != old_checksums.get(k)
        )
        days = [date.fromisoformat(k) if k else None for k in changed_keys]
        if days or HOURLY_ROLLUP not in version:
            rollup = (
                to_request_measures(log.filter(is_in_days(day, days)))
                .groupBy("day", "hour")
                .agg(
                    *metric_aggregates("requests", "visitors", "error_pct", "mean_ms"),
                    _write_version_column(version)
                )
            )
            version.replace_days(HOURLY_ROLLUP, rollup, days)
            version.notes["rows_taken_in"] = new_checksums
    return days


def upsert_runs(store: TableStore, runs: DataFrame) -> list[date]:
    """Upsert crawler runs by id, refresh the affected days of their rollup, and return those days.

    The run table is partitioned by start day. Unchanged rows are ignored, and an updated run also affects its
    previous start and end days. The table and its rollup are published atomically.

    The rollup is computed from a small table of totals by start and end day. That table also holds each day's id range,
    which is used to prune partitions that cannot contain an incoming id.
    """
    incoming = require_unique(runs, ["id"], RUNS).withColumn("day", day_of("debut"))
    with store.updating() as version:
        totals = version.read_or_empty(RUN_TOTALS, _aggregate_run_totals(incoming))
        candidate_days = _find_candidate_days(totals, runs) if RUNS in version else []
        existing = version.read_or_empty(RUNS, incoming, candidate_days).join(
            runs, "id", "left_semi"
        )
        with cached(diff_by_key(existing, incoming, ["id"])) as changes:
            row_images = changes.selectExpr("inline(array_compact(array(old, new)))")
            start_days = collect_distinct_days(row_images, col("day"))
            if not start_days and RUNS in version:
                return []
            affected_days = collect_distinct_days(
                tasks.finished_runs(row_images), explode(array("day", day_of("fin")))
            )
            merged = apply_changes(
                version.read_or_empty(RUNS, incoming, start_days), changes, ["id"]
            )
            version.replace_days(RUNS, merged, start_days)
        unchanged = totals.filter(~is_in_days(col("day"), start_days).eqNullSafe(True))
        version.replace(
            RUN_TOTALS,
            unchanged.union(_aggregate_run_totals(version.read(RUNS, start_days))).hint(
                "rebalance"
            ),
        )
        rollup = _aggregate_daily_runs(version.read(RUN_TOTALS), affected_days).select(
            "*", _write_version_column(version)
        )
        version.replace_days(DAILY_RUNS, rollup, affected_days)
    return affected_days


def _aggregate_run_totals(runs: DataFrame) -> DataFrame:
    return runs.groupBy(
        day_of("debut").alias("day"), day_of("fin").alias("end_day")
    ).agg(
        expr("count(*) AS runs"),
        F.sum(seconds_between("debut", "fin")).alias("seconds"),
        expr("min(id) AS lowest_id"),
        expr("max(id) AS highest_id"),
    )


def _find_candidate_days(totals: DataFrame, runs: DataFrame) -> list[date | None]:
    """Return the stored start days whose id range overlaps that of any start day in ``runs``."""
    stored_ranges = (
        totals.groupBy("day").agg(F.min("lowest_id"), F.max("highest_id")).collect()
    )
    new_ranges = runs.groupBy(day_of("debut")).agg(F.min("id"), F.max("id")).collect()
    return [
        day
        for day, lo, hi in stored_ranges
        if any(lo <= end and start <= hi for _, start, end in new_ranges)
    ]


def _aggregate_daily_runs(totals: DataFrame, days: list[date]) -> DataFrame:
    """Compute the mean duration of finished runs by start day and their count by end day, for the given days."""
    return (
        totals.dropna(subset=["day", "end_day"])
        .selectExpr(
            "stack(2, day, runs, seconds, 0L, end_day, NULL, NULL, runs) (day, started, seconds, ended)"
        )
        .filter(is_in_days(col("day"), days))
        .groupBy("day")
        .agg(
            expr("double(sum(seconds)) / sum(started) AS mean_seconds"),
            expr("sum(ended) AS runs_ended"),
        )
    )


def _write_version_column(version: Version) -> Column:
    return lit(version.number + 1).alias("written_in")


def _format_day(day: date | None) -> str:
    return day.isoformat() if day else ""
