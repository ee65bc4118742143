"""Ingestion, compaction and erasure for the raw request log, stored by day alongside its partial aggregates.

Unlike the request table, this log retains duplicate rows because the dashboards count them. Its partitions can be
rewritten safely because the store commits them atomically with the partial aggregates.
"""

import math
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tallydeck.functions.clock import day_of
from tallydeck.operators.calendar import collect_distinct_days
from tallydeck.operators.keyed import null_safe_join
from tallydeck.plans import partials, refresh
from tallydeck.session import cached, run_concurrently, temporary_settings
from tallydeck.sources.tables import records_to_df
from tallydeck.storage.store import TableStore, Version

LOG = "requests_logs"
ROWS_PER_FILE = 500_000

# Broadcasting this many hashed IPs takes about 100 MB.
MAX_BROADCAST_VISITORS = 500_000

# Concurrent writers let a task that spans only a few days skip the sort by day, which would spill full log rows.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class ErasureReport:
    """The days rewritten by an erasure, and the old manifests and directories that may still hold the erased data."""

    days: list[date | None]
    obsolete: list[str]


def deliver(store: TableStore, delivery: int, log: DataFrame) -> bool:
    """Ingest batch number ``delivery`` into the stored log and its partial aggregates. Return whether it was new."""
    with store.updating() as version:
        if is_new := partials.admit(version, delivery):
            with temporary_settings(store.spark, _UNSORTED_WRITE_CONF):
                appended = append(version, log)
            partials.add_rows(version, appended)
    return is_new


def append(version: Version, log: DataFrame, rebalance: bool = True) -> DataFrame:
    """Append rows to the log only and return them as stored. Without ``rebalance``, each task writes its own files."""
    return version.append_days(
        LOG, log.withColumn("day", day_of("created_at")), rebalance
    )


def get_partition_stats(version: Version) -> DataFrame:
    """Return the ``row_count`` and number of data ``files`` per day partition. Only the ``day`` column is read."""
    if not version.folders(LOG):
        return records_to_df(
            version.spark, [], "day date, row_count bigint, files bigint"
        )
    counts_by_file = version.read(LOG).groupBy("day", "_metadata.file_path").count()
    return counts_by_file.groupBy("day").agg(
        expr("sum(count) AS row_count"), expr("count(*) AS files")
    )


def compact(store: TableStore, rows_per_file: int = ROWS_PER_FILE) -> list[date | None]:
    """Compact the day partitions that exceed their target file count and return those days. The data is unchanged."""
    with store.updating() as version:
        stats = [
            (day, math.ceil(rows / rows_per_file), files)
            for day, rows, files in get_partition_stats(version).collect()
        ]
        target_files = {day: target for day, target, files in stats if files > target}
        if target_files:
            plan = [
                {"day": day, "_files": files, "_last_file": total - 1}
                for (day, files), total in zip(
                    target_files.items(), accumulate(target_files.values())
                )
            ]
            plan = records_to_df(
                store.spark, plan, "day date, _files int, _last_file int"
            )
            # Hash on file path and row index, so duplicates of a request are distributed as evenly as other rows.
            log = version.read(LOG, target_files)
            salted = log.withColumn(
                "_draw", xxhash64("_metadata.file_path", "_metadata.row_index")
            )
            partition_id = expr("int(_last_file - pmod(_draw, _files))")
            shuffled = null_safe_join(salted, plan, ["day"]).repartitionById(
                sum(target_files.values()), partition_id
            )
            version.replace_days(
                LOG, shuffled.select(log.columns), target_files, rebalance=False
            )
    return sorted(target_files, key=lambda day: (day is not None, day))


def erase_visitors(
    store: TableStore, rollup_store: TableStore, visitors: DataFrame
) -> ErasureReport:
    """Remove all data for the given visitors, keyed by ``hashed_ip``, from the log, partial aggregates and rollups.

    Only day partitions containing those visitors are rewritten. An interrupted job can be completed by rerunning it.

    No files are physically deleted here. The erasure is complete once a retention job has removed the ``obsolete``
    paths, which belong to earlier versions of both stores and to aborted writes.
    """
    hashed_ips = visitors.filter("hashed_ip IS NOT NULL").select("hashed_ip").distinct()
    with store.updating() as version, cached(hashed_ips):
        if days := _delete_visitor_rows(version, hashed_ips):
            version.notes["erasures"] = version.notes.get("erasures", 0) + 1
    if not (erasure_count := version.notes.get("erasures")):
        return ErasureReport([], [])
    refresh.rebuild_log_rollups(rollup_store, version, f"erasure {erasure_count}")
    return ErasureReport(
        days,
        store.expired_paths(keep_versions=1)
        + rollup_store.expired_paths(keep_versions=1),
    )


def _delete_visitor_rows(version: Version, hashed_ips: DataFrame) -> list[date | None]:
    """Delete the given visitors from the log and its partial aggregates, and return the rewritten days.

    The log and per-visitor aggregates only need an anti join. If ``hashed_ips`` is small enough to broadcast, the join
    preserves their partitioning by day. Otherwise they are shuffled by visitor and then rebalanced by day.
    """
    can_broadcast = hashed_ips.count() <= MAX_BROADCAST_VISITORS
    hashed_ips = broadcast(hashed_ips) if can_broadcast else hashed_ips
    days = collect_distinct_days(
        version.read("clients").join(hashed_ips, "hashed_ip", "semi"), col("day")
    )

    def delete_from_table(name: str) -> None:
        retained = null_safe_join(
            version.read(name, days), hashed_ips, ["hashed_ip"], "anti"
        )
        version.replace_days(name, retained, days, rebalance=not can_broadcast)

    if days:
        visitor_tables = [
            name
            for name, summary in partials.SUMMARIES.items()
            if "hashed_ip" in summary.dimensions
        ]
        with temporary_settings(version.spark, _UNSORTED_WRITE_CONF):
            run_concurrently(
                version.spark,
                [partial(delete_from_table, name) for name in (LOG, *visitor_tables)],
            )
        partials.replace_days(
            version, version.read(LOG, days), days, up_to_date=visitor_tables
        )
    return days
