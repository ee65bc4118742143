"""Keep aggregates in sync with an input directory by incrementally ingesting new files.

The store tracks each ingested file with its size and modification time, so it also detects deleted or rewritten files.
For the log, it records which days each file covers and recomputes only the affected days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallydeck.functions.clock import day_of, is_in_days
from tallydeck.operators.calendar import collect_distinct_days
from tallydeck.plans import partials
from tallydeck.session import run_concurrently
from tallydeck.sources.schemas import SCHEMAS
from tallydeck.sources.tables import (
    escape_glob_paths,
    read_checked,
    read_folders,
    require_columns_in_every_file,
)
from tallydeck.storage.store import TableStore, Version

LOG_FILES = "log_files"
SESSION_FILES = "session_files"
SESSION_COUNTS = "session_counts"

_LOG, _SESSIONS = "requests_logs", "web_sessions"
_FILE_KEY = ["path", "size", "modified"]


def sync_log_files(store: TableStore, path: str) -> Version:
    """Sync the daily partial aggregates with the log files at ``path`` and return the published version."""
    with store.updating() as version:
        if LOG_FILES in version:
            _apply_log_changes(version, _list_files(store.spark, path))
        else:
            log = read_checked(store.spark, path, _LOG)
            _ingest_log_files(version, log, _days_by_file(log))
    return version


def sync_session_files(store: TableStore, path: str) -> DataFrame:
    """Sync and return session counts by website, country and city. A deleted or rewritten file forces a full reload."""
    listing = _list_files(store.spark, path)
    with store.updating() as version:
        if (
            SESSION_FILES in version
            and not version.read(SESSION_FILES)
            .join(listing, _FILE_KEY, "anti")
            .isEmpty()
        ):
            version.drop(SESSION_FILES, SESSION_COUNTS)
        new_paths = _collect_paths(
            listing.join(
                version.read_or_empty(SESSION_FILES, listing), _FILE_KEY, "anti"
            )
        )
        if new_paths or SESSION_COUNTS not in version:
            keys = ["website_id", "country", "city"]
            new_sessions = _read_new_files(
                store.spark, new_paths, _SESSIONS
            ).selectExpr(*keys, "1L AS sessions")
            combined = version.read_or_empty(SESSION_COUNTS, new_sessions).union(
                new_sessions
            )
            version.replace(
                SESSION_COUNTS,
                combined.groupBy(keys).agg(expr("sum(sessions) AS sessions")),
            )
            version.replace(SESSION_FILES, listing.hint("rebalance"))
    return version.read(SESSION_COUNTS)


def _apply_log_changes(version: Version, listing: DataFrame) -> None:
    ingested_files = version.read(LOG_FILES)
    new_files = listing.join(ingested_files, _FILE_KEY, "anti")
    if stale_days := collect_distinct_days(
        ingested_files.join(listing, _FILE_KEY, "anti"), col("day")
    ):
        unchanged_files = ingested_files.join(listing, _FILE_KEY, "semi")
        _recompute_days(version, unchanged_files, stale_days)
        version.replace(LOG_FILES, unchanged_files)
    if new_paths := _collect_paths(new_files):
        log = _read_new_files(version.spark, new_paths, _LOG)
        _ingest_log_files(
            version, log, new_files.join(_days_by_file(log), _FILE_KEY, "left")
        )


def _ingest_log_files(version: Version, log: DataFrame, files: DataFrame) -> None:
    run_concurrently(
        version.spark,
        [
            lambda: partials.add_rows(version, log),
            lambda: version.append(LOG_FILES, files),
        ],
    )


def _recompute_days(
    version: Version, files: DataFrame, days: list[date | None]
) -> None:
    log = read_folders(
        version.spark,
        SCHEMAS[_LOG],
        _collect_paths(files.filter(is_in_days(col("day"), days))),
    )
    partials.replace_days(
        version, log.filter(is_in_days(day_of("created_at"), days)), days
    )


def _days_by_file(log: DataFrame) -> DataFrame:
    return log.select(
        *_file_key_columns(), day_of("created_at").alias("day")
    ).distinct()


def _read_new_files(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    if paths:
        require_columns_in_every_file(spark, paths, table)
    return read_folders(spark, SCHEMAS[table], paths)


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile").select(*_file_key_columns())


def _collect_paths(files: DataFrame) -> list[str]:
    return escape_glob_paths(
        row.path for row in files.select("path").distinct().collect()
    )


def _file_key_columns() -> list[Column]:
    fields = ("file_path", "file_size", "file_modification_time")
    return [
        col(f"_metadata.{field}").alias(name)
        for field, name in zip(fields, _FILE_KEY, strict=True)
    ]
