"""A versioned store of named Parquet tables with atomic multi-table commits.

Every write goes to a new folder. The data becomes visible when a small manifest, which lists the folders of every
table, is renamed into place::

    root/manifests/0000000002.json
    root/tables/<name>/<write>/                    a full table, or rows appended to it
    root/tables/<name>/<write>/dt=2025-03-01/      one partition of a day-partitioned table
    root/tables/<name>/<write>/bucket=7/           one bucket of a table hash-partitioned by key

The manifest also holds job metadata in ``notes`` (refresh times, the last processed batch), so progress is committed
atomically with the data it describes. A job that fails midway leaves only unreferenced folders and needs no cleanup.
Nothing is overwritten or deleted, so a reader's DataFrame stays valid while later versions are published.
"""

import json
import logging
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallydeck.sources.tables import read_folders
from tallydeck.storage.files import Folder

logger = logging.getLogger(__name__)

# Once a table has this many folders, the next append compacts it into a single folder.
MAX_APPENDED_FOLDERS = 32

_NULL_PARTITION = "undated"


class ConcurrentPublishError(RuntimeError):
    """Raised when another job has published a version since this job read the store."""


@dataclass
class Version:
    """A snapshot of a store's tables and job metadata (``notes``).

    Write methods persist data files and update only this object. Other readers see the changes once it is passed to
    :meth:`TableStore.publish`. Different tables may be written from different threads.
    """

    spark: SparkSession
    folder: Folder
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def manifest(self) -> str:
        """Serialize the tables and notes to the JSON manifest that gets published."""
        return json.dumps({"tables": self.tables, "notes": self.notes}, sort_keys=True)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, relative to the store root."""
        return list(self.tables[name]["folders"]) if name in self else []

    def folders_per_day(self, name: str) -> Counter[date | None]:
        """Count the folders for each day of a day-partitioned table."""
        return Counter(map(_parse_partition_day, self.folders(name)))

    def read(self, name: str, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read a table, or only the given ``days`` of a day-partitioned table."""
        if name not in self:
            raise KeyError(f"{self.folder.root} has no table {name!r}")
        folders = self.folders(name)
        if days is not None:
            requested_days = set(days)
            folders = [
                folder
                for folder in folders
                if _parse_partition_day(folder) in requested_days
            ]
        return self._read(name, folders)

    def read_buckets(self, name: str, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets of a hash-partitioned table."""
        return self._read(
            name,
            [
                folder
                for folder in self.folders(name)
                if _parse_partition_bucket(folder) in buckets
            ],
        )

    def read_or_empty(
        self,
        name: str,
        template_df: DataFrame,
        days: Iterable[date | None] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with the schema of ``template_df`` for a missing table."""
        return (
            self.read(name, days)
            if name in self
            else read_folders(self.spark, template_df.schema, [])
        )

    def declare(self, name: str, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df`` if it does not exist."""
        if name not in self:
            self._point(name, template_df, [])

    def drop(self, *names: str) -> None:
        """Drop tables from this version. Their files remain until they expire."""
        for name in names:
            self.tables.pop(name, None)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        self._point(name, df, [self._write(name, df)])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as read back from storage."""
        new_folder = self._write(name, df)
        self._point(name, df, [*self.folders(name), new_folder])
        if len(self.folders(name)) > MAX_APPENDED_FOLDERS:
            self.replace(name, self.read(name).hint("rebalance"))
        return self._read(name, [new_folder])

    def replace_buckets(
        self, name: str, df: DataFrame, bucket: Column, buckets: Collection[int]
    ) -> None:
        """Replace ``buckets`` with ``df``, partitioned by the ``bucket`` expression. Other buckets keep their files."""
        retained_folders = [
            folder
            for folder in self.folders(name)
            if _parse_partition_bucket(folder) not in buckets
        ]
        self._point(
            name,
            df,
            retained_folders
            + self._write_parts(name, df, "bucket", bucket, rebalance=True),
        )

    def replace_days(
        self,
        name: str,
        df: DataFrame,
        days: Iterable[date | None],
        rebalance: bool = True,
    ) -> None:
        """Replace the given days with ``df``, partitioned by its ``day`` column. Other partitions keep their files.

        A listed day with no rows is left empty. Without ``rebalance``, each partition of ``df`` writes its own files.
        """
        target_days = set(days)
        new_folders = self._write_days(name, df, rebalance)
        if unexpected_folders := [
            folder
            for folder in new_folders
            if _parse_partition_day(folder) not in target_days
        ]:
            raise ValueError(
                f"rows of {name} lie outside the days to replace: {unexpected_folders}"
            )
        self._point(
            name,
            df,
            [
                folder
                for folder in self.folders(name)
                if _parse_partition_day(folder) not in target_days
            ]
            + new_folders,
        )

    def append_days(
        self, name: str, df: DataFrame, rebalance: bool = True
    ) -> DataFrame:
        """Append rows partitioned by ``day``, creating the table if needed, and return them as read back from storage."""
        new_folders = self._write_days(name, df, rebalance)
        self._point(name, df, self.folders(name) + new_folders)
        return self._read(name, new_folders)

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name]["schema"])
        return read_folders(
            self.spark, schema, [self.folder.path(folder) for folder in folders]
        )

    def _write_days(self, name: str, df: DataFrame, rebalance: bool) -> list[str]:
        return self._write_parts(
            name,
            df,
            "dt",
            expr(f"coalesce(string(day), '{_NULL_PARTITION}')"),
            rebalance,
        )

    def _write_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        partition_expr: Column,
        rebalance: bool,
    ) -> list[str]:
        output_df = df.withColumn(partition_col, partition_expr)
        target = self._write(
            name,
            output_df.hint("rebalance", partition_col) if rebalance else output_df,
            partition_col,
        )
        return [
            f"{target}/{folder}"
            for folder in self.folder.names(f"{target}/{partition_col}=*")
        ]

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        target = f"tables/{name}/{self.number + 1:010d}-{uuid4().hex[:12]}"
        df.write.parquet(
            self.folder.path(target), partitionBy=list(partition_by) or None
        )
        return target

    def _point(self, name: str, df: DataFrame, folders: list[str]) -> None:
        self.tables[name] = {"schema": df.schema.jsonValue(), "folders": folders}


class TableStore:
    """A folder of versioned tables that supports a single writer and any number of concurrent readers.

    With ``salvage``, an unreadable latest manifest does not raise. The store falls back to the tables of the last
    readable manifest, without its notes. Use this only for tables that can be rebuilt from their sources.
    """

    def __init__(self, spark: SparkSession, root: str, salvage: bool = False) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self._salvage = salvage

    def latest(self) -> Version:
        """Return the latest published version, or an empty version if there is none."""
        name = self.folder.last_name("manifests/*.json")
        latest_number = _parse_manifest_number(name) if name else 0
        for number in range(latest_number, 0, -1):
            try:
                tables, notes = self._read_manifest(number)
            except (OSError, ValueError) as error:
                if not self._salvage:
                    raise
                logger.warning(
                    "Passing over manifest %d of %s: %s",
                    number,
                    self.folder.root,
                    error,
                )
            else:
                return Version(
                    self.spark,
                    self.folder,
                    latest_number,
                    tables,
                    notes if number == latest_number else {},
                )
        return Version(self.spark, self.folder, latest_number)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest published version."""
        return self.latest().read(name)

    @contextmanager
    def updating(self) -> Iterator[Version]:
        """Yield the latest version and publish it on exit, unless the block raised or changed nothing."""
        version = self.latest()
        original_manifest = version.manifest()
        yield version
        if version.manifest() != original_manifest:
            self.publish(version)

    def publish(self, version: Version) -> None:
        """Atomically commit ``version``, making all of its writes visible to readers."""
        try:
            self.folder.create_text(
                _format_manifest_name(version.number + 1), version.manifest()
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{self.folder.root} has moved past version {version.number}"
            ) from error
        version.number += 1

    def create_views(self) -> list[str]:
        """Register each table's current snapshot as a temporary view of the same name and return the names."""
        version = self.latest()
        for name in version.tables:
            version.read(name).createOrReplaceTempView(name)
        return list(version.tables)

    def expired_paths(self, keep_versions: int) -> list[str]:
        """List the manifests and folders not referenced by the last ``keep_versions`` versions, for a retention job.

        Writes for an unpublished version are never listed, because their job may still be running.
        """
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        versions = [
            _parse_manifest_number(name)
            for name in self.folder.names("manifests/*.json")
        ]
        retained_tables = [
            table
            for number in versions[-keep_versions:]
            for table in self._read_manifest(number)[0].values()
        ]
        referenced_folders = {
            folder for table in retained_tables for folder in table["folders"]
        }
        referenced_write_folders = {
            "/".join(folder.split("/")[:3]) for folder in referenced_folders
        }

        expired = [
            _format_manifest_name(number) for number in versions[:-keep_versions]
        ]
        for write_folder in self._writes(up_to_version=max(versions, default=0)):
            if write_folder in referenced_write_folders:
                partitions = [
                    f"{write_folder}/{partition}"
                    for partition in self.folder.names(f"{write_folder}/*=*")
                ]
                expired += [
                    partition
                    for partition in partitions
                    if partition not in referenced_folders
                ]
            else:
                expired.append(write_folder)
        return [self.folder.path(name) for name in expired]

    def _writes(self, up_to_version: int) -> list[str]:
        return [
            f"tables/{name}/{write_id}"
            for name in self.folder.names("tables/*")
            for write_id in self.folder.names(f"tables/{name}/*")
            if int(write_id.partition("-")[0]) <= up_to_version
        ]

    def _read_manifest(self, number: int) -> tuple[dict, dict]:
        match json.loads(self.folder.read_text(_format_manifest_name(number))):
            case {"tables": dict(tables), "notes": dict(notes)}:
                return tables, notes
        raise ValueError(
            f"{self.folder.path(_format_manifest_name(number))} is not a manifest"
        )


def _format_manifest_name(number: int) -> str:
    return f"manifests/{number:010d}.json"


def _parse_manifest_number(name: str) -> int:
    return int(name.removesuffix(".json"))


def _parse_partition_bucket(folder: str) -> int:
    return int(folder.rpartition("/bucket=")[2])


def _parse_partition_day(folder: str) -> date | None:
    partition_value = folder.rpartition("/dt=")[2]
    return (
        None
        if partition_value == _NULL_PARTITION
        else date.fromisoformat(partition_value)
    )
