"""Request log storage: plain Parquet partitioned by day, readable by any engine."""

from collections.abc import Collection, Mapping
from datetime import date
from secrets import randbits
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallydeck.functions.clock import is_in_days
from tallydeck.operators.keyed import prefilter_by_keys
from tallydeck.sources.schemas import SCHEMAS
from tallydeck.sources.tables import read_folders
from tallydeck.storage.files import Folder

_STORED_SCHEMA = StructType([*SCHEMAS["requests_logs"], StructField("day", DateType())])
_QUARANTINE_SCHEMA = StructType([*_STORED_SCHEMA, StructField("reason", StringType())])
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IdRange(NamedTuple):
    """The minimum id, maximum id and row count of a set of requests from one day."""

    lowest: int
    highest: int
    rows: int


IdRangesByDay = Mapping[date | None, IdRange]


def collect_id_ranges(requests_df: DataFrame) -> IdRangesByDay:
    """Collect the request id range and row count for each ``day``."""
    ranges_df = requests_df.groupBy("day").agg(F.min("id"), F.max("id"), count("*"))
    return {day: IdRange(*stats) for day, *stats in ranges_df.collect()}


class RequestTable:
    """A single-writer table with requests under ``requests/day=...`` and rejected requests under ``quarantine``.

    Requests are deduplicated by id. Duplicates share the same day, so a write only checks ids in the partitions it
    touches. This makes writes idempotent, even after a failure that left only some of their files.

    Files are sorted by id, so only the Parquet pages that overlap the incoming id ranges are read from those
    partitions. The remaining stored ids are filtered by the incoming ids before any shuffle, unless there are too many
    incoming ids to broadcast.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read the stored requests with their ``day`` column, pruning partitions to ``days`` if given."""
        partitions = self.folder.names("requests/day=*")
        if days is not None:
            partitions = sorted(
                {f"day={day or _NULL_PARTITION}" for day in days}.intersection(
                    partitions
                )
            )
        base = self.folder.path("requests")
        return read_folders(
            self.spark,
            _STORED_SCHEMA,
            [f"{base}/{name}" for name in partitions],
            basePath=base,
        )

    def read_quarantine(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read the quarantined requests with their ``day`` and ``reason`` columns."""
        df = read_folders(
            self.spark,
            _QUARANTINE_SCHEMA,
            list(map(self.folder.path, self.folder.names("quarantine"))),
        )
        return df if days is None else df.filter(is_in_days(col("day"), days))

    def insert(
        self, requests_df: DataFrame, id_ranges: IdRangesByDay | None = None
    ) -> None:
        """Insert requests that are not already stored or quarantined. If given, ``id_ranges`` must cover the input."""
        new_requests_df = self._unseen(
            requests_df, id_ranges or collect_id_ranges(requests_df)
        )
        self._append(
            new_requests_df.hint("rebalance", "day").sortWithinPartitions("day", "id"),
            "requests",
            ["day"],
        )

    def quarantine(
        self, rejected_df: DataFrame, id_ranges: IdRangesByDay | None = None
    ) -> None:
        """Quarantine requests not already stored or quarantined. If given, ``id_ranges`` must cover the input."""
        self._append(
            self._unseen(rejected_df, id_ranges or collect_id_ranges(rejected_df)),
            "quarantine",
            None,
        )

    def rival_ids(self, requests_df: DataFrame, id_ranges: IdRangesByDay) -> DataFrame:
        """Return the stored and quarantined ids to deduplicate the incoming requests against."""
        existing_ids_df = (
            self.read(id_ranges)
            .select("id")
            .union(self.read_quarantine(id_ranges).select("id"))
        )
        range_filter = " OR ".join(
            f"id BETWEEN {id_range.lowest}L AND {id_range.highest}L"
            for id_range in id_ranges.values()
        )
        n_requests = sum(id_range.rows for id_range in id_ranges.values())
        return prefilter_by_keys(
            existing_ids_df.filter(range_filter or "false"),
            requests_df.select("id"),
            n_requests,
        )

    def _unseen(self, requests_df: DataFrame, id_ranges: IdRangesByDay) -> DataFrame:
        return requests_df.dropDuplicates(["id"]).join(
            self.rival_ids(requests_df, id_ranges), "id", "left_anti"
        )

    def _append(self, df: DataFrame, name: str, partition_by: list[str] | None) -> None:
        # Use a random attempt id. A killed write leaves completed task output behind, which a later write with the same
        # attempt id would commit along with its own.
        writer = df.write.option("mapreduce.job.application.attempt.id", randbits(31))
        writer.parquet(self.folder.path(name), mode="append", partitionBy=partition_by)
