"""Streaming sinks that apply each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallydeck.operators.keyed import upsert
from tallydeck.session import cached
from tallydeck.storage.store import TableStore, Version


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger of ``every``, or an ``availableNow`` trigger if it is not set."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def write_stream_to_store(
    stream_df: DataFrame,
    store: TableStore,
    job: str,
    apply_batch: Callable[[Version, DataFrame], object],
    every: str | None,
    is_aggregate: bool = False,
) -> StreamingQuery:
    """Apply each micro-batch of a stream, or the updated rows of a streaming aggregate, to a store.

    The batch id is committed with the batch's writes, so a batch replayed after a restart is skipped. Batch ids are
    only meaningful within one checkpoint, so a job that has lost its checkpoint fails instead of skipping new batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checkpoint_id = store.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with store.updating() as version:
            progress = version.notes.setdefault(
                f"stream:{job}", {"checkpoint_id": checkpoint_id, "last_batch": -1}
            )
            if progress["checkpoint_id"] != checkpoint_id:
                raise RuntimeError(
                    f"{store.folder.root} was fed from a checkpoint of {job} that is gone"
                )
            if batch_id > progress["last_batch"]:
                apply_batch(version, batch_df)
                progress["last_batch"] = batch_id

    def process_aggregate_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Spark commits aggregation state when it evaluates the batch, so evaluate it fully and once, even on replay.
        with cached(updates_df):
            updates_df.count()
            process_batch(updates_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_aggregate_batch if is_aggregate else process_batch
    )
    return start(writer, store.folder.path(f"checkpoint/{job}"), every)


def upsert_stream_to_store(
    aggregate_df: DataFrame,
    store: TableStore,
    name: str,
    keys: Sequence[str],
    every: str | None,
    keep: str = "true",
    buckets: int = 1,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a stored table, retaining only rows that match the SQL predicate ``keep``.

    The table is hash-partitioned by ``keys``, and the number of ``buckets`` is fixed when it is created. Each batch
    rewrites only the buckets that contain updated keys.
    """

    def upsert_batch(version: Version, updates_df: DataFrame) -> None:
        bucket = pmod(xxhash64(*keys), lit(version.notes[f"buckets:{name}"]))
        if affected_buckets := {
            bucket_id for (bucket_id,) in updates_df.select(bucket).distinct().collect()
        }:
            merged_df = upsert(
                version.read_buckets(name, affected_buckets), updates_df, keys
            ).filter(keep)
            version.replace_buckets(name, merged_df, bucket, affected_buckets)

    with store.updating() as version:
        version.declare(name, aggregate_df)
        version.notes.setdefault(f"buckets:{name}", buckets)
    return write_stream_to_store(
        aggregate_df, store, name, upsert_batch, every, is_aggregate=True
    )
