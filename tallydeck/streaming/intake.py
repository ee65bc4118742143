"""Streaming ingestion into the batch jobs' tables. Queries are stateless; the tables track what has been processed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallydeck.functions.clock import day_of
from tallydeck.plans.enrichment import AnswerSource, enrich
from tallydeck.plans.partials import add_rows
from tallydeck.session import cached
from tallydeck.storage.request_table import RequestTable
from tallydeck.storage.store import TableStore
from tallydeck.streaming.sinks import write_stream_to_store, start


def ingest_request_stream(
    log: DataFrame, table: RequestTable, every: str | None = None
) -> StreamingQuery:
    """Ingest each request exactly once, even if it is undated or if it or a duplicate arrives arbitrarily late."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            table.insert(batch_df)

    writer = log.withColumn("day", day_of("created_at")).writeStream.foreachBatch(
        process_batch
    )
    return start(writer, table.folder.path("checkpoint"), every)


def keep_partials(
    log: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Add each micro-batch to the daily partial aggregates, which may already contain a backfill of earlier loads."""
    return write_stream_to_store(log, store, "partials", add_rows, every)


def stream_new_places(
    sessions_df: DataFrame,
    store: TableStore,
    answers: AnswerSource,
    website_ids: str,
    every: str | None = None,
) -> StreamingQuery:
    """Add a record to the place store for each new French city in the session stream."""
    return write_stream_to_store(
        sessions_df,
        store,
        "places",
        partial(enrich, answers=answers, website_ids=website_ids),
        every,
    )
