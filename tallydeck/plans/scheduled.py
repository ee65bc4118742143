"""Scheduled job, run every few minutes, that refreshes the due rollups and then geocodes new cities."""

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallydeck.plans.catalogue import (
    DEFAULT_INTERVALS,
    Catalogue,
    RollupSources,
    UserRollup,
)
from tallydeck.plans.enrichment import (
    EnrichmentReport,
    enrich_from_counts,
    live_answers,
    open_place_store,
    recorded_answers,
)
from tallydeck.plans.following import sync_log_files, sync_session_files
from tallydeck.plans.refresh import RefreshReport, open_rollup_store, refresh_due
from tallydeck.session import run_concurrently
from tallydeck.sources.geocoder import Geocoder
from tallydeck.sources.schemas import SCHEMAS
from tallydeck.sources.tables import read_checked_tables, table_path
from tallydeck.storage.store import TableStore, Version

SUMMARY_SCHEMA = (
    "run_at timestamp_ntz, refreshed bigint, skipped bigint, known_places bigint, sessions_loaded bigint, "
    "cities_found bigint, cities_asked bigint, places_added bigint"
)


@dataclass(frozen=True)
class RunReport:
    """The results of one scheduled run."""

    run_at: datetime
    refresh: RefreshReport
    enrichment: EnrichmentReport

    def summary(self) -> dict[str, object]:
        """Return the run metrics as a record matching :data:`SUMMARY_SCHEMA`."""
        rollup_counts = {
            "refreshed": len(self.refresh.refreshed),
            "skipped": len(self.refresh.skipped),
        }
        return {"run_at": self.run_at, **rollup_counts, **asdict(self.enrichment)}


def run_once(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_at: datetime,
    website_ids: str,
    catalogue: Catalogue = DEFAULT_INTERVALS,
    geocoder: Geocoder | None = None,
    partials_dir: str | None = None,
) -> RunReport:
    """Refresh ``output_dir/rollups`` and then enrich ``output_dir/places`` from the tables in ``input_dir``.

    A failed refresh fails the run before enrichment starts. With a ``geocoder``, new cities are looked up over HTTP and
    the responses are stored in ``output_dir/answers``; otherwise the table of recorded responses is used.

    Each run reads only the log and session files added since the previous run, merges them into the aggregates in
    ``output_dir/partials`` and ``output_dir/sessions``, and uses those as input. If ``partials_dir`` is set, the log's
    partial aggregates are read from there and must be maintained by another job.
    """
    table_names = ["tache", "rate_buckets", "geo_data"] + (
        ["geocoder_responses"] if geocoder is None else []
    )
    user_rollups = [
        rollup for rollup in catalogue.values() if isinstance(rollup, UserRollup)
    ]
    table_names += [
        name
        for name in SCHEMAS
        if name not in table_names and any(r.reads(name) for r in user_rollups)
    ]

    def load_log_partials() -> Version:
        if partials_dir is not None:
            return TableStore(spark, partials_dir).latest()
        return sync_log_files(
            TableStore(spark, f"{output_dir}/partials"),
            table_path(input_dir, "requests_logs"),
        )

    def load_session_counts() -> DataFrame:
        return sync_session_files(
            TableStore(spark, f"{output_dir}/sessions"),
            table_path(input_dir, "web_sessions"),
        )

    tables = dict(
        zip(
            table_names,
            read_checked_tables(spark, input_dir, *table_names),
            strict=True,
        )
    )
    partials, session_counts = run_concurrently(
        spark, [load_log_partials, load_session_counts]
    )
    sources = RollupSources.from_partials(partials, **tables)
    refresh_report = refresh_due(
        open_rollup_store(spark, f"{output_dir}/rollups"), sources, run_at, catalogue
    )

    if geocoder is None:
        response_source = recorded_answers(tables["geocoder_responses"])
    else:
        response_source = live_answers(
            TableStore(spark, f"{output_dir}/answers"), geocoder
        )
    with open_place_store(
        spark, f"{output_dir}/places", tables["geo_data"]
    ).updating() as version:
        enrichment_report = enrich_from_counts(
            version, session_counts, response_source, website_ids
        )
    return RunReport(run_at, refresh_report, enrichment_report)
