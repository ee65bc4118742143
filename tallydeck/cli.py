"""The command line. The master and all other Spark settings come from spark-submit."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallydeck.dashboard import queries as dashboard_queries
from tallydeck.insights import queries as insight_queries
from tallydeck.models import queries as model_queries
from tallydeck.places import queries as place_queries
from tallydeck.places.cities import DEFAULT_WEBSITE_IDS
from tallydeck.plans import (
    enrichment,
    extract,
    incremental,
    ingest,
    partials,
    publish,
    refresh,
    scheduled,
    serving,
    stored_log,
)
from tallydeck.plans import queries as job_queries
from tallydeck.plans.catalogue import DEFAULT_INTERVALS, read_catalogue
from tallydeck.sources.geocoder import Geocoder
from tallydeck.sources.jdbc import Database
from tallydeck.sources.tables import read_checked_tables, read_export, stream_files
from tallydeck.storage.request_table import RequestTable
from tallydeck.storage.store import TableStore
from tallydeck.streaming import closed_hours, intake, rollups

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        dashboard_queries,
        place_queries,
        insight_queries,
        model_queries,
        job_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}

# The streams that keep a table store, with the table whose files each one reads.
_STREAMING_ROLLUPS = {
    "headline": ("requests_logs", rollups.keep_headline),
    "hourly-service": ("requests_logs", rollups.keep_hourly_service),
    "daily-status": ("requests_logs", rollups.keep_daily_status),
    "error-alerts": ("requests_logs", rollups.keep_error_alerts),
    "partials": ("requests_logs", intake.keep_partials),
    "feed-refreshes": ("feed_times", rollups.keep_latest_refreshes),
}
_REPORT_OPTIONS = ("now", "first_day", "website_ids", "strict", "output_dir")
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallydeck").setLevel(logging.INFO)
    args.command(args)


def _run(args: Namespace) -> None:
    """Refresh the due rollups, then add places for new visitor cities."""
    run_at = args.run_at or _current_minute()
    spark = _get_spark()
    if args.database:
        serving.serve(
            refresh.open_rollup_store(spark, f"{args.output}/rollups"), args.database
        )
    report = scheduled.run_once(
        spark,
        args.input,
        args.output,
        run_at,
        args.website_ids,
        read_catalogue(spark, args.catalogue) if args.catalogue else DEFAULT_INTERVALS,
        Geocoder(args.geocoder_url) if args.geocoder_url else None,
        args.partials,
    )
    print(
        json.dumps(
            {**report.summary(), "invalid_names": report.refresh.invalid}, default=str
        )
    )


def _list(_args: Namespace) -> None:
    """List the reports."""
    for name, function in REPORTS.items():
        print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")


def _report(args: Namespace) -> None:
    """Compute one report, and show its first rows or save it as Parquet."""
    function = REPORTS[args.name]
    accepted = inspect.signature(function).parameters
    given = {
        name: value
        for name in _REPORT_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unused := given.keys() - accepted.keys():
        raise SystemExit(f"{args.name} takes no --{min(unused).replace('_', '-')}")
    now = _current_minute()
    options = {"now": now, "first_day": now.date(), "run_times": [now], **given}
    rows = function(
        _get_spark(),
        args.input,
        **{name: value for name, value in options.items() if name in accepted},
    )
    if args.save:
        rows.write.parquet(args.save)
    else:
        _show(rows.orderBy(*rows.columns))


def _sql(args: Namespace) -> None:
    """Run a SQL query on the published tables of a store."""
    spark = _get_spark().newSession()
    TableStore(spark, args.store).create_views()
    _show(spark.sql(args.query))


def _extract(args: Namespace) -> None:
    """Copy the source tables from their two databases into a new data folder."""
    service = _load_database_config(args.databases, "service")
    analytics = _load_database_config(args.databases, "analytics")
    _show(
        extract.extract_sources(
            _get_spark(), service, analytics, args.website_ids, args.output
        )
    )


def _publish(args: Namespace) -> None:
    """Deliver the stored rollups and the new places to the service database."""
    spark = _get_spark()
    stored = refresh.open_rollup_store(spark, f"{args.output}/rollups"), TableStore(
        spark, f"{args.output}/places"
    )
    _show(
        publish.publish(
            _load_database_config(args.databases, "service"),
            *[store.latest() for store in stored],
        )
    )


def _load(args: Namespace) -> None:
    """Load exported log files into the request table, each request once."""
    _show(
        ingest.load_export(RequestTable(_get_spark(), args.table), args.export).orderBy(
            "day"
        )
    )


def _take_in(args: Namespace) -> None:
    """Merge a numbered delivery of log files into the daily partial results."""
    spark = _get_spark()
    log = read_export(spark, args.export, "requests_logs")
    take = stored_log.deliver if args.keep_rows else partials.take_in
    print(
        json.dumps({"is_new": take(TableStore(spark, args.store), args.delivery, log)})
    )


def _compact(args: Namespace) -> None:
    """Merge the small files of the stored log, day by day."""
    days = stored_log.compact(TableStore(_get_spark(), args.store), args.rows_per_file)
    print(json.dumps({"days_rewritten": days}, default=str))


def _erase(args: Namespace) -> None:
    """Erase visitors from the stored log, its partial results and the rollups, and list the paths left to remove."""
    spark = _get_spark()
    visitors = spark.read.parquet(args.visitors)
    report = stored_log.erase_visitors(
        TableStore(spark, args.store),
        refresh.open_rollup_store(spark, args.rollups),
        visitors,
    )
    print(
        json.dumps(
            {"days_rewritten": report.days, "obsolete": report.obsolete}, default=str
        )
    )


def _refresh_days(args: Namespace) -> None:
    """Rewrite the days of the hourly rollup for which the request table has new rows."""
    spark = _get_spark()
    log = RequestTable(spark, args.table).read()
    days = incremental.refresh_changed_days(
        TableStore(spark, args.store), log, by_file_names=True
    )
    print(json.dumps({"days_rewritten": days}, default=str))


def _upsert_runs(args: Namespace) -> None:
    """Upsert exported crawler runs and refresh the days that they affect."""
    spark = _get_spark()
    days = incremental.upsert_runs(
        TableStore(spark, args.store), read_export(spark, args.export, "tache")
    )
    print(json.dumps({"days_rewritten": days}, default=str))


def _stream(args: Namespace) -> None:
    """Keep a table live from the files that arrive in a folder."""
    spark = _get_spark()

    def arriving(table: str) -> DataFrame:
        return stream_files(spark, args.inbox, table, args.files_per_batch)

    if args.job == "requests":
        queries = [
            intake.ingest_request_stream(
                arriving("requests_logs"), RequestTable(spark, args.output), args.every
            )
        ]
    elif args.job == "closed-hours":
        queries = closed_hours.stream_closed_hours(
            arriving("requests_logs"), args.output, args.every
        )
    elif args.job == "places":
        if not args.input:
            raise SystemExit("the places stream needs --input")
        store = enrichment.open_place_store(
            spark, args.output, *read_checked_tables(spark, args.input, "geo_data")
        )
        if args.geocoder_url:
            answers = enrichment.live_answers(
                TableStore(spark, f"{args.output}/answers"), Geocoder(args.geocoder_url)
            )
        else:
            answers = enrichment.recorded_answers(
                *read_checked_tables(spark, args.input, "geocoder_responses")
            )
        queries = [
            intake.stream_new_places(
                arriving("web_sessions"), store, answers, args.website_ids, args.every
            )
        ]
    else:
        table, keep = _STREAMING_ROLLUPS[args.job]
        queries = [keep(arriving(table), TableStore(spark, args.output), args.every)]
    # Waiting on each in turn lets the failure of any one end the process.
    while queries := [
        query for query in queries if not query.awaitTermination(timeout=1)
    ]:
        pass


def _expired(args: Namespace) -> None:
    """List the manifests and folders of a store that recent versions no longer need."""
    for path in TableStore(_get_spark(), args.store).expired_paths(args.keep_versions):
        print(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallydeck",
        description="Rollups, place enrichment and analytics for an API service.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable[[Namespace], None], **paths: str
    ) -> Callable[..., object]:
        name = function.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        sub.set_defaults(command=function)
        for path, meaning in paths.items():
            sub.add_argument(f"--{path}", required=True, metavar="PATH", help=meaning)
        return sub.add_argument

    data_folder = "the folder with one NAME.parquet per input table"
    store = "the folder of the table store"
    websites = {
        "default": DEFAULT_WEBSITE_IDS,
        "help": "the tracked websites, comma-separated and not trimmed",
    }
    geocoder = "ask this service about new cities instead of reading recorded responses"

    option = command(
        _run,
        input=data_folder,
        output="the folder that keeps the rollups and places between runs",
    )
    option(
        "--run-at",
        type=_utc_time,
        help="the time of this run (default: the current minute, in UTC)",
    )
    option("--website-ids", **websites)
    option(
        "--catalogue",
        metavar="PATH",
        help="a JSON file with the intervals of rollups and any of your own",
    )
    option(
        "--database",
        help="show the rollups as views in this database of the catalog, from now on",
    )
    option("--geocoder-url", help=geocoder)
    option(
        "--partials",
        metavar="PATH",
        help="refresh from daily partial results that another job keeps here",
    )

    command(_list)
    option = command(_report, input=data_folder)
    option(
        "name",
        choices=REPORTS,
        metavar="NAME",
        help="a name that the list command shows",
    )
    option("--save", metavar="PATH", help="a new folder for the whole result")
    option(
        "--now",
        type=_utc_time,
        help="the moment that a report looks back from (default: the current minute)",
    )
    option(
        "--first-day",
        type=date.fromisoformat,
        help="the first day that a model predicts (default: today)",
    )
    option("--website-ids", help=websites["help"])
    option(
        "--strict",
        action="store_true",
        default=None,
        help="fail on params that are no JSON object",
    )
    option(
        "--output-dir",
        metavar="PATH",
        help="where a job keeps its tables (default: shared scratch space)",
    )

    command(_sql, store=store)("query")
    option = command(
        _extract,
        databases="a JSON file with the settings of both databases",
        output="a new data folder",
    )
    option("--website-ids", **websites)
    command(
        _publish,
        databases="a JSON file with the service database's settings",
        output="the output folder of run",
    )
    command(
        _load,
        export="the Parquet files to load",
        table="the folder of the request table",
    )
    option = command(_take_in, export="the Parquet files of the delivery", store=store)
    option(
        "--delivery",
        type=int,
        required=True,
        help="the number of the delivery, counted from 1",
    )
    option(
        "--keep-rows",
        action="store_true",
        help="also store the rows themselves, for compact and erase",
    )
    option = command(_compact, store=store)
    option(
        "--rows-per-file",
        type=int,
        default=stored_log.ROWS_PER_FILE,
        help="a day gets one file for so many rows",
    )
    command(
        _erase,
        store=store,
        rollups="the folder of the rollups",
        visitors="Parquet files with a column hashed_ip",
    )
    command(_refresh_days, table="the folder of the request table", store=store)
    command(_upsert_runs, export="Parquet files with new and changed runs", store=store)

    option = command(
        _stream,
        inbox="the folder in which Parquet files arrive",
        output="the job's own folder",
    )
    option("job", choices=["requests", "closed-hours", "places", *_STREAMING_ROLLUPS])
    option(
        "--every",
        help="a trigger interval such as '1 minute' (default: take what has arrived and end)",
    )
    option("--files-per-batch", type=int, help="the most files that one batch takes")
    option(
        "--input",
        metavar="PATH",
        help="for places: the data folder with geo_data and geocoder_responses",
    )
    option("--website-ids", **websites)
    option("--geocoder-url", help=f"for places: {geocoder}")

    option = command(_expired, store=store)
    option(
        "--keep-versions",
        type=int,
        default=12,
        help="how many of the latest versions readers may still be using",
    )
    return parser


def _current_minute() -> datetime:
    """Cutting the clock to the minute keeps start-up jitter from making a due rollup look a few seconds too young."""
    return datetime.now(UTC).replace(tzinfo=None, second=0, microsecond=0)


def _utc_time(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def _load_database_config(path: str, name: str) -> Database:
    return Database(**json.loads(Path(path).read_text(encoding="utf-8"))[name])


def _get_spark() -> SparkSession:
    return SparkSession.builder.appName("tallydeck").getOrCreate()


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=80)
