import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tallydeck.dashboard import headline, series
from tallydeck.dashboard.tallies import to_request_measures
from tallydeck.insights import feeds
from tallydeck.sources.tables import stream_files
from tallydeck.storage.request_table import RequestTable
from tallydeck.storage.store import TableStore
from tallydeck.streaming import closed_hours, intake, rollups
from tests.compare import assert_rows
from tests.samples import (
    at,
    generate_edge_case_tables,
    add_data_file,
    make_table_df,
    make_log_df,
    make_request,
)
from tests.stops import Stopped, CrashAfterPublishStore, CrashBeforePublishStore

EDGE_CASE_TABLES = generate_edge_case_tables(seed=11)
REQUESTS_LOG = EDGE_CASE_TABLES["requests_logs"]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def arrive(spark, tmp_path):
    """Write one input file per list of rows and return a stream that reads one file per micro-batch."""

    def add_files(table_name, *batches):
        for rows in batches:
            add_data_file(tmp_path / "inbox", table_name, rows)
        return stream_files(
            spark, str(tmp_path / "inbox"), table_name, files_per_batch=1
        )

    return add_files


@pytest.fixture
def run_with_stops(spark, store, arrive):
    """Stream rows in four micro-batches (one empty), crashing once before and once after a batch is published."""

    def run(start_query, table_name, rows):
        start_query(arrive(table_name, rows[0::3]), store).awaitTermination()
        stream = arrive(table_name, rows[1::3], [], rows[2::3])
        for crashing_store_cls in (CrashBeforePublishStore, CrashAfterPublishStore):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_query(
                    stream, crashing_store_cls(spark, store.folder.root)
                ).awaitTermination()
        start_query(stream, store).awaitTermination()

    return run


def test_hourly_service_matches_batch_result(spark, store, run_with_stops):
    run_with_stops(rollups.keep_hourly_service, "requests_logs", REQUESTS_LOG)
    expected_df = (
        series.hourly_service(to_request_measures(make_log_df(spark, REQUESTS_LOG)))
        .filter("hour IS NOT NULL")
        .drop("metered")
    )
    assert_rows(store.read(rollups.HOURLY_SERVICE), expected_df)


def test_daily_status_matches_batch_result(spark, store, run_with_stops):
    run_with_stops(rollups.keep_daily_status, "requests_logs", REQUESTS_LOG)
    measures_df = to_request_measures(make_log_df(spark, REQUESTS_LOG))
    actual_df = rollups.read_daily_status(store)
    assert_rows(actual_df.drop("all_time"), series.daily_status_counts(measures_df))
    all_time_counts = {str(row.status): row.all_time for row in actual_df.collect()}
    assert (
        all_time_counts
        == headline.status_breakdown(measures_df).drop("id").first().asDict()
    )


def test_headline_matches_batch_result(spark, store, run_with_stops):
    run_with_stops(rollups.keep_headline, "requests_logs", REQUESTS_LOG)
    actual_df = store.read(rollups.HEADLINE).drop("id")
    assert_rows(
        actual_df,
        headline.compute_headline_metrics(
            to_request_measures(make_log_df(spark, REQUESTS_LOG))
        ).select(actual_df.columns),
    )


def test_headline_has_default_row_for_empty_input(store, arrive):
    rollups.keep_headline(arrive("requests_logs", []), store).awaitTermination()
    assert_rows(store.read(rollups.HEADLINE), [(1, 0, 0, 0, 0, 0, None, None, None)])


def test_latest_refreshes_match_batch_result(spark, store, run_with_stops):
    run_with_stops(
        rollups.keep_latest_refreshes, "feed_times", EDGE_CASE_TABLES["feed_times"]
    )
    expected_df = feeds.latest_refreshes(
        make_table_df(spark, "feed_times", EDGE_CASE_TABLES["feed_times"])
    )
    assert_rows(store.read(rollups.LATEST_REFRESHES), expected_df)


def test_refresh_upsert_rewrites_only_affected_bucket(store, arrive):
    records = [
        {"feed_name": f"feed_{number}", "refreshed_at": at("2025-03-30 06:00")}
        for number in range(40)
    ]
    rollups.keep_latest_refreshes(
        arrive("feed_times", records), store, buckets=4
    ).awaitTermination()
    original_files = set(store.read(rollups.LATEST_REFRESHES).inputFiles())
    updated_record = records[0] | {"refreshed_at": at("2025-03-30 06:05")}
    rollups.keep_latest_refreshes(
        arrive("feed_times", [updated_record]), store, buckets=9
    ).awaitTermination()
    actual_df = store.read(rollups.LATEST_REFRESHES)
    assert (len(original_files), len(original_files & set(actual_df.inputFiles()))) == (
        4,
        3,
    )
    assert_rows(
        actual_df, [tuple(record.values()) for record in (updated_record, *records[1:])]
    )


def test_jobs_sharing_a_store_track_progress_independently(store, arrive):
    stream = arrive("requests_logs", [make_request()])
    for start_query in (rollups.keep_hourly_service, rollups.keep_daily_status):
        start_query(stream, store).awaitTermination()
    assert (
        store.read(rollups.HOURLY_SERVICE).count()
        == store.read(rollups.DAILY_STATUS).count()
        == 1
    )


def test_store_restored_without_checkpoint_is_rejected(spark, store, arrive, tmp_path):
    stream = arrive("requests_logs", [make_request()])
    rollups.keep_hourly_service(stream, store).awaitTermination()
    restored_dir = shutil.copytree(
        store.folder.root,
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(
        StreamingQueryException, match="checkpoint of hourly_service that is gone"
    ):
        rollups.keep_hourly_service(
            stream, TableStore(spark, str(restored_dir))
        ).awaitTermination()


def test_alert_is_retracted_when_late_rows_lower_error_rate(store, arrive):
    burst = [
        make_request("2025-03-30 02:00", status=status)
        for status in (500, 200, 404, None, 200)
    ]
    query = rollups.keep_error_alerts(
        arrive("requests_logs", burst), store, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        expected_alerts = [
            (at(f"2025-03-30 {start}"), 5, 1) for start in ("01:50", "01:55", "02:00")
        ]
        assert_rows(store.read(rollups.ERROR_ALERTS), expected_alerts)
        arrive(
            "requests_logs",
            [make_request("2025-03-30 02:05"), make_request(None, status=500)],
        )
        query.processAllAvailable()
        assert_rows(store.read(rollups.ERROR_ALERTS), expected_alerts[:1])
    finally:
        query.stop()


def test_hourly_window_emits_on_close_and_quarantines_late_or_undated_rows(
    spark, arrive, tmp_path
):
    output_dir = str(tmp_path / "closed")

    def ingest_and_read_closed_hours(*rows):
        for query in closed_hours.stream_closed_hours(
            arrive("requests_logs", rows), output_dir
        ):
            query.awaitTermination()
        return closed_hours.read_closed_hours(spark, output_dir)

    first_row = make_request("2025-03-30 02:00")
    assert_rows(
        ingest_and_read_closed_hours(
            first_row, first_row, make_request("2025-03-30 02:10", hashed_ip=None)
        ),
        [],
    )
    assert_rows(
        ingest_and_read_closed_hours(
            make_request(
                "2025-03-30 04:59:59.999999", loaded_at=at("2025-03-30 03:59:59.999999")
            )
        ),
        [],
    )
    late_row = make_request(
        "2025-03-30 02:30", hashed_ip="late", loaded_at=at("2025-03-30 04:00")
    )
    quarantined_rows = [
        late_row,
        make_request(None),
        make_request("0001-01-01", loaded_at=at("2025-03-30 04:00")),
    ]
    on_time_row = make_request(
        "2025-03-30 02:59:59.999999",
        hashed_ip="b",
        loaded_at=at("2025-03-30 03:59:59.999999"),
    )
    assert_rows(
        ingest_and_read_closed_hours(
            on_time_row, *quarantined_rows, make_request("2025-03-30 05:00")
        ),
        [(at("2025-03-30 02:00"), 2)],
    )
    assert_rows(
        closed_hours.read_untimely_rows(spark, output_dir),
        make_log_df(spark, quarantined_rows),
    )


def test_hourly_windows_before_unix_epoch_close_normally(spark, arrive, tmp_path):
    times = [
        "0001-01-01 00:00",
        "1969-12-31 23:59",
        "2025-03-30 02:30",
        "9999-12-31 23:00",
    ]
    for query in closed_hours.stream_closed_hours(
        arrive("requests_logs", *[[make_request(time)] for time in times]),
        str(tmp_path),
    ):
        query.awaitTermination()
    hours_df = closed_hours.read_closed_hours(spark, str(tmp_path)).selectExpr(
        "string(hour)", "visitors"
    )
    assert_rows(hours_df, [(f"{time[:13]}:00:00", 1) for time in times[:3]])
    assert closed_hours.read_untimely_rows(spark, str(tmp_path)).isEmpty()


def test_requests_are_ingested_exactly_once_despite_duplicates_and_batch_replay(
    spark, arrive, tmp_path
):
    class CrashAfterInsertTable(RequestTable):
        def insert(self, requests_df):
            super().insert(requests_df)
            raise Stopped

    root = str(tmp_path / "table")
    stream = arrive("requests_logs", REQUESTS_LOG[:900], REQUESTS_LOG[600:])
    with pytest.raises(StreamingQueryException, match="Stopped"):
        intake.ingest_request_stream(
            stream, CrashAfterInsertTable(spark, root)
        ).awaitTermination()
    intake.ingest_request_stream(stream, RequestTable(spark, root)).awaitTermination()
    assert_rows(
        RequestTable(spark, root).read().drop("day"),
        make_log_df(spark, REQUESTS_LOG).distinct(),
    )
