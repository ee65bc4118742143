from datetime import date

import pytest
from pyspark.errors import PySparkException

from tallydeck.dashboard import headline, params
from tallydeck.functions.clock import day_of
from tallydeck.plans import incremental, sql
from tallydeck.storage.request_table import RequestTable
from tallydeck.storage.store import TableStore
from tests.compare import assert_rows
from tests.samples import at, make_table_df, make_log_df, make_request, make_run
from tests.stops import unreadable

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def refresh_days(store, rows):
    return incremental.refresh_changed_days(store, make_log_df(store.spark, rows))


def upsert(store, rows):
    return incremental.upsert_runs(store, make_table_df(store.spark, "tache", rows))


def test_rewrites_only_partitions_with_new_rows_even_with_null_timestamps(store):
    rows = [make_request("2025-03-01 10:00"), make_request("2025-03-02 10:00")]
    assert refresh_days(store, rows) == [FIRST, SECOND]
    original_files = (
        store.latest().read(incremental.HOURLY_ROLLUP, [SECOND]).inputFiles()
    )

    rows += [
        make_request("2025-03-01 10:30", hashed_ip="b", status=500, loaded_at=None),
        make_request(None),
    ]
    assert refresh_days(store, rows) == [None, FIRST]
    assert refresh_days(store, rows) == []
    assert store.latest().number == 2
    assert (
        store.latest().read(incremental.HOURLY_ROLLUP, [SECOND]).inputFiles()
        == original_files
    )
    assert_rows(
        store.read(incremental.HOURLY_ROLLUP).select(
            "hour", "requests", "visitors", "error_pct", "written_in"
        ),
        [
            (at("2025-03-01 10:00"), 2, 2, 50.0, 2),
            (at("2025-03-02 10:00"), 1, 1, 0.0, 1),
            (None, 1, 1, 0.0, 2),
        ],
    )


def test_removes_purged_day_from_rollup(store):
    rows = [make_request("2025-03-01 10:00"), make_request("2025-03-02 10:00")]
    refresh_days(store, rows)
    assert refresh_days(store, rows[1:]) == [FIRST]
    assert_rows(store.read(incremental.HOURLY_ROLLUP).select("day"), [(SECOND,)])


def test_rewrites_changed_partition_with_same_row_count(store):
    unchanged_row = make_request("2025-03-02 10:00")
    refresh_days(store, [make_request("2025-03-01 10:00"), unchanged_row])
    assert refresh_days(store, [make_request("2025-03-01 11:00"), unchanged_row]) == [
        FIRST
    ]


def test_rollup_refreshes_incrementally_from_request_table(spark, store, tmp_path):
    table = RequestTable(spark, str(tmp_path / "table"))
    for day in (FIRST, SECOND):
        table.insert(
            make_log_df(spark, [make_request(f"{day} 10:00")]).withColumn(
                "day", day_of("created_at")
            )
        )
        assert incremental.refresh_changed_days(
            store, table.read(), by_file_names=True
        ) == [day]
    assert store.read(incremental.HOURLY_ROLLUP).count() == 2


def test_upsert_moves_corrected_run_and_excludes_unfinished_run_from_rollup(
    spark, store
):
    moved_run = make_run("2025-03-01 10:00", "2025-03-01 10:01")
    unfinished_run = make_run("2025-03-02 23:59", None)
    assert upsert(store, [moved_run, unfinished_run]) == [FIRST]

    changes = [
        moved_run | {"debut": at("2025-03-02 10:00"), "fin": at("2025-03-02 10:01")},
        unfinished_run | {"fin": at("2025-03-03 00:01")},
        make_run(None, "2025-03-09 00:00"),
    ]
    assert upsert(store, changes) == [FIRST, SECOND, THIRD]
    assert upsert(store, changes) == []
    assert store.latest().number == 2
    assert_rows(
        store.read(incremental.RUNS).drop("day"), make_table_df(spark, "tache", changes)
    )
    assert_rows(
        store.read(incremental.DAILY_RUNS), [(SECOND, 90.0, 1, 2), (THIRD, None, 1, 2)]
    )


def test_upsert_does_not_read_unaffected_run_partitions(store):
    multi_day_run = make_run("2025-03-01 23:00", "2025-03-03 01:00")
    unfinished_run = make_run("2025-03-03 10:00", None)
    upsert(store, [multi_day_run, unfinished_run])
    with unreadable(store.latest().read(incremental.RUNS, [FIRST])):
        assert upsert(store, [unfinished_run | {"fin": at("2025-03-03 10:01")}]) == [
            THIRD
        ]
    assert_rows(
        store.read(incremental.DAILY_RUNS),
        [(FIRST, 93_600.0, 0, 1), (THIRD, 60.0, 2, 2)],
    )


def test_upsert_rejects_duplicate_ids(store):
    run = make_run("2025-03-01 10:00", None)
    with pytest.raises(PySparkException, match="duplicate key"):
        upsert(store, [run, run | {"requetes": 1}])
