from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallydeck.plans import ingest, queries, sql
from tallydeck.sources.schemas import SchemaError
from tallydeck.storage.request_table import RequestTable
from tests.compare import assert_matches_sql, assert_rows
from tests.samples import make_arrow_table, add_data_file, make_log_df, make_request

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


@pytest.fixture
def table(spark, tmp_path):
    return RequestTable(spark, str(tmp_path / "table"))


def load(table, folder, rows):
    add_data_file(folder, "requests_logs", rows)
    return ingest.load_export(table, str(folder))


def test_load_summary_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.load_request_log_by_day(spark, data_dir),
        sql.LOADED_ROWS_BY_DAY_SQL,
        data_dir,
    )


def test_load_deduplicates_partitions_by_day_and_quarantines_invalid_rows(
    spark, table, tmp_path
):
    valid_rows = [
        make_request("2025-03-01", params='{"a": 1, "a": 2}'),
        make_request("2025-03-02", params="{}"),
    ]
    # The truncated params value is synthetic.
    invalid_rows = [make_request(None), make_request("2025-03-02", params='{"a": ')]
    load_summary = load(
        table,
        tmp_path / "export",
        [*valid_rows, *invalid_rows, valid_rows[0], invalid_rows[1]],
    ).collect()
    assert_rows(
        load_summary, [(None, 1, 0, 1, 0), (FIRST, 2, 1, 0, 1), (SECOND, 3, 1, 1, 1)]
    )
    assert_rows(ingest.load_export(table, str(tmp_path / "export")), load_summary)

    assert_rows(table.read().drop("day"), make_log_df(spark, valid_rows))
    assert table.folder.names("requests/day=*") == ["day=2025-03-01", "day=2025-03-02"]
    assert all("day=2025-03-02" in file for file in table.read([SECOND]).inputFiles())
    assert_rows(
        table.read_quarantine().select("id", "reason"),
        [
            (invalid_rows[0]["id"], "no created_at"),
            (invalid_rows[1]["id"], "params is not a JSON object"),
        ],
    )


def test_load_treats_min_and_max_sentinel_dates_as_regular_days(table, tmp_path):
    rows = [
        make_request("0001-01-01"),
        make_request("9999-12-31 23:59:59"),
        make_request("0001-01-01", params="[]"),
    ]
    assert_rows(
        load(table, tmp_path / "export", rows),
        [(date.min, 2, 0, 1, 1), (date.max, 1, 0, 0, 1)],
    )


def test_overlapping_export_inserts_only_new_rows_and_summarizes_only_its_own(
    table, tmp_path
):
    rows = [make_request() for _ in range(3)]
    load(table, tmp_path / "first", rows[:2])
    assert_rows(load(table, tmp_path / "second", rows[1:]), [(FIRST, 2, 0, 0, 2)])
    assert table.read().count() == 3


def test_load_does_not_commit_temporary_files_from_killed_load(table, tmp_path):
    rows = [make_request()]
    stale_task_dir = (
        tmp_path / "table" / "requests" / "_temporary" / "0" / "task_1_0000_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    add_data_file(stale_task_dir / f"day={FIRST}", "requests_logs", rows)
    load(table, tmp_path / "export", rows)
    assert table.read().count() == 1


@pytest.mark.parametrize("name", ["0 first.parquet", "z+last.parquet"])
@pytest.mark.parametrize("fault", ["missing", "mistyped"])
def test_schema_mismatch_in_one_file_fails_load_before_writing(
    table, tmp_path, name, fault
):
    valid_row = make_request(key="made-up", params="{}")
    add_data_file(tmp_path / "export", "requests_logs", [valid_row])
    invalid_table = make_arrow_table("requests_logs", [valid_row]).drop_columns(
        "status"
    )
    if fault == "mistyped":
        invalid_table = invalid_table.append_column("status", pa.array(["200"]))
    pq.write_table(invalid_table, tmp_path / "export" / name)
    with pytest.raises(SchemaError, match="status"):
        ingest.load_export(table, str(tmp_path / "export"))
    assert not (tmp_path / "table").exists()
