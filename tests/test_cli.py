import json

import pytest

from tallydeck.cli import REPORTS, main
from tallydeck.sources.tables import table_path
from tests.compare import assert_rows
from tests.samples import (
    add_data_file,
    make_geocoder_hit,
    make_request,
    make_response,
    make_run,
    make_session,
    write_tables,
)

LOG = [make_request("2025-03-01 10:00"), make_request("2025-03-02 11:00")]


@pytest.fixture
def cli(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        requests_logs=LOG,
        tache=[make_run("2025-03-01 10:00", "2025-03-01 10:01")],
        web_sessions=[
            make_session("A", website_id=" b"),
            make_session("B", website_id="b"),
        ],
        geocoder_responses=[make_response("A", make_geocoder_hit())],
    )


def test_run_persists_refresh_state_and_supports_partial_aggregates(
    cli, data, tmp_path
):
    catalogue_path = tmp_path / "catalogue.json"
    partials_dir = tmp_path / "partials"
    output_dir = tmp_path / "output"
    catalogue_path.write_text('{"v_gf_total_requests": 5, "not plain": 5}')
    run_args = [
        "run",
        "--input",
        data,
        "--output",
        output_dir,
        "--catalogue",
        catalogue_path,
        "--website-ids",
        "a, b",
        "--run-at",
    ]
    query_args = [
        "sql",
        "--store",
        output_dir / "rollups",
        "SELECT 'total=' || Total FROM v_gf_total_requests",
    ]

    summary = json.loads(cli(*run_args, "2025-03-03T07:00+01:00"))
    assert (summary["run_at"], summary["refreshed"], summary["invalid_names"]) == (
        "2025-03-03 06:00:00",
        1,
        ["not plain"],
    )
    assert (summary["sessions_loaded"], summary["places_added"]) == (1, 1)
    assert json.loads(cli(*run_args, "2025-03-03T06:04"))["skipped"] == 1
    assert "total=2" in cli(*query_args)

    add_data_file(tmp_path / "delivery", "requests_logs", [*LOG, make_request()])
    cli(
        "take-in",
        "--delivery",
        1,
        "--export",
        tmp_path / "delivery",
        "--store",
        partials_dir,
    )
    cli(*run_args, "2025-03-03T06:05", "--partials", partials_dir)
    assert "total=3" in cli(*query_args)
    manifest_path, table_dir = cli(
        "expired", "--store", output_dir / "rollups", "--keep-versions", 1
    ).splitlines()
    assert manifest_path.endswith("0000000001.json")
    assert "v_gf_total_requests/0000000001-" in table_dir


def test_report_accepts_only_supported_options(spark, cli, data, tmp_path):
    cli(
        "report",
        "last_24_hours_profile",
        "--input",
        data,
        "--now",
        "2025-03-02T12:00",
        "--save",
        tmp_path / "saved",
    )
    assert_rows(spark.read.parquet(str(tmp_path / "saved")), [(11, 1, 1)])
    with pytest.raises(SystemExit, match="takes no --first-day"):
        cli("report", "traffic_kpis", "--input", data, "--first-day", "2025-03-02")


def test_list_shows_every_report_with_description(cli):
    lines = cli("list").splitlines()
    assert [line.split()[0] for line in lines] == list(REPORTS)
    assert all(line.endswith(".") for line in lines)


def test_load_and_incremental_refresh_commands(cli, data, tmp_path):
    cli(
        "load",
        "--export",
        table_path(data, "requests_logs"),
        "--table",
        tmp_path / "table",
    )
    refresh_output = cli(
        "refresh-days", "--table", tmp_path / "table", "--store", tmp_path / "hourly"
    )
    upsert_output = cli(
        "upsert-runs",
        "--export",
        table_path(data, "tache"),
        "--store",
        tmp_path / "runs",
    )
    assert json.loads(refresh_output) == {
        "days_rewritten": ["2025-03-01", "2025-03-02"]
    }
    assert json.loads(upsert_output) == {"days_rewritten": ["2025-03-01"]}


def test_stream_processes_available_data_and_terminates(cli, tmp_path):
    add_data_file(tmp_path / "inbox", "requests_logs", LOG)
    cli(
        "stream",
        "headline",
        "--inbox",
        tmp_path / "inbox",
        "--output",
        tmp_path / "live",
    )
    assert "total=2" in cli(
        "sql",
        "--store",
        tmp_path / "live",
        "SELECT 'total=' || total_requests FROM headline",
    )


def test_parquet_sink_streams_write_deduplicated_output(spark, cli, tmp_path):
    add_data_file(tmp_path / "inbox", "requests_logs", LOG + LOG)
    for job in ("requests", "closed-hours"):
        cli("stream", job, "--inbox", tmp_path / "inbox", "--output", tmp_path / job)
    assert spark.read.parquet(str(tmp_path / "requests" / "requests")).count() == 2
    assert_rows(
        spark.read.parquet(str(tmp_path / "closed-hours" / "hours")),
        [(LOG[0]["created_at"], 1)],
    )


def test_places_stream_bootstraps_from_data_directory(cli, data, tmp_path):
    add_data_file(tmp_path / "inbox", "web_sessions", [make_session("A")])
    cli(
        "stream",
        "places",
        "--inbox",
        tmp_path / "inbox",
        "--output",
        tmp_path / "places",
        "--input",
        data,
    )
    assert "A=48.5" in cli(
        "sql",
        "--store",
        tmp_path / "places",
        "SELECT city || '=' || latitude FROM places",
    )
