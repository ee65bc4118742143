import random

import pytest

from tallydeck.insights import api_keys, crawler, quality, queries, sequences, sql
from tallydeck.sources.schemas import ENTITIES
from tests.compare import assert_matches_sql, assert_rows
from tests.samples import (
    at,
    make_table_df,
    make_log_df,
    make_request,
    make_run,
    write_tables,
)

REPORTS = {
    queries.route_daily_health: sql.ROUTE_DAILY_HEALTH_SQL,
    queries.traffic_cube: sql.TRAFFIC_CUBE_SQL,
    queries.error_incidents: sql.ERROR_INCIDENTS_SQL,
    queries.trailing_service_levels: sql.TRAILING_SERVICE_LEVELS_SQL,
    queries.hourly_traffic_anomalies: sql.HOURLY_TRAFFIC_ANOMALIES_SQL,
    queries.log_quality_daily: sql.LOG_QUALITY_DAILY_SQL,
    queries.log_settling: sql.LOG_SETTLING_SQL,
    queries.duplicate_keys: sql.DUPLICATE_KEYS_SQL,
    queries.api_key_usage: sql.API_KEY_USAGE_SQL,
    queries.api_version_adoption: sql.API_VERSION_ADOPTION_SQL,
    queries.client_identity_groups: sql.CLIENT_IDENTITY_GROUPS_SQL,
    queries.active_visitors_rolling: sql.ACTIVE_VISITORS_ROLLING_SQL,
    queries.visitor_retention_weekly: sql.VISITOR_RETENTION_WEEKLY_SQL,
    queries.top_visitors_daily: sql.TOP_VISITORS_DAILY_SQL,
    queries.visitor_visits: sql.VISITOR_VISITS_SQL,
    queries.visitor_peak_rate: sql.VISITOR_PEAK_RATE_SQL,
    queries.ratelimit_what_if: sql.RATELIMIT_WHAT_IF_SQL,
    queries.throttle_episodes: sql.THROTTLE_EPISODES_SQL,
    queries.task_run_traffic: sql.TASK_RUN_TRAFFIC_SQL,
    queries.task_concurrency_daily: sql.TASK_CONCURRENCY_DAILY_SQL,
    queries.task_faults_daily: sql.TASK_FAULTS_DAILY_SQL,
    queries.stale_feeds: sql.STALE_FEEDS_SQL,
    queries.refresh_gaps: sql.REFRESH_GAPS_SQL,
}


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_sql(spark, data_dir, report):
    assert_matches_sql(report(spark, data_dir), REPORTS[report], data_dir)


@pytest.mark.parametrize(
    "report",
    [queries.visitor_peak_rate, queries.throttle_episodes, queries.refresh_gaps],
)
@pytest.mark.parametrize("partitions", [1, 7, 90], indirect=True)
def test_results_are_independent_of_partition_count(
    spark, awkward_dir, partitions, report
):
    assert_matches_sql(report(spark, awkward_dir), REPORTS[report], awkward_dir)


@pytest.mark.parametrize(
    "report", [queries.visitor_peak_rate, queries.throttle_episodes]
)
@pytest.mark.parametrize("partitions", [40], indirect=True)
def test_handles_hot_key_with_tied_timestamps_across_partitions(
    spark, tmp_path, partitions, report
):
    rng = random.Random(4)
    times = ["12:00:00", "12:00:30", "12:01:00", "12:01:30"]
    rows = [
        make_request(
            f"2025-03-01 {rng.choice(times)}", status=rng.choice([429] * 60 + [200])
        )
        for _ in range(2_000)
    ]
    data_dir = write_tables(tmp_path, requests_logs=rows + rows[:300])
    assert_matches_sql(report(spark, data_dir), REPORTS[report], data_dir)


def test_gap_equal_to_session_timeout_starts_new_visit(spark):
    times = [
        "2025-03-01 23:45",
        "2025-03-02 00:14:59.999999",
        "2025-03-02 00:44:59.999999",
    ]
    log_df = make_log_df(
        spark,
        [
            make_request(times[0], path=None),
            make_request(times[1], status=404),
            make_request(times[2], path="/b"),
        ],
    )
    first_ts, second_ts, third_ts = map(at, times)
    assert_rows(
        sequences.sessionize_visits(log_df),
        [("a", first_ts, second_ts, 2, 1, None), ("a", third_ts, third_ts, 1, 0, "/b")],
    )


def test_peak_rate_excludes_duplicates_and_requests_exactly_one_minute_old(spark):
    rows = [
        make_request(f"2025-03-01 {time}")
        for time in ("11:59:30", "11:59:30.000001", "12:00:30", "12:00:30")
    ]
    peaks_df = sequences.visitor_peak_rate(make_log_df(spark, rows + rows))
    assert_rows(peaks_df, [("a", 4, 3, at("2025-03-01 12:00:30"))])


def test_throttle_episode_ends_at_next_unthrottled_request_regardless_of_gap(spark):
    statuses = {
        "01 10:00": 429,
        "02 10:00": 429,
        "03 10:00": 429,
        "03 10:01": None,
        "03 10:02": 429,
    }
    rows = [
        make_request(f"2025-03-{time}", status=status)
        for time, status in statuses.items()
    ]
    assert_rows(
        sequences.throttle_episodes(make_log_df(spark, rows)).select(
            "first_id", "refused", "recovered_at"
        ),
        [(rows[0]["id"], 3, at("2025-03-03 10:01")), (rows[4]["id"], 1, None)],
    )


def test_run_traffic_is_start_inclusive_and_end_exclusive(spark):
    runs = [
        make_run("2025-03-01 23:00", "2025-03-03 01:00"),
        make_run("2025-03-03 01:00", "2025-03-01 23:00"),
    ]
    requests = [
        make_request("2025-03-01 23:00", status=500),
        make_request("2025-03-02"),
        make_request("2025-03-03 01:00"),
    ]
    traffic_df = crawler.run_traffic(
        make_table_df(spark, "tache", runs), make_log_df(spark, requests)
    )
    assert_rows(traffic_df, [(runs[0]["id"], 2, 1, 0), (runs[1]["id"], 0, 0, 0)])


def test_adjacent_runs_do_not_overlap(spark):
    runs = [
        make_run("2025-03-01 23:00", "2025-03-03 01:00"),
        make_run("2025-03-03 01:00", "2025-03-04 00:00"),
    ]
    assert_rows(
        crawler.concurrency_daily(make_table_df(spark, "tache", runs)).drop("day"),
        [
            (1, 1, at("2025-03-01 23:00"), 3600.0),
            (1, 1, at("2025-03-02"), 86400.0),
            (2, 1, at("2025-03-03"), 86400.0),
        ],
    )


def test_long_chain_of_shared_api_keys_resolves_to_one_client(spark):
    # The API keys are synthetic.
    rows = [
        make_request(hashed_ip=f"ip{i:03d}", key=f"key{i + offset}")
        for i in range(200)
        for offset in (0, 1)
    ]
    groups_df = api_keys.client_identity_groups(make_log_df(spark, rows))
    assert_rows(groups_df, [(f"ip{i:03d}", "ip000", 200, 201) for i in range(200)])


def test_log_settling_matches_hand_computed_values(spark):
    event_and_load_times = [
        ("10:10", "10:11"),
        ("10:50", "11:00"),
        ("10:55", "11:20"),
        ("12:00", "13:04"),
    ]
    rows = [
        make_request(f"2025-03-01 {created}", loaded_at=at(f"2025-03-01 {loaded}"))
        for created, loaded in event_and_load_times
    ]
    actual_df = quality.log_settling(
        make_log_df(spark, [*rows, make_request(loaded_at=None)]), [0, 5, 20]
    )
    assert_rows(
        actual_df, [(0, 2, 50.0, 0.0), (5, 1, 75.0, 50.0), (20, 0, 100.0, 100.0)]
    )


def test_simulate_rate_limits_matches_hand_computed_values(spark):
    times = {
        "a": ["12:00:00", "12:00:20", "12:00:59", "12:01:00", "12:01:01"],
        "b": ["12:00:01", "12:00:02", "12:05"],
    }
    rows = [
        make_request(f"2025-03-01 {time}", hashed_ip=visitor)
        for visitor in times
        for time in times[visitor]
    ]
    actual_df = sequences.simulate_rate_limits(
        make_log_df(spark, [*rows, make_request(ratelimit_limit=-1)]), [1, 2, 3]
    )
    assert_rows(actual_df, [(1, 4, 50.0, 2), (2, 1, 12.5, 1), (3, 0, 0.0, 0)])


def test_run_faults_daily_matches_hand_computed_values(spark):
    counters = {
        f"{prefix}_{entity}": 5 for prefix in ("debut", "fin") for entity in ENTITIES
    }
    runs = [
        make_run("2025-03-01 10:00", "2025-03-01 10:05", **counters),
        make_run("2025-03-01 23:00", "2025-03-02 01:00", **counters | {"fin_menus": 4}),
        make_run(
            "2025-03-01 11:00", "2025-03-01 11:00", **counters | {"debut_plats": None}
        ),
        make_run("2025-03-01 12:00", None),
        make_run(None, "2025-03-02 09:00"),
    ]
    actual_df = crawler.run_faults_daily(make_table_df(spark, "tache", runs))
    assert_rows(
        actual_df,
        [
            (at("2025-03-01").date(), 4, 0, 1, 1, 1, 1),
            (at("2025-03-02").date(), 1, 1, 0, 0, 0, 0),
        ],
    )
