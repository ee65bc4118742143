"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tallydeck.cli import REPORTS
from tallydeck.dashboard import series
from tallydeck.functions.clock import day_of
from tallydeck.insights import crawler, sequences, service
from tallydeck.operators.keyed import lookup_join
from tallydeck.session import cached, temporary_settings
from tallydeck.sources.tables import read_tables
from tallydeck.storage.request_table import RequestTable, collect_id_ranges
from tests.samples import at, make_log_df, make_request

READ_ONLY_REPORTS = [
    name for name, report in REPORTS.items() if ".plans." not in report.__module__
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def track_rows_read(df):
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize("name", READ_ONLY_REPORTS)
def test_report_avoids_cartesian_products_nested_loop_joins_and_row_udfs(
    spark, awkward_dir, plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        plan_of(REPORTS[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("hourly_error_rate", "created_at:timestamp_ntz,status:int"),
        ("hourly_traffic", "created_at:timestamp_ntz,hashed_ip:string"),
        ("requests_by_method", "method:string,ratelimit_limit:int"),
        ("traffic_kpis", "hashed_ip:string,path:string,key:string,ratelimit_limit:int"),
        ("top_params", "params:string"),
        ("approx_heavy_hitters", "hashed_ip:string,path:string,params:string"),
        ("forecast_hourly_requests", "created_at:timestamp_ntz"),
    ],
)
def test_panel_scans_log_once_with_column_pruning(
    spark, awkward_dir, plan_of, name, columns
):
    assert re.findall(
        "ReadSchema: struct<(.*)>", plan_of(REPORTS[name](spark, awkward_dir))
    ) == [columns]


def test_request_measure_filters_are_pushed_down(spark, awkward_dir, plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)",
        plan_of(REPORTS["daily_status_counts"](spark, awkward_dir)),
    )
    assert "GreaterThanOrEqual(ratelimit_limit,0)" in pushed_filters
    assert "In(status" in pushed_filters


@pytest.mark.parametrize("name", ["top_params"])
def test_json_is_parsed_once(spark, awkward_dir, plan_of, name):
    assert plan_of(REPORTS[name](spark, awkward_dir)).count("parseJson") == 1


@pytest.mark.parametrize("name", ["top_visitors_daily", "param_top_values"])
def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(REPORTS[name](spark, awkward_dir))
    )


def test_last_24_hours_filter_prunes_request_table_to_two_partitions(
    spark, plan_of, tmp_path
):
    table = RequestTable(spark, str(tmp_path))
    table.insert(
        make_log_df(spark, [make_request()]).withColumn("day", day_of("created_at"))
    )
    recent_df = series.filter_last_24_hours(table.read(), at("2025-03-02 08:00"))
    assert re.search(
        "PartitionFilters: .*>= 2025-03-01.*<= 2025-03-02", plan_of(recent_df)
    )
    assert recent_df.count() == 1


def test_lookup_join_against_aggregate_uses_skew_join(spark, plan_of):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "sha2(string(id), 256) AS payload"
    )
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200KB",
    }
    with temporary_settings(spark, skew_join_settings):
        actual_df = (
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("payload"), F.max("count"))
        )
        assert len(actual_df.collect()) == 60_001
    assert "skew=true" in plan_of(actual_df)


def test_run_traffic_scans_log_twice(spark, awkward_dir):
    log_df, runs_df = read_tables(spark, awkward_dir, "requests_logs", "tache")
    tracked_df, rows_read = track_rows_read(log_df)
    crawler.run_traffic(runs_df, tracked_df).collect()
    assert rows_read.value == 2 * log_df.count()


def test_route_health_scans_log_twice(spark, awkward_dir):
    (log_df,) = read_tables(spark, awkward_dir, "requests_logs")
    tracked_df, rows_read = track_rows_read(log_df)
    service.route_daily_health(tracked_df).collect()
    assert rows_read.value == 2 * log_df.count()


@pytest.mark.parametrize(
    "name", ["visitor_peak_rate", "throttle_episodes", "refresh_gaps"]
)
def test_report_range_partitions_once(spark, awkward_dir, plan_of, name):
    assert plan_of(REPORTS[name](spark, awkward_dir)).count("rangepartitioning") == 1


def test_throttle_episodes_reuse_range_partitioning_scaled_to_log_size(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr("tallydeck.operators.running.ROWS_PER_BLOCK", 10, raising=False)
    rows = [make_request(status=429) for _ in range(119)] + [make_request("2025-03-02")]
    episodes_df = sequences.throttle_episodes(make_log_df(spark, rows))
    assert re.findall(
        r"rangepartitioning\(.*, (\d+)\)", plan := plan_of(episodes_df)
    ) == ["12"]
    assert "hashpartitioning(block" not in plan
    assert episodes_df.select("first_id", "refused", "recovered_at").collect() == [
        (rows[0]["id"], 119, at("2025-03-02"))
    ]


def test_small_batch_id_lookup_pushes_down_id_range_without_shuffle(
    spark, plan_of, tmp_path
):
    table = RequestTable(spark, str(tmp_path))
    rows = [make_request() for _ in range(50)]
    table.insert(make_log_df(spark, rows).withColumn("day", day_of("created_at")))
    batch_df = make_log_df(spark, [rows[10], make_request()]).withColumn(
        "day", day_of("created_at")
    )
    existing_ids_df = table.rival_ids(batch_df, collect_id_ranges(batch_df))
    assert existing_ids_df.collect() == [(rows[10]["id"],)]
    assert f"GreaterThanOrEqual(id,{rows[10]['id']})" in (
        plan := plan_of(existing_ids_df)
    )
    assert "hashpartitioning" not in plan


def test_cached_coalesces_small_aggregate_and_restores_session_state(spark):
    setting = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    original_value = spark.conf.get(setting)
    with cached(spark.range(100).groupBy(expr("id % 50")).count()) as counts_df:
        assert counts_df.select(spark_partition_id()).distinct().count() == 1
    assert spark.conf.get(setting) == original_value
    assert not counts_df.is_cached
