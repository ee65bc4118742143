import json
import math
from collections import Counter

from tallydeck.dashboard.sql import HOUR_OF_DAY_PROFILE_SQL, HOURLY_TRAFFIC_SQL
from tallydeck.insights import queries, sketches, sql
from tallydeck.plans.queries import approx_distinct_from_days
from tests.compare import run_sql
from tests.samples import make_log_df, make_request


def index_by_key(rows, n_key_columns=1):
    values_by_key = {
        tuple(row[:n_key_columns]): tuple(row[n_key_columns:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def query_exact_results(query, data_dir, n_key_columns=1):
    return index_by_key(run_sql(query, data_dir)[1], n_key_columns)


def is_close(estimate, true):
    return estimate >= 0 and abs(estimate - true) <= max(0.05 * true, 2)


def assert_heavy_hitters(actual_df, true, n_rows):
    actual = index_by_key(actual_df.collect(), 2)
    assert {
        item for item, count in true.items() if count >= 0.002 * n_rows
    } <= actual.keys()
    for item, (estimate,) in actual.items():
        assert true[item] >= 0.001 * n_rows
        assert abs(estimate - true[item]) <= 0.001 * n_rows


def test_period_estimates_are_within_five_percent(spark, sketch_dir):
    actual = index_by_key(approx_distinct_from_days(spark, sketch_dir).collect(), 2)
    exact = query_exact_results(sql.DISTINCT_BY_PERIOD_SQL, sketch_dir, 2)
    assert actual.keys() == exact.keys()
    for period, (n_requests, *estimates) in actual.items():
        assert n_requests == exact[period][0]
        assert all(map(is_close, estimates, exact[period][1:]))


def test_hourly_estimates_are_within_five_percent(spark, sketch_dir):
    actual = index_by_key(queries.approx_hourly_visitors(spark, sketch_dir).collect())
    hourly = query_exact_results(HOURLY_TRAFFIC_SQL, sketch_dir)
    trailing = query_exact_results(sql.TRAILING_SERVICE_LEVELS_SQL, sketch_dir)
    profile = query_exact_results(HOUR_OF_DAY_PROFILE_SQL, sketch_dir)
    assert actual.keys() == trailing.keys()
    for key, (n_requests, *estimates) in actual.items():
        assert n_requests == hourly[key][0]
        assert all(
            map(
                is_close,
                estimates,
                [
                    hourly[key][1],
                    trailing[key][1],
                    profile.get((key[0].hour,), (0, 0))[1],
                ],
            )
        )


def test_latency_percentiles_are_within_rank_error(spark, sketch_dir):
    actual = index_by_key(
        queries.approx_latency_percentiles(spark, sketch_dir).collect()
    )
    exact = query_exact_results(sql.HOURLY_SORTED_LATENCIES_SQL, sketch_dir)
    assert actual.keys() == exact.keys()
    for hour, (n_samples, *estimates, max_latency) in actual.items():
        (latencies,) = exact[hour]
        assert (n_samples, max_latency) == (len(latencies), latencies[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.002) * n_samples), 1)
            max_rank = min(math.ceil((quantile + 0.002) * n_samples + 1), n_samples)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_all_heavy_hitters_are_reported_with_counts_within_tolerance(spark, sketch_dir):
    exact = {
        item: count
        for item, (count,) in query_exact_results(
            sql.ITEM_COUNTS_SQL, sketch_dir, 2
        ).items()
    }
    ((n_rows,),) = run_sql("SELECT count(*) FROM requests_logs", sketch_dir)[1]
    assert_heavy_hitters(queries.approx_heavy_hitters(spark, sketch_dir), exact, n_rows)


def test_heavy_hitter_is_detected_among_high_cardinality_param_names(spark):
    param_names = [
        [f"n{row}_{name}" for name in range(200)] + ["heavy"] * (row % 500 == 0)
        for row in range(2000)
    ]
    log_df = make_log_df(
        spark,
        [
            make_request(
                hashed_ip=None, path=None, params=json.dumps(dict.fromkeys(row))
            )
            for row in param_names
        ],
    )
    assert_heavy_hitters(
        sketches.heavy_hitters(log_df),
        Counter(("param", name) for row in param_names for name in row),
        2000,
    )
