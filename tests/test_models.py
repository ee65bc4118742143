from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, expr

from tallydeck.dashboard.series import hourly_requests
from tallydeck.dashboard.sql import HOURLY_SERVICE_BOARD_SQL
from tallydeck.dashboard.tallies import to_request_measures
from tallydeck.models import (
    abuse,
    forecast,
    queries,
    run_duration,
    segments,
    slow_requests,
    sql,
)
from tallydeck.sources.tables import read_log
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.samples import at, make_table_df, make_log_df, make_request, make_run


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_forecast_covers_holdout_week_with_bounded_predictions(spark, data_dir):
    forecast_df = queries.forecast_hourly_requests(spark, data_dir)
    assert_matches_sql(forecast_df.drop("predicted"), sql.HELD_OUT_HOURS_SQL, data_dir)
    assert to_pandas(forecast_df).predicted.between(0, 1e9).all()


def test_forecast_beats_mean_baseline_on_holdout_week(spark, realistic_dir):
    forecast_pdf = to_pandas(queries.forecast_hourly_requests(spark, realistic_dir))
    baseline_sql = f"SELECT avg(requests) FROM ({HOURLY_SERVICE_BOARD_SQL}) WHERE hour < DATE '2025-03-24'"
    ((train_mean,),) = run_sql(baseline_sql, realistic_dir)[1]
    assert (forecast_pdf.actual - forecast_pdf.predicted).abs().sum() <= 0.75 * (
        forecast_pdf.actual - train_mean
    ).abs().sum()


def test_forecast_ignores_spikes_and_rows_after_cutoff(spark):
    baseline_rows = [
        make_request(f"2025-03-{day:02d} 12:00")
        for day in range(3, 24)
        for _ in range(3)
    ]
    spike_rows = [make_request("2025-03-05 12:00")] * 500 + [
        make_request("2025-03-24 12:00")
    ] * 500
    hourly_df = hourly_requests(
        to_request_measures(make_log_df(spark, baseline_rows + spike_rows))
    )
    predictions = forecast.forecast_hourly_requests(
        hourly_df, date(2025, 3, 24)
    ).collect()
    assert all(
        row.predicted == (3 if row.hour.hour == 12 else 0) for row in predictions
    )


def test_every_holdout_request_has_one_risk_score(spark, data_dir):
    scored_df = queries.slow_request_model(spark, data_dir)
    assert_matches_sql(scored_df.drop("risk"), sql.HELD_OUT_REQUESTS_SQL, data_dir)
    assert to_pandas(scored_df).risk.between(0, 1).all()


def test_risk_scores_meet_auc_and_calibration_thresholds_on_holdout(
    spark, realistic_dir
):
    scored_pdf = to_pandas(queries.slow_request_model(spark, realistic_dir))
    n_slow = scored_pdf.slow.sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.slow].sum() - n_slow * (n_slow + 1) / 2
    ) / (n_slow * (len(scored_pdf) - n_slow))
    assert auc >= 0.85
    assert abs(scored_pdf.risk.mean() - scored_pdf.slow.mean()) <= 0.04


@pytest.mark.parametrize("training_times", [[500.0], [5.0], [500.0, 5.0]])
def test_risk_model_avoids_target_leakage_and_handles_single_class_and_unseen_values(
    spark, training_times
):
    unseen_values = {
        "created": "2025-03-25",
        "path": None,
        "method": "BREW",
        "api_version": None,
        "params": "[]",
    }
    rows = [make_request(process_time=latency) for latency in training_times]
    rows += [
        make_request(**unseen_values, process_time=1.0),
        make_request(**unseen_values, process_time=900.0, status=500),
    ]
    first_row, second_row = slow_requests.score_requests_from_cutoff(
        make_log_df(spark, rows), at("2025-03-24")
    ).collect()
    assert 0 <= first_row.risk == second_row.risk <= 1


def test_high_cardinality_paths_do_not_degrade_scores_for_frequent_routes(spark):
    log_df = make_log_df(
        spark,
        [make_request(path="/slow", process_time=900.0), make_request(path="/fast")],
    )
    frequent_df = log_df.withColumn(
        "id", explode(expr("sequence(id * 3000, id * 3000 + 2999)"))
    )
    noise_df = log_df.withColumn(
        "id", explode(expr("sequence(-id * 50000, -id * 50000 + 49999)"))
    )
    noise_df = noise_df.withColumn("path", expr("'/x' || pmod(id, 50000) || '.php'"))
    holdout_df = make_log_df(
        spark,
        [
            make_request("2025-03-25", id=0, path="/slow"),
            make_request("2025-03-25", id=1, path="/fast"),
        ],
    )
    scored_df = slow_requests.score_requests_from_cutoff(
        frequent_df.union(noise_df).union(holdout_df), at("2025-03-24")
    )
    slow_row, fast_row = scored_df.orderBy("id").collect()
    assert slow_row.risk > 0.9
    assert fast_row.risk < 0.1


def test_predicted_durations_match_numpy_least_squares(spark, data_dir):
    run_data = np.array(run_sql(sql.RUN_WORK_SQL, data_dir)[1], dtype=float).reshape(
        -1, 4
    )
    design_matrix = np.column_stack([np.ones(len(run_data)), run_data[:, 2:]])
    expected = design_matrix @ np.linalg.lstsq(design_matrix, run_data[:, 1])[0]
    actual = np.array(
        queries.task_duration_model(spark, data_dir).orderBy("id").collect(),
        dtype=float,
    ).reshape(-1, 3)
    np.testing.assert_allclose(
        actual, np.column_stack([run_data[:, :2], expected]), rtol=1e-7
    )


@pytest.mark.parametrize(
    ("calls", "menus", "expected"),
    [
        ([7], [1], [10]),
        ([7, 7, 7], [1, 1, 1], [30, 30, 30]),
        ([7, 7, 7], [1, -2, 3], [5, 30, 55]),
        ([2, 4, 6], [1, 2, 3], [5, 30, 55]),
    ],
)
def test_duration_model_handles_single_run_and_constant_or_collinear_features(
    spark, calls, menus, expected
):
    end_times = ["12:00:10", "12:00:20", "12:01:00"]
    runs = [
        make_run(
            "2025-03-01 12:00",
            f"2025-03-01 {end_time}",
            requetes=request_count,
            debut_menus=0,
            fin_menus=menu_delta,
        )
        for end_time, request_count, menu_delta in zip(end_times, calls, menus)
    ]
    predictions_df = run_duration.predict_durations(
        make_table_df(spark, "tache", runs)
    ).select("expected_seconds")
    assert_rows(predictions_df, [(float(seconds),) for seconds in expected])


def test_every_visitor_has_features_and_segment(spark, data_dir):
    visitors_df = queries.visitor_segments(spark, data_dir)
    assert_matches_sql(visitors_df.drop("segment"), sql.VISITOR_FEATURES_SQL, data_dir)
    assert to_pandas(visitors_df).segment.isin(range(5)).all()


def test_segments_are_compact_and_converged(spark, realistic_dir):
    visitors_pdf = to_pandas(queries.visitor_segments(spark, realistic_dir))
    features = visitors_pdf[list(segments.FEATURES)]
    centroids = features.groupby(visitors_pdf.segment).mean().to_numpy()
    sq_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(visitors_pdf)), visitors_pdf.segment
    ]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.45 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_handles_fewer_distinct_feature_vectors_than_segments(spark):
    log_df = make_log_df(
        spark, [make_request(hashed_ip="a"), make_request(hashed_ip="b")]
    )
    assert_rows(
        segments.visitor_segments(log_df).select("hashed_ip", "segment"),
        [("a", 0), ("b", 0)],
    )


def test_every_client_is_ranked_by_score(spark, data_dir):
    scores_df = queries.abusive_client_scores(spark, data_dir)
    assert_matches_sql(
        scores_df.select("kind", "client", "requests", "addresses"),
        sql.CLIENT_SIZES_SQL,
        data_dir,
    )
    scores_pdf = to_pandas(scores_df).astype({"score": float})
    assert (
        scores_pdf["rank"].tolist()
        == scores_pdf.groupby("kind").score.rank(method="min", ascending=False).tolist()
    )


def test_distinguishes_injected_abusive_clients_from_normal_traffic(spark, sample_dir):
    def make_timestamps(count, interval_seconds):
        return [
            at("2025-03-05") + timedelta(seconds=i * interval_seconds)
            for i in range(count)
        ]

    # The clients and the API key are synthetic.
    injected_rows = [
        *[
            make_request(
                created_at=t, hashed_ip="scraper", status=429 if t.second > 20 else 200
            )
            for t in make_timestamps(600, 0.3)
        ],
        *[
            make_request(
                created_at=t, hashed_ip="scanner", status=404, path=f"/{t:%H%M}.php"
            )
            for t in make_timestamps(60, 60)
        ],
        *[
            make_request(created_at=t, hashed_ip=f"thief {t}", key="leaked")
            for t in make_timestamps(80, 3000)
        ],
        *[
            make_request(created_at=t, hashed_ip="monitor")
            for t in make_timestamps(2000, 300)
        ],
        *[
            make_request(
                created_at=t, hashed_ip="ids", status=404, path=f"/v1/venues/{t:%d%H%M}"
            )
            for t in make_timestamps(3000, 60)
        ],
        make_request(hashed_ip="typo", status=404),
    ]
    scores_pdf = to_pandas(
        abuse.abusive_client_scores(
            read_log(spark, sample_dir).union(make_log_df(spark, injected_rows))
        )
    )
    patterns = scores_pdf.set_index("client").pattern[
        ["scraper", "scanner", "ids", "leaked", "monitor", "typo"]
    ]
    assert patterns.tolist() == [
        "scraper",
        "scanner",
        "scanner",
        "leaked_key",
        "normal",
        "normal",
    ]
    assert (scores_pdf.pattern == "normal").mean() >= 0.97
