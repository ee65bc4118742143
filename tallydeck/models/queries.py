"""Entry points that train and apply each model on the tables in a data directory."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallydeck.dashboard.series import hourly_requests
from tallydeck.dashboard.tallies import read_request_measures
from tallydeck.models import abuse, forecast, run_duration, segments, slow_requests
from tallydeck.sources.tables import read_log, read_table

# Default training cutoff: models train on earlier days and predict from this day onward.
DEFAULT_FIRST_PREDICTED_DAY = date(2025, 3, 24)


def forecast_hourly_requests(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_FIRST_PREDICTED_DAY
) -> DataFrame:
    """Forecast a week of hourly requests from daily and weekly seasonality, and return it with the actual counts."""
    return forecast.forecast_hourly_requests(
        hourly_requests(read_request_measures(spark, data_dir)), first_day
    )


def slow_request_model(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_FIRST_PREDICTED_DAY
) -> DataFrame:
    """Train on requests before ``first_day`` and predict each later request's risk of missing the 200 ms target."""
    return slow_requests.score_requests_from_cutoff(
        read_log(spark, data_dir), datetime.combine(first_day, time())
    )


def task_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawler run's actual duration and the duration expected for its workload."""
    return run_duration.predict_durations(read_table(spark, data_dir, "tache"))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by request volume, error rate and API key usage."""
    return segments.visitor_segments(read_log(spark, data_dir))


def abusive_client_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank visitors and API keys by how closely they resemble scrapers, scanners or leaked keys."""
    return abuse.abusive_client_scores(read_log(spark, data_dir))
