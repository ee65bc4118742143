"""Entry points that run batch jobs on the tables in a data directory and return their output or a run report.

They write to ``output_dir``, or to a new directory in the cluster's shared scratch space if none is given.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallydeck.dashboard.tallies import to_request_measures
from tallydeck.insights.sketches import daily_sketches, period_estimates
from tallydeck.operators.keyed import count_rows_by_table
from tallydeck.plans import ingest, scheduled
from tallydeck.plans.catalogue import ROLLUPS, RollupSources
from tallydeck.sources.tables import read_checked_tables, records_to_df, table_path
from tallydeck.storage.request_table import RequestTable
from tallydeck.storage.scratch import materialized, new_scratch_folder
from tallydeck.storage.store import TableStore

# Jobs take the run time as an argument instead of reading the wall clock, so reruns are deterministic.
DEFAULT_RUN_TIMES = (datetime(2025, 3, 31, 6, 0), datetime(2025, 3, 31, 6, 5))


def load_request_log_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the request log into a validated, deduplicated, day-partitioned table and return reconciliation counts."""
    table = RequestTable(spark, output_dir or new_scratch_folder(spark, "requests"))
    return ingest.load_export(table, table_path(data_dir, "requests_logs"))


def approx_distinct_from_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct visitors and API keys per day, per week and overall."""
    store = TableStore(spark, output_dir or new_scratch_folder(spark, "sketches"))
    measures = to_request_measures(
        *read_checked_tables(spark, data_dir, "requests_logs")
    )
    with store.updating() as version:
        version.replace("daily_sketches", daily_sketches(measures))
    return period_estimates(store.read("daily_sketches"))
