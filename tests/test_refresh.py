import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from tallydeck.plans import scheduled, sql
from tallydeck.plans.catalogue import (
    DEFAULT_INTERVALS,
    PANELS,
    RollupSources,
)
from tallydeck.sources.schemas import SchemaError
from tallydeck.sources.tables import table_path
from tests.samples import at, make_table_df, make_log_df, make_request, write_tables

TOTAL = "v_gf_total_requests"
HOURLY = "v_gf_hourly_requests"
INTERVALS = {TOTAL: 5, HOURLY: 15}


def make_rollup_sources(log_df):
    spark = log_df.sparkSession
    return RollupSources.from_log(
        log_df,
        make_table_df(spark, "tache", []),
        make_table_df(spark, "rate_buckets", []),
    )


def sources(spark, n_requests):
    return make_rollup_sources(
        make_log_df(spark, [make_request() for _ in range(n_requests)])
    )


def test_default_refresh_intervals():
    assert Counter(DEFAULT_INTERVALS.values()) == {5: 16, 15: 8, 30: 13}
    assert all(
        (minutes == 15) == ("hourly" in name)
        for name, minutes in DEFAULT_INTERVALS.items()
    )


def test_duplicate_rollup_key_fails_run_before_publishing(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_panel = PANELS["traffic"]
    monkeypatch.setitem(
        PANELS,
        "traffic",
        lambda inputs: original_panel(inputs).union(original_panel(inputs)),
    )
    with pytest.raises(PySparkException, match=f"duplicate key in {TOTAL}"):
        scheduled.run_once(
            spark, awkward_dir, str(tmp_path), at("2025-03-01"), "site-main", INTERVALS
        )
    assert not (tmp_path / "rollups" / "manifests").exists()
    assert not (tmp_path / "places").exists()


def test_run_rejects_input_with_missing_column(spark, tmp_path):
    input_dir = write_tables(tmp_path / "input")
    Path(table_path(input_dir, "tache")).write_bytes(
        Path(table_path(input_dir, "requests_logs")).read_bytes()
    )
    with pytest.raises(SchemaError, match="debut is missing"):
        scheduled.run_once(
            spark, input_dir, str(tmp_path / "output"), at("2025-03-01"), "site-main"
        )
