"""Test that the scheduled run processes input files incrementally and always matches a full recompute."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from tallydeck.plans import scheduled, sql
from tallydeck.plans.following import sync_session_files
from tallydeck.storage.store import TableStore
from tests.samples import at, generate_edge_case_tables, add_data_file, make_session
from tests.stops import unreadable

LOG = generate_edge_case_tables(seed=3)["requests_logs"]


def test_session_sync_reads_each_file_once_and_recomputes_after_purge(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    sessions_dir = tmp_path / "sessions"

    def sync_counts():
        return dict(
            sync_session_files(store, str(sessions_dir))
            .select("city", "sessions")
            .collect()
        )

    add_data_file(sessions_dir, "web_sessions", [make_session("A"), make_session("A")])
    assert sync_counts() == {"A": 2}
    (first_file,) = sessions_dir.iterdir()
    add_data_file(sessions_dir, "web_sessions", [make_session("A"), make_session("B")])
    with unreadable(spark.read.parquet(str(first_file))):
        assert sync_counts() == sync_counts() == {"A": 3, "B": 1}
    assert store.latest().number == 2
    first_file.unlink()
    assert sync_counts() == {"A": 1, "B": 1}
