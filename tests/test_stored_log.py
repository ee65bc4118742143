import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallydeck.plans import sql, stored_log
from tallydeck.plans.stored_log import LOG
from tallydeck.storage.store import TableStore
from tests.compare import assert_rows
from tests.samples import at, make_log_df, make_request
from tests.stops import Stopped, CrashBeforePublishStore

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "stores" / "log"))


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_crash(
    spark, store
):
    batches = [
        [make_request(f"{FIRST}")] * 3 + [make_request(None)] for _ in range(3)
    ] + [[make_request(f"{SECOND}")] * 3] * 2
    for rows in batches:
        with store.updating() as version:
            stored_log.append(version, make_log_df(spark, rows))
    original_files = version.read(LOG, [SECOND]).inputFiles()

    with pytest.raises(Stopped):
        stored_log.compact(
            CrashBeforePublishStore(spark, store.folder.root), rows_per_file=5
        )
    assert stored_log.compact(store, rows_per_file=5) == [None, FIRST]
    assert stored_log.compact(store, rows_per_file=5) == []

    version = store.latest()
    file_counts = {
        row.day: row.files for row in stored_log.get_partition_stats(version).collect()
    }
    assert (file_counts[None], file_counts[SECOND]) == (1, 2) and file_counts[
        FIRST
    ] <= 2
    assert version.read(LOG, [SECOND]).inputFiles() == original_files
    assert_rows(
        version.read(LOG).drop("day"),
        make_log_df(spark, [row for rows in batches for row in rows]),
    )
