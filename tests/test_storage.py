from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallydeck.sources.tables import records_to_df
from tallydeck.storage import store as store_module
from tallydeck.storage.scratch import materialized, get_shared_folder
from tallydeck.storage.store import ConcurrentPublishError, TableStore
from tests.compare import assert_rows
from tests.stops import Stopped

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)
FIRST_MANIFEST = "manifests/0000000001.json"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def make_daily_df(spark, *rows):
    return records_to_df(
        spark, [{"day": day, "n": n} for day, n in rows], "day date, n int"
    )


def replace(store, **row_counts):
    with store.updating() as version:
        for table_name, n_rows in row_counts.items():
            version.replace(table_name, store.spark.range(n_rows))


def test_tables_and_metadata_publish_atomically_with_snapshot_isolation(spark, store):
    replace(store, a=1, b=1)
    snapshot_df = store.read("a")
    with store.updating() as version:
        version.replace("a", spark.range(2))
        version.replace("b", spark.range(3))
        version.notes["mark"] = 7
        assert (store.read("a").count(), store.latest().notes) == (1, {})
    assert (store.read("a").count(), store.read("b").count(), store.latest().notes) == (
        2,
        3,
        {"mark": 7},
    )
    assert snapshot_df.count() == 1


def test_failed_or_empty_transaction_is_not_published(spark, store):
    replace(store, a=1)
    replace(store)
    with pytest.raises(Stopped), store.updating() as version:
        version.replace("a", spark.range(2))
        raise Stopped
    assert (store.latest().number, store.read("a").count()) == (1, 1)


def test_concurrent_publish_rejects_stale_writer(spark, store):
    with pytest.raises(ConcurrentPublishError), store.updating() as version:
        version.replace("a", spark.range(2))
        replace(store, a=1)
    assert store.read("a").count() == 1


def test_replace_days_preserves_other_partitions_and_can_clear_a_partition(
    spark, store
):
    version = store.latest()
    version.replace_days(
        "t",
        make_daily_df(spark, (FIRST, 1), (SECOND, 2), (None, 3)),
        [FIRST, SECOND, None],
    )
    original_files = version.read("t", [FIRST]).inputFiles()
    version.replace_days("t", make_daily_df(spark, (None, 4)), [SECOND, None])
    assert_rows(version.read("t"), [(FIRST, 1), (None, 4)])
    assert_rows(version.read("t", [None, SECOND]), [(None, 4)])
    assert version.read("t", [FIRST]).inputFiles() == original_files


def test_replace_days_rejects_rows_outside_target_partitions(spark, store):
    with pytest.raises(ValueError, match="outside the days"):
        store.latest().replace_days("t", make_daily_df(spark, (SECOND, 2)), [FIRST])


def test_many_appends_are_compacted_without_losing_rows(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDED_FOLDERS", 2)
    version = store.latest()
    for row_id in range(5):
        version.append("t", spark.range(row_id, row_id + 1))
        assert len(version.folders("t")) <= 2
    assert_rows(version.read("t"), spark.range(5))


def test_corrupt_manifest_raises_unless_salvage_is_enabled(spark, store):
    replace(store, a=1)
    replace(store, a=2)
    # Simulate a truncated manifest.
    Path(store.folder.path("manifests/0000000002.json")).write_text("{ cut")
    with pytest.raises((OSError, ValueError)):
        store.latest()
    assert TableStore(spark, store.folder.root, salvage=True).read("a").count() == 1


def test_expired_paths_exclude_retained_and_pending_versions(spark, store):
    replace(store, a=1, b=1)
    (original_folder,) = store.latest().folders("a")
    replace(store, a=2)
    store.latest().replace("a", spark.range(3))
    assert store.expired_paths(keep_versions=2) == []
    assert store.expired_paths(keep_versions=1) == [
        store.folder.path(name) for name in (FIRST_MANIFEST, original_folder)
    ]


def test_overwritten_partition_expires_while_sibling_partitions_are_retained(
    spark, store
):
    for days in ([FIRST, SECOND], [FIRST]):
        previous_folders = store.latest().folders("t")
        with store.updating() as version:
            version.replace_days(
                "t", make_daily_df(spark, *[(day, 1) for day in days]), days
            )
    assert store.expired_paths(keep_versions=1) == [
        store.folder.path(name) for name in (FIRST_MANIFEST, previous_folders[0])
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    df = materialized(spark.range(3), "numbers")
    assert df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
