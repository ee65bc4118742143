"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tallydeck.session import local_session, temporary_settings
from tests.samples import generate_edge_case_tables, write_tables


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample data folders sf0.001, sf0.01 and sf0.1.",
            2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # This time zone has a DST gap within the sample date range, which exposes time-zone-dependent results.
    settings = {
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def partitions(spark, request):
    """Set the parametrized shuffle partition count, disabling AQE coalescing so it holds for small inputs."""
    settings = {
        "spark.sql.shuffle.partitions": str(request.param),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield request.param


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize over the realistic, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def realistic_dir(request):
    """Parametrize over the data directories with enough signal to train a model."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def sketch_dir(request):
    """Like ``data_dir``, but with realistic tables large enough to put sketches in estimation mode."""
    return request.getfixturevalue(request.param)
