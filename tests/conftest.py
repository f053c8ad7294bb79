"""Shared Spark session and archive fixtures."""

import os
from pathlib import Path

import pytest

from terrashelf.session import build_session
from terrashelf.sources.archive import Archive
from tests.brute_force.common import Tables
from tests.support import odd_archive
from tests.support.rows import write_archive

pytest.register_assert_rewrite("tests.support.comparison")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Duser.timezone=UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("terrashelf-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the generated sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples):
    """Return the medium-sized generated archive (scale factor 0.01)."""
    return Tables(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(samples):
    """Return a generated archive large enough to evaluate estimates and models (scale factor 0.1)."""
    return Tables(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Create an archive of hand-written edge-case rows."""
    return Tables(
        write_archive(
            tmp_path_factory.mktemp("odd"), odd_archive.make_edge_case_tables()
        )
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Create an archive with configuration tables but no data."""
    return Tables(
        write_archive(
            tmp_path_factory.mktemp("empty"), odd_archive.make_config_tables()
        )
    )


@pytest.fixture(scope="session")
def archive(spark, odd):
    """Return an ``Archive`` reader for the edge-case archive."""
    return Archive(spark, odd.folder)


@pytest.fixture
def target(tmp_path):
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "target")
