import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import awkward
from tests.tables import connect_duckdb
from tillmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(data_dir, tmp_path_factory):
    """Return a directory with the smallest sample tables plus the ``tests.awkward`` edge cases."""
    return awkward.add_edge_case_rows(
        data_dir / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def awkward_db(awkward_folder):
    return connect_duckdb(awkward_folder)


@pytest.fixture
def spark_setting(spark):
    """Return a context manager that temporarily overrides a Spark session config value."""

    @contextmanager
    def override_conf(name, value):
        original = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            (
                spark.conf.unset(name)
                if original is None
                else spark.conf.set(name, original)
            )

    return override_conf
