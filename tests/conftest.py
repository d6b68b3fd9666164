import os

import pytest
from pyspark.sql import SparkSession

from pairmill.execution import session_setting
from tests.support import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Use a large UTC offset to catch dates that wrongly depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """The smallest sample data directory in `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A data directory with the handwritten edge-case tables, one file per table."""
    return tables.write_folder(tmp_path_factory.mktemp("odd"), tables.ROWS)


@pytest.fixture(scope="session")
def shuffled_dir(tmp_path_factory):
    """The rows of `odd_dir` in a different order, with each table split across several files."""
    return tables.write_shuffled_folder(
        tmp_path_factory.mktemp("shuffled"), tables.ROWS
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory with empty tables."""
    return tables.write_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(tables.ROWS, ())
    )


@pytest.fixture
def raw_dir(tmp_path):
    """A raw delivery directory with the three handwritten TSV files."""
    return tables.write_delivery(tmp_path / "raw", tables.FILES)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
