"""Shared fixtures: the Spark session, input tables, and empty lakes and warehouses."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from barflow.session import CHECKPOINT_SETTING, create_session, overridden
from barflow.sources.lake import Lake
from barflow.warehouse.catalog import Warehouse
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.boundary_tables import write_boundary_tables
from tests.builders import LARGE_SCALE_SETTINGS

# Thousands of tiny jobs generate more code than fits in the JVM's default code cache.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms3g "
    "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A small local session set far from UTC, as results must not depend on its time zone."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[6]",
        {
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={scratch_dir}",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(scratch_dir / "shared"))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force small inputs through the large-scale code paths."""
    with overridden(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The smallest set of sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def market_dir() -> str:
    """Sample tables with enough tickers for models and sketches."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small edge-case tables with nulls, NaNs, duplicates, ties and malformed files."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def boundary_dir(tmp_path_factory) -> str:
    """Small tables with ties and values exactly on thresholds."""
    return write_boundary_tables(tmp_path_factory.mktemp("boundary"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """A lake whose root directory does not exist yet."""
    return Lake(spark, str(tmp_path / "lake" / "raw"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """A warehouse without tables."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
