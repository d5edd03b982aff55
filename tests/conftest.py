import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hammerlot.plans.site import Site
from hammerlot.session import STARTUP_SETTINGS
from tests import small_site
from tests.awkward_site import EdgeCaseSite
from tests.support import write_input_tables

# The tests run thousands of tiny queries, so the optimising JIT compiler is not worth its overhead.
JAVA_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", " ".join(JAVA_OPTIONS))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def slicing_spark(spark):
    """Return a session that treats keys with only a few rows as hot and splits them into slices."""
    session = spark.newSession()
    session.conf.set("spark.hammerlot.minSliceRows", "1")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("small"), **small_site.TABLES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseSite(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def site(spark, small_dir):
    return Site(spark, small_dir, small_site.AS_OF)
