"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from grainhouse import TableStore, build_session
from grainhouse.operators.sizing import MAX_GROUP_ROWS, MIN_BROADCAST_BYTES
from tests.awkward import generate_edge_case_extracts
from tests.builders import write_extracts

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone far from UTC and the reporting zone, since results must not depend on it."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Small test jobs finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("grainhouse tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    clear_hadoop_defaults(session)
    return session


def clear_hadoop_defaults(spark: SparkSession) -> None:
    """Unset Hadoop's ~1,000 defaults; serialising them for each scan and write takes a quarter of a small job's time."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    # Force the defaults to load now, otherwise the first job would reload them.
    spark._jvm.org.apache.hadoop.mapreduce.Job.getInstance(hadoop_conf)
    for name in list(hadoop_conf.getPropsWithPrefix("")):
        if hadoop_conf.getPropertySources(name)[0].endswith("-default.xml"):
            hadoop_conf.unset(name)


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Create a session with minimal size thresholds so that small inputs exercise the large-scale code paths."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "50")
    session.conf.set(MIN_BROADCAST_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request) -> SparkSession:
    """Parametrise a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_extracts() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_extracts() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_extracts()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), company_master=[])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "warehouse"))
