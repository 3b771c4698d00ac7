"""Shared fixtures: the Spark session, sample tables and small generated datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import samples

# Short jobs spend most of their time warming up the JVM.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone far from UTC to expose date logic that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Data directory with about 4,000 reviews, plus their feed, prediction log and stored models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Data directory with a few dozen rows per table, nearly all of them edge cases."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory with stored models but no reviews, events or predictions."""
    empty_tables = {
        name: [] for name in ("product_reviews", "review_feed", "prediction_log")
    }
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), samples.make_edge_case_tables() | empty_tables
    )


@pytest.fixture(scope="session")
def learnable(spark):
    """Synthetic rated reviews whose text correlates with the label, including a few edge-case texts."""
    return samples.make_df(
        spark, samples.make_synthetic_reviews(), samples.SYNTHETIC_REVIEW_SCHEMA
    )
