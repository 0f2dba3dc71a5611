import os

import pytest
from pyspark.sql import SparkSession

from tabscore.session import session_builder
from tabscore.sources.tables import create_small_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "4",
        # Keep even tiny tables in several partitions to exercise cross-partition logic.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT, which would cost more than running thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=settings).getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)
