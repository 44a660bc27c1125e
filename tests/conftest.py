import os
from pathlib import Path

import pytest

from concordat.session import build_session
from tests.awkward_rows import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "3g",
        # Planning dominates small queries, so the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the samples sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def world(data_dir, tmp_path_factory):
    """Return a directory of the smallest sample tables, each with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("world")
    return write_tables(
        output_dir, generate_edge_case_tables(seed=1), base=data_dir / "sf0.001"
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
