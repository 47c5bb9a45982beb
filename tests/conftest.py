import os
from pathlib import Path

import pytest

from tallylake import Lakehouse, build_session
from tallylake.session import session_settings
from tests.support.builders import write_input_tables
from tests.support.compare import CLUSTER_LIKE_CONF
from tests.support.odd_data import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The tests run thousands of jobs too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample data at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )
