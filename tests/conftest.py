import os

import pytest

from tabwright.models import boosting
from tabwright.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_folder
from tests.support import LARGE_TABLE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tabwright-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Small test tables do not benefit from large memory pages or the optimising JIT compiler.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the data folder {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark):
    """Force small tables through the large-table code paths."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def packed(spark, monkeypatch):
    """Force the packed-row boosting path used for large tables, and fail if training falls back to Spark ML."""
    monkeypatch.setattr(
        boosting, "grow_ensemble", lambda *_: pytest.fail("The rows were not packed.")
    )
    with settings(spark, {"spark.tabwright.packedRows": "2"}):
        yield
