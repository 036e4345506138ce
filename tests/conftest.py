import os
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from starloom import session_builder
from tests.dirty_registry import write_registry
from tests.support import get_query_plan

# Force the large-table code paths on small inputs: disable broadcast joins and partition
# coalescing, lower the hot key threshold, and split row numbering into many slices.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.starloom.broadcastBytes": "-1",
    "spark.starloom.hotKeyRows": "20",
    "spark.starloom.sliceRows": "30",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="dirty,dirty-as-large,empty",
        help="the tables on which all queries are compared with their SQL, separated by commas:"
        " dirty, dirty-as-large, empty, or a folder of TEST_DATA_DIR such as sf0.01",
    )
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR on which the accuracy of estimates and models is tested",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tests")
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.leafNodeDefaultParallelism", "2")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(request, data_root):
    """Return the path of a registry large enough to measure estimate and model accuracy."""
    return str(data_root / request.config.getoption("sample"))


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    return write_registry(tmp_path_factory.mktemp("dirty"))


@contextmanager
def settings_changed(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(settings_changed(spark, settings))


@pytest.fixture
def as_large_tables(configure):
    configure(LARGE_TABLE_SETTINGS)


@pytest.fixture(params=["small", "large"])
def either_size(request, configure):
    if request.param == "large":
        configure(LARGE_TABLE_SETTINGS)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every Parquet write in the test, including intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
