import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from doorplate.session import build_session
from doorplate.storage.store import Store
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "doorplate-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny plans, which the optimising JIT compiler would only slow down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Far from UTC and with a half-hour offset, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir():
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_data_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd tables"))


@pytest.fixture(params=["data_dir", "odd_data_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Return a function that gets a query's result for a folder. A module's QUERIES run concurrently to save time."""

    @cache
    def run_all_queries(folder):
        with ThreadPoolExecutor(6) as pool:
            return {
                query: pool.submit(materialize_query, query, folder)
                for query in request.module.QUERIES
            }

    def materialize_query(query, folder):
        df = query(spark, folder)
        return spark.createDataFrame(df.toArrow(), df.schema)

    return lambda query, folder: run_all_queries(folder)[query].result()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for setting in original_conf.items():
        spark.conf.set(*setting)


@pytest.fixture
def as_on_a_cluster(configure, monkeypatch):
    """Disable automatic broadcast joins and lower the skew thresholds so a few dozen rows count as a hot key."""
    monkeypatch.setattr("doorplate.operators.joins.ROWS_PER_TILE", 20)
    monkeypatch.setattr("doorplate.operators.joins.PAIRS_PER_TILE", 50)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
