import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from candlemill.operators import skew
from candlemill.session import get_or_create_session
from candlemill.storage.store import Store
from tests import awkward
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The tables are tiny, so the optimising JIT compiler would only compete with the tasks.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A zone with daylight saving and an odd offset, because no result may depend on it.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.make_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def query_results(request, spark):
    """The results for all selected tests of a module that take `result`, by `query` and `tables`.

    One query on tiny tables leaves most cores idle, so several run at once. The streams take turns.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    wanted = [
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in tests
    ]

    def run(query, data_dir):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(3) as batches, ThreadPoolExecutor(1) as streams:
        return {
            (query, tables): (
                streams if query.__name__.startswith("stream_") else batches
            ).submit(run, query, request.getfixturevalue(tables))
            for query, tables in wanted
        }


@pytest.fixture
def result(query_results, query, tables):
    return query_results[query, tables].result()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def split_everything(spark, monkeypatch):
    """Make small data take the paths of large data: no broadcasts, no coalescing, and no key too small to be hot."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    large = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large):
        yield
