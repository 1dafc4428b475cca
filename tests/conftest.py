import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import rough_tables
from touchline.runtime import (
    BROADCAST_BYTES_CONF,
    CHECKPOINT_DIR_CONF,
    CHUNK_ROWS_CONF,
    TASK_ROWS_CONF,
)

# The tests run thousands of tiny stages, which do not benefit from the optimizing JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(CHECKPOINT_DIR_CONF, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory):
    return rough_tables.write_dirty_tables(tmp_path_factory.mktemp("rough"))


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """A session with broadcasts disabled and row limits low enough to treat test groups as large."""
    session = spark.newSession()
    limits = {CHUNK_ROWS_CONF: 7, TASK_ROWS_CONF: 40, BROADCAST_BYTES_CONF: -1}
    for key, value in {**limits, "spark.sql.autoBroadcastJoinThreshold": -1}.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def started_cases():
    with ThreadPoolExecutor(6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def overlapped(request, started_cases):
    """Run `check(name)` concurrently for all of a test's cases and wait for the current one.

    Query planning dominates the runtime on tiny tables, so concurrency gives a large speedup.
    """
    pool, futures = started_cases

    def run(check):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, item.callspec.params["name"])
        return futures[request.node.nodeid].result()

    return run
