import os
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables

_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
_OUTCOME = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run the cases of a `side_by_side` test concurrently, since one case leaves most cores idle.

    All cases reuse the first case's fixtures, so those must be safe to share across threads.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        pool = ThreadPoolExecutor(max_workers=6)
        pyfuncitem.session.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
        shared_kwargs = {
            name: pyfuncitem.funcargs[name] for name in signature(test_func).parameters
        }
        for item in pyfuncitem.session.items:
            if item.function is test_func:
                item.stash[_OUTCOME] = pool.submit(
                    test_func, **shared_kwargs | item.callspec.params
                )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "4g")
        # Test queries are too short to benefit from the optimizing JIT compiler.
        .config("spark.driver.extraJavaOptions", _JAVA_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """A dataset large enough to put sketches in estimation mode and to evaluate models."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def folders(sample_dir, large_dir, awkward_dir):
    return {"sample": sample_dir, "large": large_dir, "awkward": awkward_dir}
