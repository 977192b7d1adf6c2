from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pytest

from tests import awkward_data, random_data
from tests.support import add_to_data_dir
from tillhouse import Warehouse, build_session

MAX_CONCURRENT_TESTS = 6
TEST_FUTURE_KEY = pytest.StashKey[Future]()


def build_test_arguments(item: pytest.Function, request: pytest.FixtureRequest) -> dict:
    """Resolve a test's parameters and fixtures, giving it an isolated warehouse and temporary directory."""
    overrides = {
        "warehouse": Warehouse.scratch(request.getfixturevalue("spark")),
        "tmp_path": request.getfixturevalue("tmp_path_factory").mktemp("case"),
        **(item.callspec.params if hasattr(item, "callspec") else {}),
    }
    param_names = inspect.signature(item.obj).parameters
    return {
        name: overrides[name] if name in overrides else request.getfixturevalue(name)
        for name in param_names
    }


@pytest.fixture(autouse=True)
def overlap(request):
    """Run a module's ``overlapped`` tests concurrently, since a job on small data uses only one core.

    These tests must not modify the session config. All fixtures except ``warehouse`` and ``tmp_path`` are shared.
    """
    if (
        request.node.get_closest_marker("overlapped")
        and TEST_FUTURE_KEY not in request.node.stash
    ):
        with ThreadPoolExecutor(MAX_CONCURRENT_TESTS) as pool:
            for item in request.session.items:
                if item.module is request.module and item.get_closest_marker(
                    "overlapped"
                ):
                    # If a fixture skips this test, let pytest handle it in the normal run order.
                    with suppress(pytest.skip.Exception):
                        item.stash[TEST_FUTURE_KEY] = pool.submit(
                            item.obj, **build_test_arguments(item, request)
                        )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the result of a test that has already run in the thread pool."""
    if TEST_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[TEST_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of short queries, so favour fast JIT compilation and limit UI history.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.retainedExecutions": "20",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class DataFolders(dict):
    """Data directories by name. Unknown names resolve under ``TEST_DATA_DIR``, or skip the test if it is unset."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> DataFolders:
    """Return the data directories for the sample, edge-case, random and empty datasets."""
    return DataFolders(
        awkward=add_to_data_dir(
            tmp_path_factory.mktemp("awkward"), awkward_data.TABLES
        ),
        random=add_to_data_dir(
            tmp_path_factory.mktemp("random"), random_data.generate_tables(seed=1)
        ),
        empty=add_to_data_dir(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(scope="session")
def awkward(folders) -> str:
    return folders["awkward"]


@pytest.fixture(scope="session")
def sample(folders) -> str:
    return folders["sf0.01"]


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)
