from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pytest
from pyspark.sql import SparkSession

from perdure.operators.ordering import BLOCK_ROWS_SETTING
from perdure.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so use one with a half-hour offset.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run many tiny plans, for which the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture
def split_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the block size so that groups of a few rows are treated as oversized."""
    spark.conf.set(BLOCK_ROWS_SETTING, "2")
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture(scope="session")
def _outcomes() -> dict[Any, Future]:
    return {}


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, _outcomes: dict[Any, Future]
) -> Callable:
    """For a test parametrized by `name`, provide the result of `run(name)`, running all selected cases concurrently.

    Jobs on small tables are dominated by Spark scheduling overhead, so several in parallel take barely longer than one.
    """
    test_name = request.node.originalname

    def get_result(run: Callable[[str], Any], name: str) -> Any:
        if (test_name, name) not in _outcomes:
            cases = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.originalname == test_name
            ]
            with ThreadPoolExecutor(4) as pool:
                _outcomes.update(
                    {(test_name, case): pool.submit(run, case) for case in cases}
                )
        return _outcomes.pop((test_name, name)).result()

    return get_result


@pytest.fixture(autouse=True)
def _run_independent_tests_together(
    request: pytest.FixtureRequest,
    _outcomes: dict[Any, Future],
    tmp_path_factory: pytest.TempPathFactory,
) -> None:
    """Run all selected `independent` tests concurrently when the first is reached, and report each result separately.

    These tests must not change any setting, and may only take their parameters, `tmp_path` and session-scoped fixtures.
    """
    if not request.node.get_closest_marker("independent"):
        return

    def resolve_argument(item: pytest.Function, name: str) -> Any:
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    if request.node not in _outcomes:
        with ThreadPoolExecutor(4) as pool:
            for item in request.session.items:
                if item.get_closest_marker("independent"):
                    arguments = [
                        resolve_argument(item, name)
                        for name in inspect.signature(item.obj).parameters
                    ]
                    _outcomes[item] = pool.submit(item.obj, *arguments)
    request.node.obj = lambda **_: _outcomes[request.node].result()
