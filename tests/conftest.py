import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from arcmatch.plans.limits import HOTSPOT_ROWS, TASK_PAIRS, TASK_ROWS
from arcmatch.session import build_session
from tests import world
from tests.support import BROADCAST_LIMIT

# Low thresholds let a few hundred rows exercise the code paths designed for billions.
STRATEGY_CONFIGS = {
    "broadcast": {},
    "salted": {BROADCAST_LIMIT: -1, TASK_ROWS.key: 100},
    "crowded": {
        BROADCAST_LIMIT: "20kB",
        HOTSPOT_ROWS.key: 24,
        TASK_PAIRS.key: 20,
        TASK_ROWS.key: 48,
    },
}


def pytest_generate_tests(metafunc):
    if "any_strategy" in metafunc.fixturenames:
        metafunc.parametrize("any_strategy", STRATEGY_CONFIGS, indirect=True)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def any_strategy(request, spark):
    """Return a session configured to force the parametrized join strategy."""
    return _create_strategy_session(spark, request.param)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return data directories by name: two scale factors, plus edge-case, dense and empty data."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(root / "sf0.001"),
        "medium": str(root / "sf0.01"),
        "odd": world.write(
            tmp_path_factory.mktemp("odd"), world.generate_edge_case_tables()
        ),
        "dense": world.write(
            tmp_path_factory.mktemp("dense"), world.generate_dense_town()
        ),
        "empty": world.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session", autouse=True)
def start_concurrent_tests(request, spark, tmp_path_factory):
    """Run tests marked ``concurrent`` in a thread pool, reporting results in the usual test order.

    On small inputs, Spark's runtime is dominated by single-threaded query planning. Concurrent
    tests may use parametrized arguments, session fixtures, ``any_strategy`` and ``tmp_path``.
    """

    def resolve_argument(item, name):
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if name in ("spark", "any_strategy"):
            return _create_strategy_session(spark, parameters.get(name, "broadcast"))
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return parameters[name] if name in parameters else request.getfixturevalue(name)

    pool = ThreadPoolExecutor(min(os.cpu_count(), 8))
    for item in request.session.items:
        if item.get_closest_marker("concurrent"):
            arg_names = inspect.signature(item.function).parameters
            kwargs = {name: resolve_argument(item, name) for name in arg_names}
            item.runtest = pool.submit(item.function, **kwargs).result
    yield
    pool.shutdown(cancel_futures=True)


def _create_strategy_session(spark, strategy):
    session = spark.newSession()
    for key, value in STRATEGY_CONFIGS[strategy].items():
        session.conf.set(key, str(value))
    return session
