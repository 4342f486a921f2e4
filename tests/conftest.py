import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from marketscreen.session import build_session
from marketscreen.sources.outbox import Chat
from marketscreen.sources.store import Store
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "500",
            # Use an unusual time zone to catch results that incorrectly depend on it.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("awkward"), awkward.feeds())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def chat(store):
    return Chat(store.outbox, 7)


@pytest.fixture(scope="module")
def started(request):
    """Yield a function that submits ``check(**parameters)`` for each selected test in the module.

    Checks run in a thread pool because small Spark jobs leave most cores idle. The function
    returns a mapping from test name to future.
    """
    with ThreadPoolExecutor(4) as pool:

        def submit_checks(check):
            cases = (
                item for item in request.session.items if item.module is request.module
            )
            return {
                case.name: pool.submit(check, **case.callspec.params) for case in cases
            }

        yield submit_checks
        pool.shutdown(cancel_futures=True)
