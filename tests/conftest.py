import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from rollbook.session import configured, get_session
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.outputs import LARGE_DATA_CONF
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        # Use four cores and retry a failed task once.
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            # Most code runs only once in tests, so full JIT optimization costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to verify that results are independent of the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Set Spark options for one test."""
    with ExitStack() as stack:
        yield lambda options: stack.enter_context(configured(spark, options))


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONF)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return odd.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def tables():
    return Tables()


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out put")
