"""Shared Spark session and test data fixtures."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import chains
from tillmart.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tillmart-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # POS timestamps are timezone-naive. A session time zone with DST exposes any job that localises them.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Run a function concurrently for all selected parameter sets of a test and return the current case's result.

    On small inputs, single-threaded query planning dominates runtime, so running cases concurrently is much faster.
    """

    def get_result(func):
        if request.node not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(os.cpu_count()) as pool:
                outcomes.update(
                    {case: pool.submit(func, **case.callspec.params) for case in cases}
                )
        return outcomes[request.node].result()

    return get_result


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def large_sample_dir(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def sound_dir(tmp_path_factory):
    return chains.write_parquet(
        tmp_path_factory.mktemp("sound"), **chains.make_valid_feeds()
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return chains.write_parquet(
        tmp_path_factory.mktemp("messy"), **chains.make_messy_feeds()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return chains.write_parquet(tmp_path_factory.mktemp("empty"))
