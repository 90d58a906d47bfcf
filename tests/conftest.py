"""Shared fixtures. `TEST_DATA_DIR` names the folder that holds `sf0.001` and `sf0.01`."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cardsieve.operators import skew
from cardsieve.runtime import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Stop AQE from coalescing small tables into one partition, or no group would ever be split.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    session = build_session("cardsieve tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def small_keys_are_hot():
    """Treat keys with 20 rows as hot, so small tables exercise both the skewed and regular paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        yield


@pytest.fixture(scope="module")
def start_early(request):
    """Yield a function that submits `fn(test)` for each selected test in the module.

    It returns the futures keyed by test. Spark jobs on small tables spend most of their time
    waiting, so running a few concurrently saves minutes.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(5)
    yield lambda fn: {test: pool.submit(fn, test) for test in tests}
    pool.shutdown(cancel_futures=True)


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_data_dir("sf0.01")
