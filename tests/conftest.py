import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase
from hypothesis import settings as hypothesis_settings

from tests.support import settings, write_trace
from tests.synthetic import make_empty_trace, make_null_trace, make_messy_trace
from tracewright.operators.groups import MIN_HOT_ROWS_SETTING
from tracewright.session import build_session

# Each example triggers Spark jobs, so limit the number of examples and disable shrinking.
hypothesis_settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")

# The optimising JIT compiler is not worth its overhead for thousands of tiny queries.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark():
    jvm_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", **jvm_conf}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample traces sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled(tmp_path_factory) -> str:
    return write_trace(tmp_path_factory.mktemp("tangled"), make_messy_trace(seed=1))


@pytest.fixture(scope="session")
def hollow(tmp_path_factory) -> str:
    return write_trace(tmp_path_factory.mktemp("hollow"), make_null_trace())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_trace(tmp_path_factory.mktemp("empty"), make_empty_trace())


@pytest.fixture
def split_hot_groups(spark):
    """Lower the hot-group threshold so that small inputs use the skew-handling plans."""
    with settings(spark, {MIN_HOT_ROWS_SETTING: 8}):
        yield


@pytest.fixture(params=["whole_groups", "split_groups"])
def either_plan(request):
    """Run a test once with the default plans and once with hot-group splitting."""
    if request.param == "split_groups":
        request.getfixturevalue("split_hot_groups")
