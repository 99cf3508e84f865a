import os

import pytest

from closebell.session import local_session
from closebell.sources.versions import VersionStore
from tests import odd_market
from tests.support import FailureInjector, write_tables

# Use only the C1 JIT compiler: the test data is too small for C2 optimization to pay off.
FAST_START_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with daylight saving time, to expose unintended timestamp shifts."""
    session = local_session(
        settings={
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.extraJavaOptions": FAST_START_JVM_OPTIONS,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def full_tables() -> str:
    """Path to the test tables at a scale factor large enough to fit a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_market.tables())


@pytest.fixture(scope="session")
def spoiled_tables() -> str:
    """Path to the test tables with injected nulls and duplicates. Skips the test if missing."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(data_dir):
        pytest.skip(f"There is no {data_dir}")
    return data_dir


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="module")
def outages():
    """Let tests inject job failures at table commits."""
    injector = FailureInjector(VersionStore.publish)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            VersionStore,
            "publish",
            lambda *args, **kwargs: injector.publish(*args, **kwargs),
        )
        yield injector
