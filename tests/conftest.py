import os

import pytest

from gaugeflow.config import Storage
from gaugeflow.lakehouse import Lakehouse
from gaugeflow.session import build_session
from gaugeflow.sources.brokers import FolderBroker
from tests.build import make_messages_df

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a half-hour UTC offset and DST to expose timezone-dependent results.

    Failed tasks are retried, as they are on a cluster.
    """
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def feed_folder():
    """Return the recorded feed directory. Set TEST_FEEDS to use another dataset in TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_FEEDS", "sf0.01")
    )


@pytest.fixture
def lake(spark, tmp_path):
    database = f"test_{abs(hash(tmp_path))}"
    return Lakehouse(spark, Storage(root=str(tmp_path / "lake"), database=database))


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"))


@pytest.fixture
def send(spark, broker):
    """Return a function that publishes messages to the broker as a single file."""
    return lambda *messages: broker.deliver(
        make_messages_df(spark, *messages).coalesce(1)
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, settings):
    """Run a test with broadcast joins, then with auto-broadcast disabled to force salted joins."""
    if request.param == "salted":
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
