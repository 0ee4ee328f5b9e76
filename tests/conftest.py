import os

import pytest

from tallymill.session import build_session
from tallymill.sources.outputs import Output
from tallymill.sources.schemas import TABLES
from tests import awkward

pytest.register_assert_rewrite("tests.comparing")


def get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    awkward.write_tables(folder, seed=1)
    return folder


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        awkward.write_table(folder, name, [])
    return folder


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def work_done(spark):
    """Return a function that runs an action and sums its input and shuffle write record counts."""
    context = spark.sparkContext._jsc.sc()

    def measure(action):
        first_stage_id = context.dagScheduler().nextStageId()
        action()
        context.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
        stages = [
            context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
        ]
        return sum(
            stage.inputRecords() + stage.shuffleWriteRecords() for stage in stages
        )

    return measure
