import os
from contextlib import contextmanager

import pytest

from tests.awkward_tables import build_edge_case_tables
from tests.support import write_dataset
from threadloom.runtime import build_session
from threadloom.sources.files import Folder


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    """Disable broadcast joins and treat join keys with a few dozen rows as skewed."""
    monkeypatch.setattr("threadloom.operators.skew.BROADCAST_BYTES", 0)
    monkeypatch.setattr("threadloom.operators.skew.JOIN_SHARD_ROWS", 40)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def dying_write():
    """Return a context manager that injects and expects a crash just before or after a matching table's next commit."""
    original_touch = Folder.touch

    @contextmanager
    def inject_write_failure(table_name="", recorded=False):
        def failing_touch(folder, name):
            is_target = folder.uri.endswith(f"{table_name}/_finished")
            if recorded or not is_target:
                original_touch(folder, name)
            if is_target:
                raise OSError("the machine is gone")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="the machine is gone"
        ):
            patch.setattr(Folder, "touch", failing_touch)
            yield

    return inject_write_failure
