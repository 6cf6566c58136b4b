import json
import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest

from dailybars.session import build_session
from dailybars.sources.storage import Storage
from tests.made_up import BAR_ARROW_SCHEMA, write_empty_history, write_edge_case_history


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            # This zone has a DST gap within the test data's date range; results must not depend on it.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.driver.memory": "6g",
            # On small tables, compiling and explaining plans takes longer than running them.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    return write_edge_case_history(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_empty_history(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from ``made_up.bar`` dicts."""
    return lambda bars: spark.createDataFrame(
        pa.Table.from_pylist(list(bars), BAR_ARROW_SCHEMA)
    )


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def task_metrics(spark, tmp_path_factory):
    """Return a context manager that yields a list and fills it with task metrics on exit."""

    @contextmanager
    def capture_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        jvm = spark._jvm
        sc = spark._jsc.sc()
        log_conf = sc.getConf().set("spark.eventLog.compress", "false")
        log_conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        metrics = []
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
        metrics.extend(
            event["Task Metrics"] for event in events if "Task Metrics" in event
        )

    return capture_metrics


@pytest.fixture
def stop_after():
    """Return a context manager that makes ``Storage.move`` fail after ``n_moves`` calls.

    The ``with`` block is expected to raise the injected ``InterruptedError``.
    """

    @contextmanager
    def inject_failure(n_moves: int):
        original_move = Storage.move
        remaining_moves = iter(range(n_moves))

        def move_or_fail(storage, source, target):
            if next(remaining_moves, None) is None:
                raise InterruptedError
            original_move(storage, source, target)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Storage, "move", move_or_fail)
            yield

    return inject_failure
