from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from cellarmart.operators import joins
from cellarmart.session import build_session
from cellarmart.sources.files import Markers
from cellarmart.sources.store import Store
from tests import samples
from tests.support import Stopped, configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The remaining settings only speed up the test suite's many small jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("sample"), **samples.TABLES)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "work"))


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-data code paths on small inputs: no broadcast joins, no partition coalescing, and salted keys."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 3)
    monkeypatch.setattr(joins, "COUNTED_SHARE", 1.0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def side_by_side(subtests: pytest.Subtests) -> Callable:
    """Run cases concurrently and report each as a subtest, since a single case underutilizes Spark."""

    def run_cases(check: Callable[[str], None], cases: Iterable[str]) -> None:
        with ThreadPoolExecutor(7) as pool:
            futures = {case: pool.submit(check, case) for case in cases}
        for case, future in futures.items():
            with subtests.test(case):
                future.result()

    return run_cases


@pytest.fixture
def stopping_at(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Within ``with stopping_at(path)``, fail marker writes under that path, after the data files are written."""
    failing_paths = set()
    original_write = Markers.write

    def write_or_fail(markers: Markers, name: str, text: str = "") -> None:
        if any(path in f"{markers.folder}/{name}" for path in list(failing_paths)):
            raise Stopped(name)
        original_write(markers, name, text)

    @contextmanager
    def inject_failure(path: str) -> Iterator[None]:
        failing_paths.add(path)
        yield
        failing_paths.remove(path)

    monkeypatch.setattr(Markers, "write", write_or_fail)
    return inject_failure
