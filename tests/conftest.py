import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from martwright.session import get_session
from martwright.sources.export import Export
from martwright.sources.tables import Store
from tests.exports import write_dirty_export, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Fail on any join that degenerates into a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # The suite generates thousands of short-lived classes, which overflow the default code cache and don't
        # benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m -XX:TieredStopAtLevel=1",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Return a function that resolves a scale factor, such as "sf0.001", to its generated data directory."""

    def get_data_dir(scale: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            raise LookupError(
                "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
            )
        return str(Path(os.environ["TEST_DATA_DIR"]) / scale)

    return get_data_dir


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_dirty_export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def export_of(spark, tmp_path_factory):
    """Return a factory that builds an `Export` from raw rows keyed by entity."""
    return lambda rows: Export(
        spark, write_export(tmp_path_factory.mktemp("export"), rows)
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark SQL settings."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so small datasets span all shuffle partitions, as large ones would."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
