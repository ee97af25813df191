"""Shared fixtures: a local Spark session and input datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from refinery import Lakehouse, build_session
from refinery.sources.lakehouse import Product
from tests.support.hostile import generate_adversarial_tables, write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a time zone with DST. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        4,
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "3",
            # Avoid the overhead of large memory pages and checksum files on small test data.
            "spark.buffer.pageSize": "1m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """A function that overrides session configs for the duration of the test."""
    original_conf: dict[str, str] = {}

    def set_conf(overrides: Mapping[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """The directory of medium-sized sample tables."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """A directory of small, adversarial input tables."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """A directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "hostile", "empty"])
def data_dir(request: pytest.FixtureRequest) -> Path:
    """An input directory, parametrized over all three datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def product(spark: SparkSession) -> Product:
    """A product without any tables yet."""
    return Lakehouse.scratch(spark).product("chapters")
