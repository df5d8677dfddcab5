from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbline.plans.lake import Lake
from kerbline.session import build_session
from kerbline.sources.scratch import scratch_scope
from tests.sessions import NO_BROADCAST_CONF, NON_UTC_CONF, changed_settings
from tests.untidy_city import write_empty_city, write_untidy_city


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        # Allow the many test sessions to share compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(autouse=True)
def tidy_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with changed_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def foreign_zone(spark: SparkSession) -> Iterator[None]:
    with changed_settings(spark, NON_UTC_CONF):
        yield


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake.open(spark, str(tmp_path / "lake"))


def samples_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample() -> str:
    return f"{samples_folder()}/sf0.001"


@pytest.fixture(scope="session")
def sample() -> str:
    return f"{samples_folder()}/sf0.01"


@pytest.fixture(scope="session")
def untidy_city(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_untidy_city(tmp_path_factory.mktemp("untidy_city"))


@pytest.fixture(scope="session")
def empty_city(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_city(tmp_path_factory.mktemp("empty_city"))
