"""Shared fixtures: a small local Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.messy_shop import MessyShop, write_data_folder
from tests.small_shop import SmallShop
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dirs() -> Path:
    """Return the root directory of the sample datasets, which come in three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_dirs: Path) -> str:
    return str(sample_dirs / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_dirs: Path) -> str:
    return str(sample_dirs / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return MessyShop(seed=7).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(spark: SparkSession, tmp_path: Path) -> SmallShop:
    return SmallShop(spark, tmp_path)
