from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from saldo import Warehouse
from saldo.session import SETTINGS
from tests import messy_bank


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return messy_bank.write(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample dataset with default settings, and the messy dataset with large-scale code paths forced."""
    if request.param == "messy":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-scale code paths on small tables: disable broadcast joins and lower the hot key threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.saldo.broadcastRows": "0",
        "spark.saldo.hotKeyRows": "1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def small_tasks(spark: SparkSession) -> Iterator[int]:
    """Limit tasks and broadcasts to 100 rows and lower the hot key threshold."""
    settings = {
        "spark.saldo.taskRows": "100",
        "spark.saldo.broadcastRows": "100",
        "spark.saldo.hotKeyRows": "1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield 100
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    root = tmp_path / "warehouse"
    root.mkdir()
    return Warehouse(spark, str(root))
