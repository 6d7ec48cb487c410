from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sparkmart.runtime.actions import create_literal_df
from sparkmart.runtime.session import (
    BROADCAST_BYTES,
    EDGES_PER_TASK,
    MEDIAN_ROWS_IN_MEMORY,
    MIN_SLICE_ROWS,
    ROWS_PER_SALT,
    build_session,
)
from sparkmart.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with DST, since results must not depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "sparkmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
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
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory, ``frame(schema, rows)``. Single-column rows may be passed as bare values."""
    return lambda schema, rows: create_literal_df(
        spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield ``configure(name, value)``, which overrides a Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure) -> None:
    """Force small inputs through the large-data code paths: many slices, salted joins and no broadcasts."""
    configure(MIN_SLICE_ROWS.setting, 2)
    configure(MEDIAN_ROWS_IN_MEMORY.setting, 1)
    configure(BROADCAST_BYTES.setting, -1)
    configure(ROWS_PER_SALT.setting, 5)
    configure(EDGES_PER_TASK.setting, 60)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
