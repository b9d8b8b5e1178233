"""Shared fixtures: a local Spark session, the test data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from orrery.session import RECOMMENDED_CONF


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    """The folder of one scale (``0.01``), or of the small table copy with odd rows (``odd``)."""
    return os.path.join(data_root(), "odd" if scale == "odd" else f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("orrery-tests")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="orrery-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
