"""Shared fixtures: one local Spark session and the table folders of the test data.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from repute.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not os.environ.get("SPARK_CONF_DIR") and not _default_checkpoint_dir():
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="repute-ckpt-")
    session = build_session("local[8]", "repute-tests", shuffle_partitions=8, extra=extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="repute-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _default_checkpoint_dir() -> str | None:
    from pyspark import SparkConf
    return SparkConf().get("spark.checkpoint.dir", None)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
