"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from cargolake.session import build_session

LOCAL_TABLES = [
    "shipment_history",
    "parcel_events",
    "shipment_uploads",
    "fuel_index",
    "fuel_rate_updates",
    "cities",
    "region_members",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="cargolake-test-")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = build_session(
        "cargolake-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{scratch_dir}/warehouse",
            "spark.driver.memory": "4g",
            "spark.sql.ansi.enabled": "true",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch_dir}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
