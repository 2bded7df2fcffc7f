"""Shared fixtures for the Spark session and test input data."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from scorewright.models.training import TrainingSet
from scorewright.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import session_settings, write_tables


def get_sample_tables_dir(scale: str) -> str:
    """Return the directory of the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Sample tables with a few hundred suppliers."""
    return get_sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables large enough to train meaningful models."""
    return get_sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Edge-case tables with nulls, duplicates, hot keys, boundary values and unusual strings."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def toy_rows() -> pd.DataFrame:
    """400 rows whose label depends on ``signal`` and is independent of ``noise``."""
    rng = np.random.default_rng(3)
    df = pd.DataFrame(
        {
            "id": range(400),
            "signal": rng.normal(size=400),
            "noise": rng.normal(size=400),
        }
    )
    return df.assign(label=(2 * df.signal + rng.logistic(size=400) > 1).astype(int))


@pytest.fixture(scope="session")
def toy(spark, toy_rows) -> TrainingSet:
    return TrainingSet.prepare(
        spark.createDataFrame(toy_rows), "id", ["signal", "noise"], folds=3
    )


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate query plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
