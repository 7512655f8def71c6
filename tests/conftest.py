"""Shared fixtures: one local Spark session and the folder of sample tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")
    scratch = tempfile.mkdtemp(prefix="revisio-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("revisio-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="revisio-test-")
