"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; tests that read those tables are skipped when it is not set.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from helpers import duck_over



@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="nordvaer-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("nordvaer-tests")
               .config("spark.sql.shuffle.partitions", "8")
               # Small tables with many date partitions: write them in parallel, list them on the driver.
               .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
               .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "5000")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "America/New_York")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="nordvaer-run-")


def _data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def tables_dir():
    root = _data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip(f"no sf0.001 tables under {root}")
    return path


@pytest.fixture(scope="session")
def duck(tables_dir):
    return duck_over(tables_dir)


@pytest.fixture(scope="session")
def odd_dir():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    root = _data_root()
    if not root or not os.path.isdir(os.path.join(root, "odd")):
        pytest.skip("no odd tables under TEST_DATA_DIR")
    return os.path.join(root, "odd")
