"""Session-level helpers: where jobs put the files they write.

Jobs that write tables (ingest, snapshots, archives, streams) place them under
a fresh folder inside the cluster's shared checkpoint folder, which the session
names in ``spark.checkpoint.dir``.  A local session without that setting gets a
private temporary folder; a cluster session without it is an error, because a
machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="nordvaer-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/nordvaer/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, using the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def run_database(spark: SparkSession, job: str) -> str:
    """A new catalog database for one run of ``job``, stored in the shared folder.

    Managed tables of this database keep their files under that folder, so
    dropping a table or a partition through the catalog removes its files.
    """
    name = f"nordvaer_{job}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{run_dir(spark, job)}'")
    return name
