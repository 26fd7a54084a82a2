"""Spark session helpers shared by every job.

The library never creates folders of its own on a cluster: scratch output
(checkpoints, versioned tables written by multi-step jobs) goes below the
folder named by ``spark.checkpoint.dir``.  A session built by
:func:`local_session` (tests, single-machine runs) sets that folder itself
when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIP_LOCK = threading.Lock()
_SHIPPED: set[int] = set()

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "opsight") -> SparkSession:
    """Session for tests and single-machine runs, with a checkpoint folder set if none is."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "12g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder; a session on one machine gets a fresh one when it is unset.

    On a cluster the folder must be shared by all machines, so an unset one is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        current = tempfile.mkdtemp(prefix="opsight-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the shared checkpoint folder for one run's output."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by grouped pandas functions).

    The package is zipped once per process and added with ``addPyFile`` so
    executors of a cluster receive it with the job.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    with _SHIP_LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(pkg_dir)
        out_dir = tempfile.mkdtemp(prefix="opsight-pkg-")
        archive = os.path.join(out_dir, "opsight.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(pkg_dir):
                if "__pycache__" in folder:
                    continue
                for fname in files:
                    if fname.endswith(".py") or fname.endswith(".sql"):
                        full = os.path.join(folder, fname)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(archive)
        _SHIPPED.add(key)
