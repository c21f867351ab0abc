"""Session settings and the shared work area.

Every job runs with the session time zone pinned to UTC: instants are
truncated to UTC months and days, and local wall-clock times are kept as
TIMESTAMP_NTZ so they never shift with the zone.

Jobs that write tables or streaming progress put them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage
visible to every executor. Only a local-mode session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream progress."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="pacepark-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def build_session(app_name: str = "pacepark", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Python-side operators (model inference) run in worker processes. Where
    the package is installed on every executor this changes nothing; when it
    only sits beside the driver, a zip of it is added to the session once.
    """
    if spark.conf.get("pacepark.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    # The session copies the file to every executor, so it may lie on this machine.
    path = os.path.join(tempfile.mkdtemp(prefix="pacepark-"), "pacepark.zip")
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())
    spark.sparkContext.addPyFile(path)
    spark.conf.set("pacepark.shipped", "true")
