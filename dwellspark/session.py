"""Session settings and shared storage locations.

Jobs that write tables, models or streaming progress need a folder every
executor can reach. It comes from the session: ``dwellspark.work.dir`` when
set, else a ``dwellspark`` folder under ``spark.checkpoint.dir``. Library code
never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "dwellspark.work.dir"


def build_session(master: str = "local[*]", app_name: str = "dwellspark", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    getter = spark.sparkContext._jsc.sc().getCheckpointDir()
    return getter.get() if getter.isDefined() else None


def work_dir(spark: SparkSession) -> str:
    """Shared folder for the outputs of jobs run in this session."""
    value = spark.conf.get(WORK_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            f"set {WORK_DIR_KEY} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    return base.rstrip("/") + "/dwellspark"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; the first call of a session points SparkContext there.

    Spark makes a folder of its own inside the one it is given, so the setting
    is made once and never from what Spark reports.
    """
    base = checkpoint_dir(spark) or work_dir(spark) + "/checkpoints"
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so a run only replaces what it made."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
