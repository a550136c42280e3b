"""Spark session settings and the shared working folder.

Jobs run on whatever session the caller passes in. ``build_session`` is a
convenience for local runs and tests; on a cluster the session comes from
the platform and only ``workspace`` is consulted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session clock (report dates and
#: delivery times are UTC), ANSI casts so bad text and overflow fail the
#: load instead of turning into NULL, adaptive execution for skewed
#: advertiser accounts, scans in parts that fit a task's memory, and a
#: codegen size limit the JIT can compile.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Landed reports take some 30 bytes a row in Parquet and many times that in
    # memory, where a task sorts its rows by ad-day before the shuffle. Spark's
    # usual 128 MB would be four million rows for one task.
    "spark.sql.files.maxPartitionBytes": "16m",
    # HotSpot does not JIT methods above 8000 bytes; past that, whole-stage
    # code is better split per operator than run in the bytecode interpreter.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[*]", app: str = "adlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on for this session."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session has none, a folder under its warehouse directory is
    named and registered instead. A cluster must name one that all its machines
    share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors and the driver share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        if warehouse.startswith("file:"):
            warehouse = warehouse[len("file:"):]
        root = os.path.join(warehouse, "_adlens_checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, inside the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
