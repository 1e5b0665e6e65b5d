"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    Jobs write their tables and checkpoints below it, never to a
    machine-local folder. On a cluster it must be set. A local-mode session
    without one (a test or a laptop run) gets a fresh temporary folder,
    which is shared by construction since driver and executors are one
    process.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        folder = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/clickpath/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() writes to the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df):
    """Checkpoint df to the shared folder and cut its lineage.

    Used where a stage is read by more than one later branch (the scans read
    their input twice), so its upstream runs once and a lost executor only
    costs a re-read of the checkpoint files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Session settings the jobs rely on for speed; applied only where the user
# kept Spark's default. HotSpot does not JIT-compile methods over 8,000
# bytes of bytecode, and often compiles those not far below badly. The
# flattening projection (32 parameter lookups, the source rules) and scans
# of all 74 flat columns produce such whole-stage methods, which then run
# several times slower; at this limit Spark compiles these stages per
# operator instead. Documents can be long, so Python workers get
# batches of fewer rows.
TUNED_DEFAULTS = {
    "spark.sql.codegen.hugeMethodLimit": ("65535", "4000"),
    "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "1000"),
}


def tune_session(spark: SparkSession) -> None:
    for key, (default, value) in TUNED_DEFAULTS.items():
        if spark.conf.get(key, default) == default:
            spark.conf.set(key, value)
