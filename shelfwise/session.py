"""Spark session and shared-storage helpers.

Jobs never use a machine-local temporary folder on a cluster: scratch tables,
manifests and checkpoints go under the shared folder named by the session's
``spark.checkpoint.dir``.  Only when that setting is missing (a laptop or a
test run) does :func:`work_root` make one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    # Fall back from whole-stage code generation when a fused method exceeds
    # the JVM's JIT limit (8000 bytes of bytecode); wide generator stages
    # otherwise run as interpreted bytecode, about 2.5x slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

JIT_METHOD_LIMIT = "8000"


def prefer_jit_sized_methods(spark: SparkSession) -> None:
    """Apply the huge-method limit when the session still has Spark's default."""
    current = spark.conf.get("spark.sql.codegen.hugeMethodLimit", "65535")
    if current == "65535":
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", JIT_METHOD_LIMIT)


def get_session(master: str | None = None, app_name: str = "shelfwise",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with the warehouse defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for this session's scratch output.

    Reads ``spark.checkpoint.dir``.  In local mode a session without one
    gets a fresh folder, registered as the checkpoint directory so that
    ``DataFrame.checkpoint()`` and scratch tables agree on one location.  On
    a cluster a machine-local folder would be invisible to executors, so a
    missing setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shelfwise-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under :func:`work_root` for one job run.

    Nothing is created here: Spark's writers make the folder in whatever file
    system the path names.
    """
    return f"{work_root(spark)}/shelfwise-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to a new scratch table and read back.

    Later steps read the files instead of computing ``df`` again, a lost
    executor costs only its own tasks, and the planner knows the table's true
    size when it decides whether a join side may be broadcast.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_database(name: str) -> str:
    """A fresh catalog database name for one job run."""
    return f"shelfwise_{name}_{uuid.uuid4().hex[:10]}"
