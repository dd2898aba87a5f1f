"""Session helpers: a local session for tests and tools, and shared folders.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  A folder is only
created here when the session has none configured, as in local test runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", app: str = "pitwall") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, ANSI, AQE)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The configured folder is preferred over the per-application folder
    Spark creates inside it, so outputs such as the model registry outlive
    one application.  A local folder is made only when nothing is set.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.getCheckpointDir():
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitwall-ckpt-"))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for job output under the shared checkpoint folder.

    With ``fresh`` every call gets a new sub-folder, so a run never has to
    delete what an earlier run wrote.
    """
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/pitwall/{name}"
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back.

    Later steps reread them instead of computing them again, also after the
    loss of an executor.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str | None:
    """The local file system path of a ``file:`` URI or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def ensure_dir(path: str) -> None:
    """Create a local folder for small metadata files when the path is local."""
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
