"""Where jobs keep durable intermediate data.

Jobs that cut lineage or write side outputs use the shared folder the cluster
names in ``spark.checkpoint.dir``. Nothing here falls back to a machine-local
folder: on a cluster that would lose data with the executor that wrote it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making it the context's checkpoint dir."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor "
            "can reach (for example on HDFS or object storage)"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/clicktrail-work/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, in whichever store it names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(jvm_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Every file and folder that a path with ``*`` matches, in whichever store it names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(jvm_path)
    return [status.getPath().toString() for status in found or ()]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder of parts."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(jvm_path).isFile()


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and continue from the copy.

    The input is computed once, its contents are fixed (so nondeterministic
    expressions see the same rows on every later read), and lineage is cut:
    a lost executor does not trigger a recompute of the upstream plan. Later
    reads take only the columns they need.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
