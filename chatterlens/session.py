"""Where jobs keep their durable state: result tables and stream checkpoints.

Jobs never pick a folder of their own on a cluster.  They read the shared
checkpoint folder from the session (``spark.checkpoint.dir`` or the
SparkContext's checkpoint directory) and create one fresh sub-folder per run.
Only a session that runs in one local process gets a scratch folder instead.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


class NoCheckpointDir(RuntimeError):
    """A cluster session has no shared checkpoint folder configured."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up on the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise NoCheckpointDir("set spark.checkpoint.dir to a folder all executors share")
        configured = tempfile.mkdtemp(prefix="chatterlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/runs/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().toString() for st in fs.globStatus(glob) or []]


def checkpoint(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
