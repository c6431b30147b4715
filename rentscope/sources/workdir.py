"""Shared work folders for written tables, checkpoints and saved models.

On a cluster every intermediate that outlives a task must sit in storage all
executors share, so the folder is taken from the session's
``spark.checkpoint.dir``.  Only a local-mode session with no setting gets a
fresh temporary folder (the situation of tests and a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The store that holds ``path``, and the path in its own terms."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever store Spark reads it from."""
    store, found = _file_system(spark, path)
    return store.exists(found)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its store's scheme, the same however it was given."""
    store, found = _file_system(spark, path)
    return store.makeQualified(found).toString()


def folder_state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of the Parquet tables in a folder.

    A table that is a folder itself counts with its files.
    """
    store, found = _file_system(spark, path)
    if not store.exists(found):
        return ()
    out = []
    for entry in store.listStatus(found):
        if entry.getPath().getName().endswith(".parquet"):
            for part in store.listStatus(entry.getPath()):
                out.append((part.getPath().toString(), part.getLen(), part.getModificationTime()))
    return tuple(sorted(out))


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder of this session.

    It is ``spark.checkpoint.dir`` when set, else the checkpoint folder
    already registered on the context.  A local-mode session with neither
    gets a new temporary folder, registered as its checkpoint folder.  A
    cluster session with neither is an error: a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rentscope-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the work root for one run."""
    return os.path.join(work_root(spark), purpose, uuid.uuid4().hex)


def stable_dir(spark: SparkSession, purpose: str, *parts: str) -> str:
    """A folder under the work root whose name depends only on ``parts``."""
    key = uuid.uuid5(uuid.NAMESPACE_URL, "/".join(parts)).hex
    return os.path.join(work_root(spark), purpose, key)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the work root and read it back, so
    that several later steps share the work."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
