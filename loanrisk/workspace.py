"""Where jobs keep the tables and model bundles they write between steps.

The location is the shared folder named by ``spark.checkpoint.dir``, so
written tables and bundles survive the loss of any executor and can be read
by every node. Only in local mode, when nothing is configured, a folder
under the system temporary directory is used and registered as the
checkpoint folder, so saved bundles are reused by later local runs.
"""

from __future__ import annotations

import getpass
import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanrisk import __version__


def work_dir(spark: SparkSession) -> str:
    """The shared working folder of this session."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    base = os.path.join(tempfile.gettempdir(), f"loanrisk-work-{getpass.getuser()}")
    os.makedirs(base, exist_ok=True)
    sc.setCheckpointDir(base)
    return base


def fingerprint(*parts: object) -> str:
    """A short stable name for a combination of inputs and settings.

    The library version is part of every name, so tables and bundles written
    by another version are never reused.
    """
    text = "\x1f".join(repr(p) for p in (__version__, *parts))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def input_signature(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The files at a path with their lengths and times of change, so a replaced input gets a new name."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return ()
    found, files = [], fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return tuple(sorted(found))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table with committed data exists at ``path``.

    A batch write leaves ``_SUCCESS``, a streaming file sink its
    ``_spark_metadata`` log, and a dynamic partition overwrite committed
    partition folders; uncommitted work stays under ``_temporary``.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return False
    for marker in ("_SUCCESS", "_spark_metadata"):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{marker}")):
            return True
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(root))


def new_path(spark: SparkSession, name: str) -> str:
    """A new folder under the working folder for intermediate tables, deleted when the application ends."""
    path = f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for intermediate tables, deleted when the block ends."""
    path = new_path(spark, name)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (overwriting) and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
