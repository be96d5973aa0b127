"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write side outputs or cut lineage need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; it is
read from the session and never replaced. Only a local session without that
setting (a laptop, a test) gets a fresh folder of its own.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when missing.

    Uses the SparkContext checkpoint folder or ``spark.checkpoint.dir``. When
    neither is set and the master is local, a new folder under the system
    temporary folder is created and registered; on a cluster a missing setting
    is an error, because a machine-local folder would lose data with its
    executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="flowscope-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique output folder for one run of the job ``name``."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/flowscope-runs/{name}-{uuid.uuid4().hex[:12]}"
    if _temporary:
        _temporary[-1].append(path)
    return path


#: Work folders made inside each open ``temporary_work``.
_temporary: list[list[str]] = []


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders made in this block at its end. What is to last
    must be stored in a folder made before it."""
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
        # Spark removes shuffle files once nothing refers to their plans
        gc.collect()
        spark._jvm.System.gc()


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, where nothing is yet, and
    return the table. Its size is known to the plans that read it."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    A reliable checkpoint survives the loss of executors, unlike a local
    checkpoint or an in-memory cache.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', for local paths and object-store URIs alike."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_os_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def require_path(spark: SparkSession, path: str) -> None:
    """Fail loudly when an input location is missing."""
    if is_local_path(path):
        if not os.path.exists(local_os_path(path)):
            raise FileNotFoundError(f"input location does not exist: {path}")
        return
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input location does not exist: {path}")
