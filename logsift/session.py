"""Spark session settings and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or landed files put
them under the folder named by ``spark.checkpoint.dir``, which on a cluster is a
shared file system every executor can reach.  A local session without that
setting gets a fresh scratch folder; a cluster session without it is an error,
because a machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every logsift job relies on.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A repeated JSON key keeps its last value, as JSON parsers commonly do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "logsift",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings logsift expects."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings the JSON and join steps depend on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


@contextmanager
def adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution for the work on a micro-batch of a stream without state.

    Streams switch it off, as state is tied to fixed partitions.  Without it Spark ignores
    rebalance hints, so every task writes a file into every folder of a partitioned table.
    """
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session is local, a new scratch folder is created and
    registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running logsift jobs")
        configured = tempfile.mkdtemp(prefix="logsift-")
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/logsift-{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1) if path.startswith("file:") else path, exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``logsift`` importable in Python workers (once per Spark context).

    Steps that run Python on executors (clustering, parameter extraction,
    model calls) unpickle functions of this package there; the package is
    zipped on the driver and distributed with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="logsift-pyfiles-")
    archive = os.path.join(out_dir, "logsift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system (local, HDFS or object store)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def path_depth(spark: SparkSession, path: str) -> int:
    """Number of folders from the root of the file system to ``path``, itself included."""
    p, fs = _hadoop_path(spark, path)
    return int(fs.makeQualified(p).depth())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    p, fs = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def materialize(df, label: str | None = None):
    """Write an intermediate result once to the shared checkpoint folder and read it back.

    Used where one aggregate feeds several branches of a plan (a rank and a
    share, say): without it each branch would rescan and re-parse the input.
    The checkpoint survives lost executors, unlike a cache, and keeps the
    partitioning of the result.  ``label`` only names the purpose.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df, label: str, compression: str = "snappy"):
    """Write a DataFrame as Parquet under a fresh folder of the shared root and read it back.

    Cuts lineage like a checkpoint but stores compressed columns, for
    intermediate tables as large as the input (lines with their signature).
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, label)}/table"
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return spark.read.parquet(path)
