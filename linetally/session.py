"""Spark session construction and shared output folders.

Jobs write their results (sorted text files, typed tables, quarantines, streaming
state) under a shared folder that every executor can reach. That folder is the
cluster's ``spark.checkpoint.dir``; a local session without one gets a private
folder, but a cluster session without one is refused rather than writing to a
machine-local path.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_ROOT_CONF = "spark.linetally.output.dir"


def build_session(app_name: str = "linetally", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with adaptive execution and UTC timestamps."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    Order: ``spark.linetally.output.dir``; the checkpoint folder the session already
    uses (``spark.checkpoint.dir``); for a local session only, a new private folder,
    which is also installed as the checkpoint folder.
    """
    explicit = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="linetally-"))
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.linetally.output.dir) to a folder "
                "shared by all executors")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root, named after ``name``."""
    return f"{shared_root(spark)}/output/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: set the checkpoint folder when it is unset.

    ``spark.checkpoint.dir`` comes first; without it, checkpoints go below the shared root.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        root = configured or shared_root(spark)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured or f"{root}/checkpoints")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run user Python (pandas functions in ``mapInPandas`` or
    ``applyInPandas``) need the package on every executor. A deployment normally passes
    it with ``--py-files``, and then nothing is done; otherwise the package is zipped
    into the shared folder (see :func:`shared_root`) and added with ``addPyFile``, so a
    plain session works too without relying on any machine-local folder.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if "linetally" in sc.getConf().get("spark.submit.pyFiles", ""):
        _SHIPPED.add(app)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{shared_root(spark)}/packages/{app}-{uuid.uuid4().hex[:8]}/linetally.zip"
    _write_bytes(spark, target, buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file on the file system ``path`` names (local, HDFS or object store)."""
    if "://" not in path or path.startswith("file:"):
        local = local_path(path)
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as out:
            out.write(data)
        return
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for code that must touch a local path directly."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["build_session", "ensure_checkpoint_dir", "local_path", "new_output_folder",
           "shared_root", "ship_package"]
