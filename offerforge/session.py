"""Session and work-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def local_session(master: str = "local[*]", app: str = "offerforge", partitions: int = 8) -> SparkSession:
    """A session for local runs and tests: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, once per application, so that they need no installation.

    Functions sent with a job carry their own code; what they keep between tasks is imported by name.
    """
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="offerforge-package-")) / "offerforge-package.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(str(target))
    _sent.add(context.applicationId)


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint dir set on the context).  Only a
    local-mode session without one gets a private temporary folder, which is then also
    registered as its checkpoint dir.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="offerforge-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint base for one job's outputs."""
    return f"{checkpoint_base(spark)}/offerforge/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def table_path(folder: str, name: str) -> str:
    """Path of a stored table ``name`` inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else join_path(folder, f"{name}.parquet")


def list_numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers N of the sub-folders ``{prefix}=N`` of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)
