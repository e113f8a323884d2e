"""Spark session settings and the shared work folder used for stored tables and checkpoints."""

from __future__ import annotations

import importlib
import io
import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of small sides, partition
# coalescing, skew-join splitting for the one very large workbook sheet), UTC timestamps and no UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "paystats",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def require_local(master: str) -> None:
    """Raise an error unless all tasks of a session with this master run on one machine."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session names none, a fresh folder is created and registered, so that later calls
    in the same session agree on it. On a cluster a folder of one machine would lose data, so there
    a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        require_local(spark.sparkContext.master)
        root = tempfile.mkdtemp(prefix="paystats-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[int, str]] = set()


def _zip_package(pkg_dir: str, package: str) -> bytes:
    """The package's ``.py`` files as zip bytes, paths relative to its parent folder."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(pkg_dir):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join(package, os.path.relpath(full, pkg_dir)))
    return buf.getvalue()


def ship_package(spark: SparkSession, package: str = "paystats") -> None:
    """Make a top-level package importable in Python workers (``addPyFile`` of a zip of it).

    Python stages (``mapInPandas``, ``applyInPandas``) unpickle functions by module name, so the
    package must be on the workers' path; this ships it once per Spark context. The zip is written
    through Hadoop's file system into the shared work folder, never a machine-local one.
    """
    key = (id(spark.sparkContext), package)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(importlib.import_module(package).__file__)
    target = f"{work_dir(spark, 'pyfiles')}/{package}.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(_zip_package(pkg_dir, package)))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
