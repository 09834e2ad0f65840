"""Spark session helpers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "helioframe", checkpoint_dir: str | None = None,
    driver_memory: str | None = "4g",
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI.

    ``checkpoint_dir`` names the shared folder for checkpoints and job
    output; on a cluster it must be reachable from every executor.
    """
    b = SparkSession.builder
    if driver_memory and master.startswith("local"):
        # Local mode runs executors inside the driver JVM; this only applies when the JVM starts here.
        b = b.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        b.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that every executor reaches.
    When it is unset and Spark runs in local mode, a fresh folder is made and
    set, so tests and local runs work without configuration.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            path = current.get()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="helioframe-")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run's output under the shared folder."""
    root = shared_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        import uuid

        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=root)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    Jobs that run Python on executors (grouped pandas functions, stateful
    stream functions) need the package there. It is zipped into a temporary
    folder of the driver; ``addPyFile`` hands the archive to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.realpath(tempfile.mkdtemp(prefix="helioframe-package-"))
    sc.addPyFile(shutil.make_archive(os.path.join(target, "helioframe"), "zip", root_dir=os.path.dirname(pkg), base_dir=os.path.basename(pkg)))
    _SHIPPED.add(app)
