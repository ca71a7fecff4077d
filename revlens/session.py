"""Session construction and the shared output folder of jobs."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime broadcast
# choice, partition coalescing, skew-join splitting) and UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

OUTPUT_DIR_CONF = "spark.revlens.outputDir"


def build_session(master: str | None = None, app_name: str = "revlens", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not path and sc is not None:
        path = sc.getCheckpointDir()
    return path or None


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.revlens.outputDir`` or the checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            f"Set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder all executors share"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`output_root`."""
    return f"{output_root(spark)}/revlens/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder the session names."""
    path = checkpoint_dir(spark)
    if path is None:
        path = f"{output_root(spark)}/checkpoints"
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, unless Python finds it by itself there.

    Executors find it when its folder is in ``PYTHONPATH`` or is the working folder.
    """
    package = Path(__file__).resolve().parent
    known = [os.getcwd(), *filter(None, os.environ.get("PYTHONPATH", "").split(os.pathsep))]
    sc = _context(spark)
    if sc is None or sc.applicationId in _SHIPPED or any(Path(p).resolve() == package.parent for p in known):
        return
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='revlens-')}/revlens", "zip", package.parent, package.name)
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
