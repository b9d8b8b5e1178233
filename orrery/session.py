"""Spark session defaults and the shared working folder.

Jobs that store tables (the cohort table, CSV stage outputs, streaming
progress) put them under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors and survives the loss
of any of them.  A private folder is created only when the setting is absent
and Spark runs in local mode (tests, a laptop).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings a job over large, skewed clinical tables wants: adaptive execution
# re-plans joins from runtime sizes, splits skewed join partitions and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "orrery", **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a private one only in local mode.

    The configured ``spark.checkpoint.dir`` comes first: it is the same for
    every session of the cluster, so progress kept below it (streaming
    checkpoints, the cohort table) is found again after a restart.  The
    context's own checkpoint folder adds a per-context random subfolder.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="orrery-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder, e.g. ``work_path(spark, "cohort")``."""
    return "/".join([checkpoint_dir(spark), "orrery", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the working folder for one run's outputs."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that materialize() has written within the innermost materialize_only(), if there is one.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of a query as soon as it ends, not when the driver next collects garbage."""
    if spark.conf.get(SHUFFLE_CLEANUP, "false") == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, "false")


def materialize(df, name: str = "stage"):
    """Write ``df`` as a Parquet table in a new folder under the shared working folder and read it back.

    This computes ``df`` once, cuts its lineage (a lost executor recomputes
    from the written table, not from the sources) and gives later readers
    column pruning and row-group statistics.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, name)
    with _shuffles_freed(spark):
        df.write.mode("overwrite").parquet(path)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_only(build: Callable[[], DataFrame], name: str = "stage") -> DataFrame:
    """``materialize(build(), name)``, and then delete the tables that ``build`` materialized on the way.

    Nothing else may read those tables any more.
    """
    outer, passing = _passing.get(), []
    _passing.set(passing)
    try:
        result = materialize(build(), name)
    finally:
        _passing.set(outer)
    *others, last = passing
    if outer is not None:
        outer.append(last)
    context = result.sparkSession.sparkContext
    for path in others:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return result


_shipped: set[str] = set()  # applications


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    The package is zipped once per Spark context and handed to
    ``addPyFile``, which distributes it to every executor.
    """
    import os
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    root = Path(__file__).resolve().parent
    handle, archive = tempfile.mkstemp(prefix="orrery-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in root.rglob("*.py"):
            zf.write(path, Path(root.name) / path.relative_to(root))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
