"""Spark runtime utilities: session management, shared storage and concurrent actions."""

import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from pathlib import Path

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

from lendwright.sources import files

# Spark configuration that the jobs are tuned for. Resource sizing is left to spark-submit.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs in a run share many stages, so cache their generated code to compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

_RUN_FOLDER = f"lendwright-{uuid.uuid4().hex}"
_setup_lock = threading.RLock()


@contextmanager
def application(name: str = "lendwright") -> Iterator[SparkSession]:
    """Yield a SparkSession for one run and delete the run's intermediate results on exit."""
    spark = SparkSession.builder.appName(name).config(map=SETTINGS).getOrCreate()
    with spark:
        run_dir = _run_folder(spark)
        try:
            yield spark
        finally:
            files.delete_working_copy(spark, run_dir)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results, accessible to all executors.

    Clusters must set ``spark.checkpoint.dir``. Only a local session may fall back to a temporary
    directory. Also sets the SparkContext's checkpoint directory, if unset, to enable reliable checkpoints.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="lendwright-")
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under this run's directory in shared storage."""
    return f"{_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, once per application.

    The archive is written to the SparkFiles root directory, and Spark serves it to current and future executors.
    """
    with _setup_lock:
        archive_path = Path(SparkFiles.getRootDirectory(), f"{_RUN_FOLDER}.zip")
        if not archive_path.exists():
            with zipfile.ZipFile(archive_path, "w") as archive:
                _add_modules(archive, resources.files(__package__), __package__)
            spark.sparkContext.addPyFile(str(archive_path))


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], object], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
        return [future.result() for future in futures]


def _run_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/{_RUN_FOLDER}"


def _add_modules(archive: zipfile.ZipFile, source_dir, archive_prefix: str) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{archive_prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{archive_prefix}/{entry.name}", entry.read_bytes())
