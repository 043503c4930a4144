"""SparkSession setup, package distribution to executors, and concurrent submission of independent Spark actions."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from aislecast.sources import files

_PACKAGE_ARCHIVE = "aislecast-tasks.zip"
_ship_package_lock = threading.Lock()
# One thread per forecast day. The threads only wait for Spark, so they are not limited by the driver's core count.
_MAX_CONCURRENT_ACTIONS = 16

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every broadcast allocates a full block, and boosting creates three small broadcasts per level of each tree.
    "spark.broadcast.blockSize": "256k",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Packed series have a small shuffle size but are expensive to process, so coalesce only tiny partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_session(
    name: str = "aislecast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs. Master, memory and partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per application. Equivalent to ``--py-files``."""
    with _ship_package_lock:
        if any(
            path.endswith(_PACKAGE_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        pending_dirs = [(__package__, resources.files(__package__))]
        with zipfile.ZipFile(buffer, "w") as archive:
            while pending_dirs:
                prefix, directory = pending_dirs.pop()
                for entry in directory.iterdir():
                    if entry.is_dir():
                        pending_dirs.append((f"{prefix}/{entry.name}", entry))
                    elif entry.name.endswith(".py"):
                        archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
        path = f"{files.create_scratch_dir(spark)}/{_PACKAGE_ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def run_concurrently[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = _MAX_CONCURRENT_ACTIONS,
) -> list[R]:
    """Run ``action`` on each item in a thread pool, so that the resulting Spark jobs share the cluster.

    The jobs inherit the caller's job group and tags, and are therefore cancelled with it.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
