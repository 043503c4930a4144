"""Storage memory reservations that prevent concurrent fits from evicting each other's cached data."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Leave headroom for running tasks and for an uneven distribution of partitions across executors.
_USABLE_MEMORY_FRACTION = 0.6

_reservations: list[int] = []
_release_condition = threading.Condition()


def capacity(spark: SparkSession) -> float:
    """Return the total cache budget in bytes. A cluster also lists its driver, so the largest entry is excluded."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = sorted(
        executor.totalOnHeapStorageMemory() for executor in executors
    )
    return _USABLE_MEMORY_FRACTION * sum(storage_bytes[:-1] or storage_bytes)


@contextmanager
def reserved(spark: SparkSession, size: int) -> Iterator[None]:
    """Block until ``size`` bytes are available and reserve them until exit. A request over capacity runs alone."""
    with _release_condition:
        _release_condition.wait_for(
            lambda: not _reservations or sum(_reservations) + size <= capacity(spark)
        )
        _reservations.append(size)
    try:
        yield
    finally:
        with _release_condition:
            _reservations.remove(size)
            _release_condition.notify_all()
