"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from aislecast.session import lent_settings
from aislecast.sources import files

type Keep = Callable[[DataFrame], DataFrame]

_WRITE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Python workers process one Arrow batch at a time, so this bounds their memory use.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame for the lifetime of the application.

    Spark optimizes a skewed join only if neither side comes directly from an aggregation, so aggregates are
    staged before being joined back. This also lets Spark choose a broadcast join based on their actual size.
    """
    return _write_and_reload(
        frame, f"{files.create_scratch_dir(frame.sparkSession)}/rows"
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Keep]:
    """Yield a function like ``stage`` whose tables are deleted when the context exits."""
    with files.temporary_dir(spark) as temp_dir:
        table_ids = count()
        yield lambda frame: _write_and_reload(frame, f"{temp_dir}/{next(table_ids)}")


def write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the session settings for writing intermediate tables, restoring the previous values on exit."""
    return lent_settings(spark, _WRITE_SETTINGS)


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    with write_settings(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
