"""File system utilities built on the Hadoop API, so paths can be local, on HDFS or in an object store."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from urllib.parse import unquote

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

# RFC 4180 quoting. Whitespace is not trimmed because it is significant in names.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A sales row takes 5-8 bytes in Parquet, but a few hundred in an aggregation hash table.
_BYTES_PER_PARTITION = 4_000_000
# Only the DataSource V2 Parquet reader can compute counts from file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach: ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        shared_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aislecast-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{get_shared_dir(spark)}/aislecast-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_dir(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory under the shared directory and delete it when the context exits."""
    scratch_dir = create_scratch_dir(spark)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_checkpoint(frame: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame and delete the checkpoint files when the context exits."""
    checkpointed_df = frame.checkpoint()
    checkpoint_dir = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        fs, hadoop_path = _resolve_hadoop_path(frame.sparkSession, checkpoint_dir)
        fs.delete(hadoop_path, True)


def release_rdd(spark: SparkSession, cached: RDD) -> None:
    """Unpersist an RDD and delete any checkpoint this application wrote for it."""
    if cached.is_cached:
        cached.unpersist()
    if checkpoint_dir := cached.getCheckpointFile():
        fs, hadoop_path = _resolve_hadoop_path(spark, checkpoint_dir)
        fs.delete(hadoop_path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a shared scratch directory and read it back, so it is computed only once.

    The result survives executor loss, and downstream joins are planned using its actual size.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def get_input_bytes(frame: DataFrame) -> int:
    """Return the total size of a DataFrame's input files in bytes."""
    resolved_paths = (
        _resolve_hadoop_path(frame.sparkSession, unquote(path))
        for path in frame.inputFiles()
    )
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )


def count_rows_by_partition(
    spark: SparkSession, path: str, column: str
) -> dict[str, int]:
    """Count a Parquet table's rows per value of the integer partition ``column``, using only file metadata.

    The count runs in a separate session so that its configuration does not affect other jobs.
    """
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _AGGREGATE_PUSHDOWN_CONF
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    counts = session.read.schema(f"{column} int").parquet(path).groupBy(column).count()
    return {str(value): count for value, count in sorted(counts.collect())}


def estimate_num_partitions(frame: DataFrame, growth: float = 1) -> int:
    """Estimate a partition count: one per few megabytes of input, and at least one per core.

    ``growth`` is the factor by which tasks will expand their row count. A join reshuffles the side with fewer
    partitions, so all but tiny inputs get at least ``spark.sql.shuffle.partitions``.
    """
    spark = frame.sparkSession
    size_estimate = ceil(growth * get_input_bytes(frame) / _BYTES_PER_PARTITION)
    min_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) if size_estimate > 1 else 1
    )
    return max(size_estimate, min_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_keys(
    frame: DataFrame, keys: Sequence[str], growth: float = 1
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input to keep partition size bounded.

    Aggregations and windows on a superset of these keys then need no further shuffle. Most importantly, they avoid
    building a hash table over a whole file split, which takes gigabytes and saves nothing for mostly distinct rows.
    """
    return frame.repartition(estimate_num_partitions(frame, growth), *keys)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files, applying the schema by position and ignoring header names. Fails on a type mismatch."""
    return spark.read.options(**CSV_DIALECT).csv(path, schema=schema, mode="FAILFAST")


def write_csv(
    frame: DataFrame,
    path: str,
    *,
    decimals: int | None = None,
    gzip: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV files with headers to a new directory, optionally with a fixed number of decimal places."""
    if decimals is not None:
        fractional_cols = [
            field.name
            for field in frame.schema
            if isinstance(field.dataType, FractionalType)
        ]
        formatted = {
            name: F.format_string(f"%.{decimals}f", F.col(name).cast("double"))
            for name in fractional_cols
        }
        frame = frame.withColumns(
            {name: F.when(F.isnotnull(name), expr) for name, expr in formatted.items()}
        )
    frame.write.options(**CSV_DIALECT).partitionBy(*partition_by).csv(
        path, compression="gzip" if gzip else "none"
    )
