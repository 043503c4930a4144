"""Partition training data across the cluster, and cache it as NumPy blocks for the neural networks.

Features are built with DataFrames. A network then makes dozens of passes over the same rows, and an RDD of
preconverted blocks avoids repeating query planning and Spark row conversion on every pass.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FractionalType,
    StructField,
    StructType,
)

from aislecast.session import ship_package

_VALUES_PER_PARTITION = 4_000_000


def as_matrix(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float32 matrix, with NaN for null."""
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float32)
        .reshape(len(column), -1)
    )


def get_key_columns(rows: DataFrame) -> list[str]:
    """Return the columns that identify a row, excluding array and fractional measure columns."""
    return [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, ArrayType | FractionalType)
    ]


def repartition_deterministically(
    rows: DataFrame, values: int, max_partitions: float = inf
) -> DataFrame:
    """Hash-partition rows holding ``values`` numbers in total into fixed-size partitions, each sorted by key hash.

    Training samples randomly within each partition, so this makes a model depend only on the data and its seed, not
    on the number of cores or the file layout. Beyond ``max_partitions``, partitions grow in size instead of number.
    """
    key_columns = get_key_columns(rows)
    num_partitions = min(ceil(values / _VALUES_PER_PARTITION), max_partitions)
    return rows.repartition(max(num_partitions, 1), *key_columns).sortWithinPartitions(
        F.xxhash64(*key_columns)
    )


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pickle each batch into a single ``block`` value, to pass it from a DataFrame to an RDD."""
    for batch in batches:
        yield pa.record_batch({"block": [pickle.dumps(batch)]})


def as_blocks[B](
    rows: DataFrame, values: int, convert: Callable[[pa.RecordBatch], B]
) -> RDD[B]:
    """Repartition the rows deterministically, convert each batch to a block, and cache the result.

    ``rows`` should be a materialized table, so that a block is recomputed identically after executor loss.
    """
    ship_package(rows.sparkSession)
    serialized = repartition_deterministically(rows, values).mapInArrow(
        pack, "block binary"
    )
    return cache_blocks(
        serialized.rdd.map(lambda row: convert(pickle.loads(row.block)))
    )


def cache_blocks[B](blocks: RDD[B]) -> RDD[B]:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def checkpoint_blocks[B](blocks: RDD[B]) -> RDD[B]:
    """Checkpoint cached blocks, if a checkpoint directory is set, to truncate their lineage for later tasks."""
    if blocks.context.getCheckpointDir():
        blocks.checkpoint()
    return blocks


def add(left: Sequence, right: Sequence) -> list:
    """Add two partial results element-wise."""
    return [a + b for a, b in zip(left, right, strict=True)]


def with_prediction(
    rows: DataFrame,
    inputs: Sequence[str],
    predict: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Replace the ``inputs`` columns with ``prediction``, an array of each row's model outputs."""
    ship_package(rows.sparkSession)
    schema = prediction_schema(rows, inputs)
    return rows.mapInArrow(
        lambda batches: (predicted(batch, predict(batch), schema) for batch in batches),
        schema,
    )


def prediction_schema(rows: DataFrame, inputs: Sequence[str]) -> StructType:
    passthrough_fields = [field for field in rows.schema if field.name not in inputs]
    return StructType(
        [*passthrough_fields, StructField("prediction", ArrayType(DoubleType()))]
    )


def predicted(
    batch: pa.RecordBatch, outputs: np.ndarray, schema: StructType
) -> pa.RecordBatch:
    """Build a batch matching ``prediction_schema`` from an input batch and its matrix of model outputs."""
    predictions = pa.FixedSizeListArray.from_arrays(
        outputs.astype(np.float64).ravel(), outputs.shape[1]
    )
    return batch.select(schema.names[:-1]).append_column(
        "prediction", predictions.cast(pa.list_(pa.float64()))
    )
