"""Exact distributed ranking that avoids moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.sources.files import materialize


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``: the zero-based row number in each ``within`` group, sorted by ``order_by``.

    ``order_by`` must have no ties, and the ``within`` columns must not be null. A ``row_number``
    window would sort a whole group in one task. Instead, rows are range-partitioned, numbered within
    each partition and materialized, which keeps the numbering stable across retries. A window over
    just the per-partition row counts then gives each partition's starting offset.
    """
    numbered = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = numbered.groupBy(*within, "_part").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    start_position = F.sum("size").over(
        Window.partitionBy(*within).orderBy("_part")
    ) - F.col("size")
    offsets = partition_stats.select(
        *within, "_part", (start_position - F.col("first")).alias("_shift")
    )
    position = F.col("_serial") + F.col("_shift")
    return numbered.join(offsets, [*within, "_part"]).select(
        *df.columns, position.alias("position")
    )
