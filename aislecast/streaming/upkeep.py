"""Utilities for streaming sales files and upserting streaming aggregates into stored tables."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.sources.files import get_input_bytes
from aislecast.sources.partitioned import KeyedTable
from aislecast.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS, SCHEMAS
from aislecast.sources.workspace import Workspace

# Limit the input bytes per task, because each task aggregates its part of a micro-batch in memory.
_BYTES_PER_SPLIT = 8_000_000
_BYTES_PER_STATE_PARTITION = 12_000_000
# RocksDB keeps state off-heap. It flushes each micro-batch's changes to new files and uploads them, so idle
# partitions hold no write buffer.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count adds a lookup to every write and is only used for progress metrics.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This check guards against late rows between chained stateful operators. These queries have no watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def create_stream_session(
    spark: SparkSession, inbox: str, state_partitions: int | None
) -> SparkSession:
    """Create a separate session for a stream so that its configuration does not affect other jobs.

    By default, ``state_partitions`` is derived from the size of ``inbox``, with at least one partition per core.
    """
    if state_partitions is None:
        input_bytes = get_input_bytes(
            spark.read.schema(SCHEMAS["daily_sales"]).parquet(inbox)
        )
        state_partitions = max(
            ceil(input_bytes / _BYTES_PER_STATE_PARTITION),
            spark.sparkContext.defaultParallelism,
        )
    session = spark.newSession()
    sizing = {
        "spark.sql.shuffle.partitions": state_partitions,
        "spark.sql.files.maxPartitionBytes": _BYTES_PER_SPLIT,
    }
    settings = _STATE_STORE_DEFAULTS | spark.conf.getAll | sizing
    for key, value in settings.items():
        # Spark does not register the RocksDB options, so it reports them as unmodifiable although they can be set.
        if key in _STATE_STORE_DEFAULTS or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def read_sales_stream(
    spark: SparkSession, inbox: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files in ``inbox`` as a sales stream, without deduplication."""
    return (
        spark.readStream.schema(SCHEMAS["daily_sales"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox)
    )


def deduplicate_sales_stream(sales: DataFrame) -> DataFrame:
    """Deduplicate a sales stream for a query in update output mode.

    Duplicates and late rows can arrive at any time, so state is never evicted. State is aggregated per store-item
    pair and week into seven slots, each holding a day's values and the timestamp of the micro-batch that first saw it.
    Duplicates leave the slots unchanged, and those that arrive together are combined before the shuffle. For each
    updated week, only the days first seen in the current micro-batch are emitted. The driver clock must not move
    backwards between micro-batches.
    """
    value_cols = [name for name in sales.columns if name not in PAIR_DAY_KEYS]

    def aggregate_weekday(weekday: int) -> Column:
        matches_day = F.weekday("salesdate") == weekday
        first_seen = F.min(F.when(matches_day, F.col("batch"))).alias("since")
        return F.struct(
            first_seen,
            *[
                F.max(F.when(matches_day, F.col(name))).alias(name)
                for name in value_cols
            ],
        )

    timestamped_df = sales.withColumns(
        {"monday": F.trunc("salesdate", "week"), "batch": F.current_timestamp()}
    )
    slots = F.array(*map(aggregate_weekday, range(7)))
    weekly_df = timestamped_df.groupBy(*PAIR_KEYS, "monday").agg(
        F.max("batch").alias("batch"), slots.alias("slots")
    )
    new_days_df = weekly_df.select(
        "*", F.posexplode("slots").alias("weekday", "day")
    ).filter("day.since = batch")
    return new_days_df.select(
        *PAIR_KEYS,
        F.date_add("monday", "weekday").alias("salesdate"),
        *[f"day.{name}" for name in value_cols],
    )


def catch_up(
    aggregate_df: DataFrame, keys: Sequence[str], out: Workspace, name: str
) -> DataFrame:
    """Process the files that have arrived since the last call and return the updated table.

    Each micro-batch upserts full values for its updated keys, not deltas, without reading the target table.
    Writes are therefore idempotent: replaying a micro-batch after a restart does not double count.
    """
    KeyedTable.open_or_create(out, name, keys, aggregate_df.schema)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        KeyedTable.open(out, name).append(batch_df)

    writer = (
        aggregate_df.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", f"{out.root}/checkpoints/{name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return KeyedTable.open(out, name).read()
