"""Exact deduplication against a persistent index of SHA-256 digests, using only Spark SQL.

The index is a Parquet table bucketed and sorted by digest. New documents are aggregated to one row per
digest, shuffled into matching buckets and sort-merge anti-joined with the index. Unmatched rows are appended.
Appending a batch never shuffles or rewrites the index, and no text is shuffled to find duplicates.

Each append adds a file to every bucket, and Spark re-sorts multi-file buckets on every join. Compaction writes
a new *generation* of the index with one sorted file per bucket, which can be joined without sorting.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.llm.rows import identity, filter_by_identity, text_or_empty
from aislecast.llm.staging import scratch, stage
from aislecast.session import lent_settings
from aislecast.sources import files

# A generation is committed only once its folder contains the marker file.
_FOLDER = re.compile(r"buckets-(?P<buckets>\d+)(\.(?P<number>\d+))?")
_MARKER = "_CREATED"
_BUCKETED_READ_SETTINGS = {
    # Let Spark reuse the existing sort order when each bucket is a single file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


def digest_documents(docs: DataFrame) -> DataFrame:
    """Hash the texts in one pass and stage ``identity``, ``digest`` and a ``row_no`` to distinguish duplicate rows."""
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    return stage(
        docs.select(identity(), digest, F.monotonically_increasing_id().alias("row_no"))
    )


@dataclass(frozen=True)
class DigestIndex:
    """A persistent mapping from each known digest to the id of the retained document. Create it with ``open_index``.

    Methods take the output of ``digest_documents``. The first batch containing a text determines its retained id.
    Appends are idempotent, so an interrupted run can safely be retried.
    """

    spark: SparkSession
    table: str
    folder: str

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self._entries(), "digest", "left_anti")

    def append(self, digests: DataFrame) -> None:
        """Insert the batch's new digests, each with its largest ``doc_id``."""
        with scratch(self.spark) as keep:
            unique_digests = keep(
                digests.groupBy("digest").agg(F.max("identity.doc_id").alias("keep_id"))
            )
            with lent_settings(self.spark, _BUCKETED_READ_SETTINGS):
                self.unseen(unique_digests).write.insertInto(self.table)

    def resolve(self, digests: DataFrame) -> DataFrame:
        """Flag duplicates among appended rows; see ``find_exact_duplicates``. Group sizes count only the given rows."""
        last_row = F.max(F.struct("identity.doc_id", "row_no")).alias("last")
        with scratch(self.spark) as keep:
            groups = keep(
                digests.groupBy("digest").agg(
                    F.count("*").alias("group_size"), last_row
                )
            )
            with lent_settings(self.spark, _BUCKETED_READ_SETTINGS):
                groups = stage(groups.join(self._entries(), "digest"))
        is_kept = (F.col("row_no") == F.col("last.row_no")) & F.col(
            "identity.doc_id"
        ).eqNullSafe(F.col("keep_id"))
        sha256 = F.lower(F.hex("digest")).alias("text_sha256")
        joined = digests.join(groups, "digest")
        return joined.select(
            "identity.doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            sha256,
            "identity",
        )

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the index as one sorted file per bucket. This only shuffles if the number of ``buckets`` changes.

        The new generation is published only when complete, so an interrupted compaction leaves the index unchanged.
        Earlier generations are retained for active readers and may be expired afterwards.
        """
        spark = self.spark
        generations = _Generation.all_in(self.spark, self.folder)
        buckets = buckets or _Generation.current(spark, self.folder).buckets
        next_generation = _Generation(generations[-1].number + 1, buckets, self.folder)
        with next_generation.as_table(spark) as staging_table, lent_settings(
            spark, _BUCKETED_READ_SETTINGS
        ):
            spark.table(self.table).repartition(buckets, "digest").write.insertInto(
                staging_table
            )
        next_generation.publish(spark)
        spark.sql(f"DROP TABLE {self.table}")
        next_generation.declare(spark, self.table)

    def _entries(self) -> DataFrame:
        return self.spark.table(self.table).hint("merge")


@dataclass(frozen=True, order=True)
class _Generation:
    """One version of the index in ``folder``. Its table is external, so dropping it does not delete the files."""

    number: int
    buckets: int
    folder: str

    @staticmethod
    def all_in(spark: SparkSession, folder: str) -> list["_Generation"]:
        matches = filter(None, map(_FOLDER.fullmatch, files.list_names(spark, folder)))
        return sorted(
            _Generation(int(match["number"] or 0), int(match["buckets"]), folder)
            for match in matches
        )

    @staticmethod
    def current(spark: SparkSession, folder: str) -> "_Generation | None":
        latest_first = reversed(_Generation.all_in(spark, folder))
        return next(
            (
                gen
                for gen in latest_first
                if files.exists(spark, f"{gen.location}/{_MARKER}")
            ),
            None,
        )

    @property
    def location(self) -> str:
        return f"{self.folder}/buckets-{self.buckets}" + (
            f".{self.number}" if self.number else ""
        )

    def publish(self, spark: SparkSession) -> None:
        files.write_bytes(spark, f"{self.location}/{_MARKER}", b"")

    def declare(self, spark: SparkSession, table: str) -> None:
        spark.sql(
            f"CREATE TABLE {table} (digest binary, keep_id long) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}",
            location=self.location,
        )

    @contextmanager
    def as_table(self, spark: SparkSession) -> Iterator[str]:
        self.declare(spark, table := f"digest_index_{uuid.uuid4().hex}")
        try:
            yield table
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")


@contextmanager
def open_index(
    spark: SparkSession, folder: str, buckets: int | None = None
) -> Iterator[DigestIndex]:
    """Open the index in ``folder``, creating it if needed. Concurrent writers are not supported.

    ``buckets`` defaults to the session's shuffle partition count and is ignored for an existing index.
    On exit, the table is dropped from the session catalog but its files are retained.
    """
    if (generation := _Generation.current(spark, folder)) is None:
        generation = _Generation(
            0, int(buckets or spark.conf.get("spark.sql.shuffle.partitions")), folder
        )
        generation.publish(spark)
    with generation.as_table(spark) as table:
        yield DigestIndex(spark, table, folder)


def find_exact_duplicates(docs: DataFrame, *, batches: int = 2) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``identity`` for each row.

    Among identical texts, the row with the largest id is kept. The index is first-write-wins, so the input is
    split into ``batches`` id ranges and appended to a temporary index in descending order.

    Null text is treated as empty, and texts are hashed without truncation. Null ids sort below all others.
    Duplicate rows are all counted and returned, but only one per group is ``kept``. Empty input returns
    no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    digests = digest_documents(docs)
    doc_id = F.col("identity.doc_id")
    min_id, max_id = (
        digests.agg(F.min(doc_id).alias("lowest"), F.max(doc_id).alias("highest"))
        .fillna(0)
        .first()
    )
    boundaries = [min_id + (max_id - min_id) * i // batches for i in range(1, batches)]
    batch_id = sum(
        (F.when(doc_id > boundary, 1).otherwise(0) for boundary in boundaries), F.lit(0)
    )
    with files.temporary_dir(spark) as folder, open_index(spark, folder) as index:
        for i in reversed(range(batches)):
            index.append(digests.filter(batch_id == i))
        return index.resolve(digests)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their original columns."""
    return filter_by_identity(docs, find_exact_duplicates(docs).filter("kept"))
