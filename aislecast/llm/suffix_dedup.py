"""Exact substring deduplication using an incremental, log-structured suffix array index.

Each batch of documents gets a sparse suffix array: a table of suffixes, range-partitioned and sorted by prefix
(``head``). The sort that builds it also merges it with the existing levels, so both sides of every long match are
adjacent and one scan finds them. Levels of equal size are then compacted, as in a binary counter, so after
``n`` batches there are at most ``log2(n) + 1`` levels, and each suffix has been rewritten at most that many times.

Minimizer sampling (see ``suffix_scan``) indexes about one suffix in 85 without missing any match. Range partitioning
avoids skew by spreading a very common passage over many tasks, and each task holds one Arrow batch at a time.
Strings are treated as equal if their prefixes and 64-bit hashes match.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.llm import suffix_scan
from aislecast.llm.rows import identity, text_bytes, unwrap_rows, wrap_rows
from aislecast.llm.staging import Keep, scratch, stage, write_settings
from aislecast.session import lent_settings, ship_package
from aislecast.sources import files
from aislecast.sources.workspace import Workspace

_LOCATION_SCHEMA = "doc_id long, text_hash long, start int, end int"
_ENTRY_SCHEMA = f"head binary, digest long, {_LOCATION_SCHEMA}"
_LOCATION_COLUMNS = ("doc_id", "text_hash", "start", "end")
# Entries are nearly all distinct and always fully scanned, so dictionary encoding and statistics only add overhead.
_PLAIN_PARQUET_OPTIONS = dict.fromkeys(
    [
        "parquet.enable.dictionary",
        "parquet.column.statistics.enabled",
        "parquet.size.statistics.enabled",
    ],
    "false",
)


class SuffixIndex:
    """An index of duplicate substrings of at least ``window`` bytes, stored in ``folder``.

    Only one writer is supported at a time. A batch is committed once its matches are stored, so an interrupted
    ``add`` is safe to retry. Nothing is deleted: ``level`` tables no longer listed in ``levels`` may be expired.
    """

    def __init__(self, spark: SparkSession, folder: str, window: int = 200):
        if window < suffix_scan.MIN_WINDOW:
            raise ValueError(
                f"the window must have at least {suffix_scan.MIN_WINDOW} bytes"
            )
        ship_package(spark)
        self._spark, self._window = spark, window
        self._tables = Workspace(spark, folder).within(f"window-{window}")
        self.batches = 0
        while self._tables.versions(f"matches-{self.batches + 1}"):
            self.batches += 1

    @property
    def levels(self) -> dict[str, int]:
        """Map each level's table name to its number of batches, largest first."""
        sizes = [
            1 << bit
            for bit in reversed(range(self.batches.bit_length()))
            if self.batches >> bit & 1
        ]
        return {f"level-{self.batches // size * size}": size for size in sizes}

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record its matches, both within the batch and against all earlier batches."""
        batch_id = self.batches + 1
        merged_size = batch_id & -batch_id
        with scratch(self._spark) as keep, write_settings(self._spark), lent_settings(
            self._spark, _PLAIN_PARQUET_OPTIONS
        ):
            new_entries = keep(self._sample(docs)).withColumn("level_size", F.lit(0))
            levels = [
                self._entries(name).withColumn("level_size", F.lit(size))
                for name, size in self.levels.items()
            ]
            scanned = _merge_scan(reduce(DataFrame.unionByName, levels, new_entries))
            scanned = scanned.withColumn(
                "is_entry", F.col("is_first") & (F.col("level_size") < merged_size)
            )
            scanned = scanned.filter("is_entry OR is_copy OR is_seed").drop(
                "level_size", "is_first"
            )
            self._tables.store(
                f"matches-{batch_id}",
                _select_matches(self._tables.store(f"level-{batch_id}", scanned)),
            )
        self.batches = batch_id

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate substrings from ``docs``, which must be all rows added so far; see ``remove_repeats``."""
        if not self.batches:
            raise ValueError("no batch has been added")
        match_dfs = [
            self._tables.load(f"matches-{batch_idx + 1}")
            for batch_idx in range(self.batches)
        ]
        matches = reduce(DataFrame.unionByName, match_dfs)
        with scratch(self._spark) as keep:
            duplicates = self._check_seeds(matches.filter("is_seed"), docs, keep)
            duplicates = duplicates.unionByName(
                matches.filter("is_copy").select(*_LOCATION_COLUMNS)
            )
            # The set is bounded: a document has at most a few distinct ranges per byte, however many duplicates it has.
            ranges = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
                "ranges"
            )
            duplicates = stage(duplicates.groupBy(_identity()).agg(ranges))

        @F.arrow_udf("spans array<struct<start: int, end: int>>, kept binary")
        def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
            spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
            results = map(
                suffix_scan.cut_out,
                texts.to_pylist(),
                starts.to_pylist(),
                ends.to_pylist(),
            )
            return pa.array(
                results, pa.struct({"spans": spans_type, "kept": pa.binary()})
            )

        rows = wrap_rows(docs, identity=identity()).join(duplicates, "identity", "left")
        text = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
        ranges = F.coalesce("ranges", F.array())
        rows = rows.select(
            "row", remove_spans(text, ranges["start"], ranges["end"]).alias("cut")
        )
        return unwrap_rows(rows.select("row", "cut.*"), "spans", "kept")

    def _entries(self, level: str) -> DataFrame:
        return (
            self._tables.load(level, f"{_ENTRY_SCHEMA}, is_entry boolean")
            .filter("is_entry")
            .drop("is_entry")
        )

    def _sample(self, docs: DataFrame) -> DataFrame:
        window = self._window
        texts = docs.select(identity(), text_bytes().alias("text")).select(
            "identity.*", "text"
        )
        return texts.mapInArrow(
            lambda batches: (
                entries
                for batch in batches
                for entries in suffix_scan.sample_suffixes(batch, window)
            ),
            _ENTRY_SCHEMA,
        )

    def _check_seeds(self, seeds: DataFrame, docs: DataFrame, keep: Keep) -> DataFrame:
        """Verify candidate spans that share a prefix and return the byte ranges of their duplicate windows."""
        window = self._window
        num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        seeds = seeds.select(_identity(), "head_hash", "start", "end").distinct()
        span = F.substr(
            "text", F.col("start") + 1, F.col("end") - F.col("start")
        ).alias("bytes")
        texts = docs.select(identity(), text_bytes().alias("text"))
        spans = keep(
            texts.join(seeds, "identity").select(
                "identity.*", "head_hash", "start", span
            )
        )
        spans = spans.repartitionByRange(
            "head_hash", "doc_id", "start"
        ).sortWithinPartitions("head_hash")
        compared = keep(
            spans.mapInArrow(
                lambda batches: (
                    suffix_scan.compare_windows(batch, window, num_buckets)
                    for batch in batches
                ),
                "bucket long, ranges array<struct<"
                "doc_id: long, text_hash: long, head_hash: long, start: int, end: int, fingerprint: long>>",
            )
        )
        is_resolved = F.col("bucket") == suffix_scan.RESOLVED_BUCKET
        cross_batch = (
            compared.filter(~is_resolved)
            .groupBy("bucket")
            .applyInArrow(suffix_scan.repeated_across_stretches, _LOCATION_SCHEMA)
        )
        return (
            compared.filter(is_resolved)
            .select(F.inline("ranges"))
            .select(*_LOCATION_COLUMNS)
            .unionByName(cross_batch)
        )


def remove_repeats(
    docs: DataFrame, *, window: int = 200, batches: int = 3
) -> DataFrame:
    """Deduplicate substrings, adding the removed byte ranges as ``spans`` and the remaining bytes as ``kept``.

    A byte of the UTF-8 text is removed if it is part of a ``window``-byte substring that also occurs elsewhere,
    in the same document or another, overlapping or not. All occurrences are removed. A span may split a multi-byte
    character, so ``kept`` is binary. The input is added to a temporary index in ``batches`` parts; the number of
    batches does not affect the result.

    Null text is treated as empty. Texts shorter than the window are unchanged, and long texts are searched in full.
    Duplicate rows match each other, so both are emptied. Null and duplicate ids are supported. Empty input
    returns no rows. Input columns with the same name as an output column are overwritten.
    """
    with files.temporary_dir(docs.sparkSession) as index_dir:
        index = SuffixIndex(docs.sparkSession, index_dir, window)
        for batch_idx in range(batches):
            index.add(
                docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_idx)
            )
        return index.remove_repeats(docs)


def _identity() -> Column:
    return F.struct("doc_id", "text_hash").alias("identity")


def _merge_scan(entries: DataFrame) -> DataFrame:
    """Globally sort entries, oldest first among equal spans, and flag matches between adjacent entries."""
    sort_keys = ("head", "digest", F.desc("level_size"), "doc_id")
    merged = entries.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return merged.mapInArrow(
        lambda batches: map(suffix_scan.scan_neighbours, batches),
        f"{_ENTRY_SCHEMA}, level_size int, is_first boolean, is_copy boolean, is_seed boolean",
    )


def _select_matches(scanned: DataFrame) -> DataFrame:
    head_hash = F.xxhash64("head").alias("head_hash")
    return scanned.filter("is_copy OR is_seed").select(
        *_LOCATION_COLUMNS, head_hash, "is_copy", "is_seed"
    )
