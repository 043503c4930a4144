"""An exact Jaccard self-join on word shingles, as a blocked product of the sparse document-by-shingle matrix.

1. Deduplicate documents with identical shingle sets into one matrix row.
2. Order the columns from rare to common for prefix filtering. Two sets can only meet the threshold if their first
   few columns, their *prefixes*, have a minimum overlap determined by the set sizes.
3. Assign each row to a primary *candidate group* (``home``), keyed by the most frequent shingle in its prefix, so
   that near-duplicates are grouped together. Multiplying the prefixes by the groups gives each row's overlap with
   every other group. The row is replicated (``is_guest``) to the groups that pass the overlap and size filters.
4. Multiply each group's primary rows, over all columns, by themselves and by the replicas. Large groups are split
   into blocks, and each pair of blocks is a *tile* processed by its own task. Every possible link belongs to
   exactly one tile. A tile returns one row per document rather than one per pair.

Counting the links in a cluster of distinct near-duplicates is quadratic in the cluster size. That work is
distributed across tiles of bounded size.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from aislecast.llm.arrays import pack_binary, unpack_binary
from aislecast.llm.components import connected_components
from aislecast.llm.incidence import compute_tile_links, shingle_set
from aislecast.llm.rows import identity, filter_by_identity, text_bytes
from aislecast.llm.staging import Keep, scratch, stage, write_settings
from aislecast.session import ship_package

_COUNTERS, _SLICES = 2**21, 32
# Tree aggregation fan-in: pre-aggregate this many tasks' counters, so that no reducer reads a slice from every task.
_FAN_IN = 1024


def find_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    block_rows: int = 2048,
    block_shingles: int = 750_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``kept`` and ``identity`` for each row.

    Documents are compared by their distinct ``width``-word shingles, with A-Z lower-cased; a shorter text forms one
    shingle. Two rows are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and one row with that id is ``kept``. ``block_rows`` and
    ``block_shingles`` are approximate limits on the rows and entries per matrix block; neither affects the result.

    Null texts and texts without words have an empty set, have no links and are kept. Long texts are not truncated.
    Duplicate rows are all returned and are linked to each other. Null ids sort last. Empty input returns
    no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ship_package(docs.sparkSession)
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(identity(), text_bytes().alias("text"))
    with scratch(docs.sparkSession) as keep:
        signatures = keep(
            _compute_set_signatures(texts, width, min_jaccard).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
        )
        first_row = F.min(
            F.struct(
                F.isnull("identity.doc_id").alias("is_nameless"), "identity", "row_no"
            )
        ).alias("first")
        sets = (
            signatures.filter("size > 0")
            .groupBy("digest")
            .agg(first_row, F.count("*").alias("copies"))
        )
        sets = keep(sets.withColumn("node", F.col("first.row_no")))
        members = _assign_blocks(
            _assign_candidate_groups(signatures, sets, min_jaccard, keep),
            block_rows,
            block_shingles,
            keep,
        )
        sets = _with_components(
            sets, keep(_compute_links(members, texts, width, min_jaccard)), keep
        )
        is_empty = F.col("size") == 0
        return stage(
            signatures.join(sets, "digest", "left").select(
                "identity.doc_id",
                F.col("size").alias("n_shingles"),
                F.when(is_empty, F.col("identity"))
                .otherwise(F.col("leader.identity"))["doc_id"]
                .alias("component_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                (is_empty | (F.col("row_no") == F.col("leader.row_no"))).alias("kept"),
                "identity",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all columns. Duplicate rows without words appear once."""
    return filter_by_identity(
        docs,
        find_near_duplicates(docs, width=width, threshold=threshold).filter("kept"),
    )


def compute_prefix_bounds(size: int, threshold: Fraction) -> tuple[int, int]:
    """Return a set's prefix length and its minimum overlap with the prefix of any matching set.

    A matching set lacks at most ``slack`` of this set's items, so the first ``slack + k`` items contain the first
    ``k`` shared ones. ``k`` grows with the set size, which prunes sets that only have a passage in common. The
    lower bound on ``k`` comes from the smallest possible matching set.
    """

    def get_min_overlap(set_size: int) -> int:
        return -(-set_size * threshold.numerator // threshold.denominator)

    def get_prefix_overlap(set_size: int) -> int:
        return min(
            get_min_overlap(set_size), 2 + (set_size - get_min_overlap(set_size)) // 4
        )

    return size - get_min_overlap(size) + get_prefix_overlap(size), get_prefix_overlap(
        get_min_overlap(size)
    )


def _counter_indices(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (_COUNTERS - 1)


def _estimate_frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Count shingles in a fixed number of hashed counters and return their log-scale levels above the noise floor.

    The levels only determine column order. Any order yields the same links, but this one produces few candidates.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            shingles = np.concatenate(
                [shingle_set(text.as_py(), width) for text in batch["text"]]
            )
            np.add.at(counters, _counter_indices(shingles), 1)
        offsets = np.arange(_SLICES + 1) * (_COUNTERS // _SLICES)
        yield pa.record_batch(
            {
                "slice": np.arange(_SLICES),
                "counters": pack_binary(counters.astype(np.float32), offsets),
            }
        )

    def sum_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_COUNTERS // _SLICES)
        for batch in batches:
            totals += (
                unpack_binary(batch["counters"], np.float32)[0]
                .reshape(len(batch), -1)
                .sum(axis=0, dtype=float)
            )
        yield pa.record_batch(
            {
                "slice": batch["slice"][:1],
                "counters": [totals.astype(np.float32).tobytes()],
            }
        )

    schema = "slice long, counters binary"
    counters = np.zeros((_SLICES, _COUNTERS // _SLICES), np.float32)
    with write_settings(texts.sparkSession):
        partial_counts = texts.select("text").mapInArrow(count_shingles, schema)
        branches = partial_counts.withColumn(
            "branch", F.floor(F.spark_partition_id() / _FAN_IN)
        ).groupBy("slice", "branch")
        for row in (
            branches.applyInArrow(sum_counters, schema)
            .groupBy("slice")
            .applyInArrow(sum_counters, schema)
            .collect()
        ):
            counters[row.slice] = np.frombuffer(row.counters, np.float32)
    noise_floor = float(np.median(counters))
    return np.log2(
        1
        + np.maximum(counters.ravel() - noise_floor, 0)
        / (4 * math.sqrt(noise_floor) + 2)
    ).astype(np.uint8)


def _compute_set_signatures(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``identity`` with its shingle set's ``digest``, ``size``, ``prefix`` and ``least_shared``."""
    frequency_levels = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(texts, width)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch["text"]]
            prefix_lengths, min_overlaps = zip(
                *(compute_prefix_bounds(len(items), threshold) for items in sets),
                strict=True,
            )
            prefixes = [
                items[
                    np.argsort(
                        frequency_levels.value[_counter_indices(items)], kind="stable"
                    )[:length]
                ].view(np.int64)
                for items, length in zip(sets, prefix_lengths, strict=True)
            ]
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "digest": [xxh3_128_digest(items) for items in sets],
                    "size": [len(items) for items in sets],
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                    "least_shared": min_overlaps,
                }
            )

    fields = "digest binary, size long, prefix array<long>, least_shared long"
    return texts.mapInArrow(
        compute_signatures, f"identity struct<doc_id: long, text_hash: long>, {fields}"
    )


def _assign_candidate_groups(
    signatures: DataFrame, sets: DataFrame, threshold: Fraction, keep: Keep
) -> DataFrame:
    """Assign sets to candidate groups (``home``). Replicas (``is_guest``) only go to groups with a higher id."""
    entries = signatures.selectExpr(
        "row_no AS node", "size", "least_shared", "explode(prefix) AS shingle"
    )
    shared_shingles = keep(entries.groupBy("shingle").count().filter("count > 1"))
    # The shared shingles grow with the corpus, so force a sort-merge join instead of a broadcast.
    entries = keep(entries.join(shared_shingles.hint("merge"), "shingle"))
    # Group ids increase with shingle frequency. A collision is harmless: it just merges the two groups.
    group_id = F.max(
        F.shiftleft(F.least("count", F.lit(2**22)), 40)
        + F.pmod("shingle", F.lit(2**40))
    ).alias("home")
    key_cols = ("node", "size", "least_shared")
    shared_count = F.count("*").alias("shared")
    primaries = (
        entries.groupBy(*key_cols)
        .agg(group_id, shared_count)
        .filter("shared >= least_shared")
        .drop("shared")
    )
    primaries = keep(
        primaries.join(sets.select("node", "first.identity", "copies"), "node")
    )
    entries = keep(
        entries.select("node", "shingle").join(
            primaries.select(*key_cols, "home"), "node"
        )
    )
    size_bounds = F.min("size").alias("smallest"), F.max("size").alias("largest")
    inverted_index = keep(
        entries.groupBy("shingle", F.col("home").alias("host")).agg(*size_bounds)
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    candidate_filter = f"host > home AND largest * {denominator} >= size * {numerator} AND size * {denominator} >= smallest * {numerator}"
    overlaps = (
        entries.join(inverted_index, "shingle")
        .filter(candidate_filter)
        .groupBy("node", "host")
        .agg(shared_count)
    )
    replicas = (
        primaries.join(overlaps, "node")
        .filter("shared >= least_shared")
        .withColumn("home", F.col("host"))
    )
    replicas = replicas.select(primaries.columns).withColumn("is_guest", F.lit(True))
    return keep(primaries.withColumn("is_guest", F.lit(False)).unionByName(replicas))


def _assign_blocks(
    members: DataFrame, block_rows: int, block_shingles: int, keep: Keep
) -> DataFrame:
    """Return each candidate set's block assignments as ``places``: (group, block, number of blocks to compare with)."""

    def count_blocks(condition: Column) -> Column:
        num_rows = F.count_if(condition)
        num_shingles = F.sum(F.when(condition, F.col("size")).otherwise(0))
        return F.least(
            F.ceil(F.greatest(num_rows / block_rows, num_shingles / block_shingles)),
            num_rows,
        )

    is_replica = F.col("is_guest")
    node_hash = F.xxhash64("node")
    block_counts = count_blocks(~is_replica).alias("own_blocks"), count_blocks(
        is_replica
    ).alias("guest_blocks")
    groups = keep(
        members.groupBy("home")
        .agg(*block_counts, F.count("*").alias("members"))
        .filter("members > 1")
    )
    block = F.when(
        is_replica, F.col("own_blocks") + F.pmod(node_hash, "guest_blocks")
    ).otherwise(F.pmod(node_hash, "own_blocks"))
    num_tiles = F.col("own_blocks") + F.when(is_replica, 0).otherwise(
        F.col("guest_blocks")
    )
    assignments = F.collect_list(
        F.struct("home", block.alias("block"), num_tiles.alias("partners"))
    ).alias("places")
    return (
        members.join(groups, "home")
        .groupBy("node", "identity", "copies")
        .agg(assignments)
    )


def _compute_links(
    members: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Rebuild the members' full shingle sets from their texts, shuffle them by tile and compute each tile's links."""

    @F.arrow_udf("binary")
    def encode_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text.as_py(), width).tobytes() for text in texts], pa.binary()
        )

    member_texts = texts.join(members.hint("merge"), "identity").dropDuplicates(
        ["identity"]
    )
    matrix = member_texts.select(
        "node", "copies", "places", encode_shingles("text").alias("shingles")
    )
    assignments = matrix.select("node", "copies", "shingles", F.inline("places"))
    tiles = assignments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    ).withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )
    by_tile = tiles.drop("partner", "partners").groupBy(
        "home", "low_block", "high_block"
    )
    return by_tile.applyInArrow(
        lambda tile: compute_tile_links(tile, threshold),
        "node long, other long, n_links long",
    )


def _with_components(sets: DataFrame, links: DataFrame, keep: Keep) -> DataFrame:
    """Return each set's ``digest``, its per-document ``n_links`` and the first row of its component as ``leader``."""
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    sets = sets.join(connected_components(links, keep), "node", "left").join(
        degrees, "node", "left"
    )
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    sets = keep(
        sets.select(
            "digest",
            "first",
            n_links,
            F.coalesce("component", "node").alias("component"),
        )
    )
    representatives = keep(
        sets.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return sets.join(representatives, "component").select("digest", "n_links", "leader")
