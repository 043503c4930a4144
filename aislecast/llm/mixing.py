"""Mix sources to target weights using pivotal dependent rounding.

A source's target divided by its size is the expected number of copies of each of its documents, e.g. 1.4. The
integer part is guaranteed. Fractional parts are rounded in pairs: mass is randomly transferred between two
documents until one of them is at zero or full capacity. This preserves each document's expected copies and, unlike
independent sampling, the source's total. Documents are hash-partitioned into leaves of bounded size. Each leaf
has at most one fractional remainder, and these are combined in a reduction tree until one per source remains.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.functions.scalar import uniform_draw
from aislecast.llm.rows import row_hash, unwrap_rows, word_count, wrap_rows
from aislecast.llm.staging import Keep, scratch, stage
from aislecast.session import ship_package

# Mass is stored as a fixed-point word count so that transfers are exact.
_FIXED_POINT_SCALE = 2**24


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    node_rows: int = 4096,
    leaf_size: int = 1_000_000,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the number of times each row is sampled.

    ``weights`` has ``source`` and ``weight`` columns. The sources share ``budget`` times the total ``size`` (word
    count by default). Each is capped at ``max_copies`` times its own size, and the excess is redistributed by weight.
    A source misses its target by at most half a document. The result depends on ``seed`` and the rows, but not on
    row order. Each tree node holds about ``node_rows`` rows, and a leaf's total size is capped at about ``leaf_size``.

    Null is treated as a regular source. Sources without a positive weight get no copies, nor do rows of size 0,
    such as null and empty texts. Long texts are never split. Duplicate rows and null ids are rounded
    individually. Empty input returns no rows. Input columns that share a name with an output are overwritten.
    """
    ship_package(docs.sparkSession)
    size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    rows = wrap_rows(
        docs,
        source=F.struct("source"),
        size=size,
        ticket=F.xxhash64(F.lit(seed), "doc_id"),
    )
    with scratch(docs.sparkSession) as keep:
        sizes = keep(rows.drop("row"))
        sources = _with_targets(
            keep(_source_totals(sizes, weights)), budget, max_copies
        )
        num_leaves = F.ceil(
            F.greatest(
                F.col("source_rows") / node_rows, F.col("source_size") / leaf_size
            )
        )
        sources = stage(
            sources.withColumns(
                {"leaves": num_leaves, "source_no": F.monotonically_increasing_id()}
            )
        )
        remainders = _round_within_nodes(
            _assign_leaves_and_copies(sizes, sources), F.col("leaf"), seed
        ).filter(_is_fractional())
        max_leaves = sources.agg(F.max("leaves")).first()[0] or 1
        outcomes = stage(
            _round_remainders(remainders, max_leaves, node_rows, seed, keep)
        )
    # Repeat the same deterministic leaf rounding on the full rows, so that the payload is only shuffled here.
    assigned = _assign_leaves_and_copies(rows, sources, tie=row_hash()).join(
        outcomes, ["source_no", "leaf"], "left"
    )
    is_rounded_up = F.when(_is_fractional(), F.col("left_over_is_taken")).otherwise(
        F.col("mass") > 0
    )
    copies = (F.col("sure_copies") + is_rounded_up.cast("int")).cast("int")
    mixed = _round_within_nodes(assigned, F.col("leaf"), seed).withColumn(
        "copies", copies
    )
    return unwrap_rows(mixed, "size", "source_size", "target", "copies")


def explode_copies(mixed: DataFrame, index_col: str = "copy") -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, numbered from 0 in ``index_col``.

    Rows with zero or null ``copies`` are dropped, duplicate rows are each exploded, and empty input returns no rows.
    Other columns pass through unchanged, including nulls, but an existing ``index_col`` column is overwritten.
    """
    return mixed.filter("copies > 0").withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def pivotal_round(
    masses: list[int], capacities: list[int], draws: list[float]
) -> list[int]:
    """Transfer mass between items until at most one is fractional, preserving the sum and each expected value."""
    masses, pivot = list(masses), None
    for i, (capacity, draw) in enumerate(zip(capacities, draws, strict=True)):
        if not 0 < masses[i] < capacity:
            continue
        if pivot is not None:
            gain = min(capacities[pivot] - masses[pivot], masses[i])
            loss = min(masses[pivot], capacity - masses[i])
            transfer = gain if draw * (gain + loss) < loss else -loss
            masses[pivot] += transfer
            masses[i] -= transfer
        if pivot is None or not 0 < masses[pivot] < capacities[pivot]:
            pivot = i if 0 < masses[i] < capacity else None
    return masses


def _source_totals(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    weights = weights.groupBy(F.struct("source").alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return totals.join(weights, "source", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit weight until uncapped sources absorb the excess."""
    size_cap = F.col("source_size") * float(max_copies)
    fill_level = 0.0
    while True:
        is_capped = F.col("weight") * fill_level > size_cap
        free_budget = (
            F.sum("source_size") * budget
            - F.sum(F.when(is_capped, size_cap).otherwise(0))
        ).alias("free")
        remaining = sources.agg(
            free_budget, F.sum(F.when(~is_capped, F.col("weight"))).alias("weight")
        ).first()
        if not remaining.weight or remaining.free / remaining.weight <= fill_level:
            return sources.withColumn(
                "target", F.least(F.col("weight") * fill_level, size_cap)
            )
        fill_level = remaining.free / remaining.weight


def _assign_leaves_and_copies(
    rows: DataFrame, sources: DataFrame, tie: Column | None = None
) -> DataFrame:
    """Assign each row a leaf, its guaranteed copies, and the probability of one more as ``mass`` / ``capacity``."""
    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    capacity = F.col("size") * _FIXED_POINT_SCALE
    return rows.join(sources, "source").withColumns(
        {
            "leaf": F.pmod("ticket", "leaves"),
            "sure_copies": F.floor(sampling_rate),
            "mass": F.round(sampling_rate % 1 * capacity).cast("long"),
            "capacity": capacity,
            "tie": F.lit(0) if tie is None else tie,
        }
    )


def _is_fractional() -> Column:
    return (F.col("mass") > 0) & (F.col("mass") < F.col("capacity"))


def _round_within_nodes(rows: DataFrame, node: Column, seed: int) -> DataFrame:
    rows = rows.withColumns({"node": node, "draw": uniform_draw(seed, "ticket")})
    return (
        rows.groupBy("source_no", "node")
        .applyInArrow(_round_node, rows.schema)
        .drop("node", "draw")
    )


def _round_node(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by(
        [("ticket", "ascending"), ("capacity", "ascending"), ("tie", "ascending")]
    )
    masses = pivotal_round(
        *(rows[name].to_pylist() for name in ("mass", "capacity", "draw"))
    )
    return rows.set_column(
        rows.schema.get_field_index("mass"), "mass", pa.array(masses, pa.int64())
    )


def _round_remainders(
    remainders: DataFrame, max_leaves: int, fan_in: int, seed: int, keep: Keep
) -> DataFrame:
    """Round the leaves' remainders by tree reduction. Each source's final remainder is rounded to nearest."""
    pending = keep(
        remainders.select("source_no", "leaf", "ticket", "tie", "mass", "capacity")
    )
    resolved, leaves_per_node = pending.limit(0), 1
    while leaves_per_node < max_leaves:
        leaves_per_node *= max(fan_in, 2)
        rounded = keep(
            _round_within_nodes(
                pending, F.expr(f"leaf div {leaves_per_node}"), seed + leaves_per_node
            )
        )
        resolved = resolved.unionByName(rounded.filter(~_is_fractional()))
        pending = rounded.filter(_is_fractional())
    is_rounded_up = (2 * F.col("mass") >= F.col("capacity")).alias("left_over_is_taken")
    return resolved.unionByName(pending).select("source_no", "leaf", is_rounded_up)
