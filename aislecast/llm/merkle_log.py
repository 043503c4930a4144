"""A forest of Merkle trees, each stored as an append-only log of its nodes in postorder.

Each group of ``arity`` consecutive nodes on a level (the last may be smaller) is hashed into a parent, until only the
root remains. As leaves are appended, a node is complete once its last leaf is added, and is logged right after it.
The first m leaves complete m // arity ** j nodes on each level j, so a node whose last leaf has index m is stored at

    position = level + m + m // arity + m // arity ** 2 + ...

A block that starts at a multiple of its own size can therefore compute its node positions independently of other
blocks, and a proof can locate its siblings without traversing the tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.llm.staging import Keep
from aislecast.session import ship_package

# Maximum number of input nodes per block.
_BLOCK_NODES = 256
_NODE_SCHEMA = "tree string, position long, level int, index long, digest string"
_NODE_ARROW_SCHEMA = pa.schema(
    {
        "tree": pa.string(),
        "position": pa.int64(),
        "level": pa.int32(),
        "index": pa.int64(),
        "digest": pa.string(),
    }
)
_PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"


def tree_height(size: int, arity: int) -> int:
    """Return the root level of a tree with ``size`` leaves."""
    return next(level for level in range(64) if arity**level >= size)


@dataclass(frozen=True)
class Forest:
    """A set of Merkle trees. ``trees`` is a materialised table of non-null ``tree`` names and ``size`` in leaves."""

    trees: DataFrame
    arity: int
    height: int

    @staticmethod
    def of(trees: DataFrame, arity: int) -> "Forest":
        return Forest(
            trees, arity, tree_height(trees.agg(F.max("size")).first()[0] or 0, arity)
        )

    @property
    def _tier(self) -> int:
        """The number of tree levels that one block spans."""
        return max(tree_height(_BLOCK_NODES + 1, self.arity) - 1, 1)

    def build(self, leaves: DataFrame, keep: Keep) -> DataFrame:
        """Build the logs from ``leaves`` (``tree``, ``index``, ``digest``): one row per node, with its ``position``.

        Trees are built in tiers, each processing aligned blocks of the previous tier's top-level nodes. A task holds
        one block at a time, regardless of tree size.
        """
        ship_package(leaves.sparkSession)
        arity = self.arity
        tier_height = self._tier
        tiers = []
        for level in range(0, max(self.height, 1), tier_height):
            nodes = (
                tiers[-1].filter(F.col("level") == level)
                if level
                else leaves.withColumn("level", F.lit(0))
            )
            blocks = self._blocks(
                nodes,
                F.expr(f"index div {arity**tier_height}"),
                "index",
                F.max("level").alias("level"),
            )
            tier_log = blocks.mapInArrow(
                lambda batches: _build_blocks(batches, arity, tier_height), _NODE_SCHEMA
            )
            tiers.append(keep(tier_log))
        return reduce(DataFrame.union, tiers)

    def roots(self, log: DataFrame) -> DataFrame:
        """Return each tree's ``root``, which is the last entry of its log."""
        return (
            log.filter("index = 0")
            .groupBy("tree")
            .agg(F.max_by("digest", "position").alias("root"))
        )

    def with_proofs(
        self, log: DataFrame, requested: DataFrame, keep: Keep
    ) -> DataFrame:
        """Add the tree's columns and ``proof`` to rows keyed by ``tree`` and leaf ``index``; null if there is no leaf.

        A proof lists the siblings ``before`` and ``after`` the leaf's ancestor on each level. Siblings within the
        leaf's block lie in one contiguous log segment. Those above it are shared by the block and are fetched once.
        """
        tier_height = self._tier
        block_size = self.arity**self._tier
        block = F.expr(f"index * {self._power('level')} div {block_size}")
        segments = keep(
            self._blocks(log.filter(F.col("level") < tier_height), block, "position")
        )

        first_leaf = f"block * {block_size}"
        upper_steps = self._steps(first_leaf, "size", tier_height, self.height)
        upper_positions = segments.selectExpr(
            "tree", "block", f"{upper_steps} AS higher"
        )
        upper_digests = (
            upper_positions.selectExpr(
                "tree",
                "block",
                "explode(flatten(higher.before) || flatten(higher.after)) AS position",
            )
            .join(log.filter(F.col("level") >= tier_height), ["tree", "position"])
            .groupBy("tree", "block")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(position, digest))) AS fetched"
                )
            )
        )
        blocks = segments.join(upper_digests, ["tree", "block"], "left").withColumn(
            "higher", F.expr(upper_steps)
        )
        blocks = keep(
            blocks.withColumn(
                "higher", F.expr(_resolve_proof_digests("higher", "fetched"))
            ).drop("fetched")
        )

        # Relative to a block's first entry, positions match those of a tree containing only the block's leaves.
        lower_steps = self._steps(
            f"index % {block_size}",
            f"least(size - {first_leaf}, {block_size})",
            0,
            tier_height,
        )
        proof = F.expr(
            f"{_resolve_proof_digests(lower_steps, 'digests')} || higher"
        ).cast(_PROOF_TYPE)
        joined = requested.withColumn("block", F.expr(f"index div {block_size}")).join(
            blocks.hint("merge"), ["tree", "block"], "left"
        )
        return joined.withColumn("proof", proof).drop("block", "digests", "higher")

    def _blocks(
        self, nodes: DataFrame, block: Column, order: str, *extra_aggs: Column
    ) -> DataFrame:
        """Group nodes by tree and block, collect their ``digests`` sorted by ``order``, and join the tree's columns."""
        digests = F.expr(
            f"sort_array(collect_list(struct({order}, digest))).digest AS digests"
        )
        return (
            nodes.groupBy("tree", block.alias("block"))
            .agg(digests, *extra_aggs)
            .join(self.trees, "tree")
        )

    def _power(self, level: str) -> str:
        powers = (
            f"{self.arity**exponent}L"
            for exponent in range(max(self.height, self._tier) + 1)
        )
        return f"array({', '.join(powers)})[{level}]"

    def _steps(self, leaf: str, leaves: str, start_level: int, end_level: int) -> str:
        """Build SQL for the positions of the siblings ``before`` and ``after`` each of a leaf's ancestors.

        ``leaf`` and ``leaves`` are SQL expressions for the leaf index and leaf count. There is one step for each
        level in ``[start_level, end_level)`` that is below the root of the row's tree.
        """
        span = self._power("level")
        ancestor = f"(({leaf}) div {span})"
        group_start = f"({ancestor} - {ancestor} % {self.arity})"
        sibling_group = f"sequence({group_start}, least({group_start} + {self.arity - 1}, ({leaves} - 1) div {span}))"
        position = " + ".join(
            [
                "level",
                *(
                    f"last div {self.arity**exponent}"
                    for exponent in range(max(end_level, 1))
                ),
            ]
        )

        def build_positions_sql(operator: str) -> str:
            siblings = f"filter({sibling_group}, node -> node {operator} {ancestor})"
            last_leaves = f"transform({siblings}, node -> least((node + 1) * {span}, {leaves}) - 1)"
            return f"transform({last_leaves}, last -> {position})"

        levels = f"cast(array({', '.join(map(str, range(start_level, end_level)))}) AS array<int>)"
        step = f"struct({build_positions_sql('<')} AS before, {build_positions_sql('>')} AS after)"
        return f"transform(filter({levels}, level -> size > {span}), level -> {step})"


def _resolve_proof_digests(steps: str, digests: str) -> str:
    """Build SQL that replaces each position in a proof's steps with its entry in an array or map of digests."""
    sides = (
        f"transform(step.{side}, position -> {digests}[position]) AS {side}"
        for side in ("before", "after")
    )
    return f"transform({steps}, step -> struct({', '.join(sides)}))"


def _build_blocks(
    batches: Iterator[pa.RecordBatch], arity: int, tier_height: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch.slice(row_index, 1).to_pylist()
            if entries := _append_block(block, arity, tier_height):
                columns = map(list, zip(*entries, strict=True))
                yield pa.record_batch(
                    [[block["tree"]] * len(entries), *columns],
                    schema=_NODE_ARROW_SCHEMA,
                )


def _append_block(
    block: dict, arity: int, tier_height: int
) -> list[tuple[int, int, int, str]]:
    """Return (position, level, index, digest) for each node completed by a block's inputs, in postorder.

    Leaves are included. Inputs above level 0 are not, as the tier that produced them has already logged them.
    """
    size, base_level = block["size"], block["level"]
    spans = [arity**level for level in range(tree_height(size, arity) + 1)]
    top_level = min(base_level + tier_height, len(spans) - 1)
    entries = []
    pending = {level: [] for level in range(base_level, top_level)}
    for index, digest in enumerate(
        block["digests"], start=block["block"] * arity**tier_height
    ):
        last_leaf = min((index + 1) * spans[base_level], size) - 1
        position = sum(last_leaf // span for span in spans)
        if base_level == 0:
            entries.append((position, 0, index, digest))
        for level in range(base_level + 1, top_level + 1):
            children = pending[level - 1]
            children.append(digest)
            if len(children) < arity and last_leaf < size - 1:
                break
            digest = sha256("".join(children).encode()).hexdigest()
            children.clear()
            entries.append((position + level, level, last_leaf // spans[level], digest))
    return entries
