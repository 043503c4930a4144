"""A Merkle manifest that identifies a corpus by one root digest and provides an inclusion proof for each document.

Each source has a Merkle tree over its documents, and a top-level tree combines the sources' *subroots* into the *root*.
Adding or changing a source does not affect the other subroots. Digests are SHA-256 in lower-case hexadecimal,
and each node is the hash of its children's concatenated digests. See ``merkle_log`` for the tree layout.

Texts are hashed map-side. Only digests are shuffled, and no step collects a whole source into one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.llm.merkle_log import Forest
from aislecast.llm.rows import doc_id
from aislecast.llm.staging import scratch, stage, write_settings
from aislecast.operators.ranking import with_position
from aislecast.sources.workspace import Workspace

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Name of the top-level tree over the subroots. Per-source trees are named by their encoded source field.
_TOP_TREE_NAME = "sources"


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``root`` is None for an empty corpus.

    ``leaves`` holds each document's ``tree``, ``index`` and ``leaf``, and ``log`` holds the nodes of all trees.
    ``sources`` holds each source's ``tree``, ``size``, ``subroot`` and ``to_root``, the subroot's inclusion proof.
    """

    root: str | None
    arity: int
    fields: Sequence[str]
    leaves: DataFrame
    log: DataFrame
    sources: DataFrame

    def proofs(self, requested: DataFrame | None = None) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to the requested rows of ``leaves`` (all rows by default).

        See ``compute_root_from_proof`` for the proof format.
        """
        forest = Forest.of(self.sources.drop("source"), self.arity)
        with_proofs = forest.with_proofs(
            self.log, self.leaves if requested is None else requested, stage
        )
        full_proof_cols = {
            "proof": F.concat("proof", "to_root"),
            "root": F.lit(self.root).cast("string"),
        }
        return with_proofs.withColumns(full_proof_cols).drop("size", "to_root")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify documents against the root, returning one row per input row, including duplicates.

        Each document is matched to its own leaf if present, otherwise to the first leaf with the same ``doc_id``
        (null-safe). The result has that ``leaf``, its ``subroot`` and ``proof``, the ``root``, and ``folded_root``,
        the root recomputed from the proof and the document's current content. ``verified`` is true if the two
        roots match. A document with an unknown id fails verification and has nulls for the missing manifest data.
        """
        first_leaf = F.min(F.struct("tree", "index", "leaf"))
        hashed = docs.select(
            F.struct(doc_id()).alias("id"), leaf_digest(self.fields).alias("given")
        )
        # Only leaves with duplicate ids are matched by digest, so the by_leaf lookup is usually empty.
        with scratch(docs.sparkSession) as keep:
            leaves = self.leaves.withColumn("id", F.struct("doc_id"))
            by_id = keep(
                leaves.groupBy("id").agg(
                    first_leaf.alias("by_id"), F.count("*").alias("sharing")
                )
            )
            duplicates = leaves.join(
                keep(by_id.filter("sharing > 1").select("id")), "id", "left_semi"
            )
            by_leaf = keep(
                duplicates.groupBy(F.col("leaf").alias("given")).agg(
                    first_leaf.alias("by_leaf")
                )
            )
            matched = hashed.join(by_leaf, "given", "left").join(
                by_id.hint("merge"), "id", "left"
            )
            requested = stage(
                matched.selectExpr(
                    "id.doc_id", "given", "coalesce(by_leaf, by_id) AS place"
                )
            )
        with_proofs = self.proofs(requested.select("doc_id", "given", "place.*"))
        recomputed = with_proofs.withColumn(
            "folded_root", compute_root_from_proof(F.col("given"), F.col("proof"))
        )
        verified = F.expr("coalesce(folded_root = root, false) AS verified")
        return recomputed.select(
            "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``leaves`` with no matching digest in ``docs``: the missing or modified documents."""
        return self.leaves.join(
            docs.select(leaf_digest(self.fields).alias("leaf")).distinct(),
            "leaf",
            "left_anti",
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Diff two manifests, returning ``source``, ``doc_id`` and ``change`` ('added', 'removed' or 'altered').

        No text is read, and sources with matching subroots are skipped. Rows with the same source and id (null-safe)
        are reported as one row, which is 'altered' if their content or count differs. A document that changed source
        is reported as removed from one and added to the other. Either manifest may be empty.
        """
        if list(self.fields) != list(previous.fields):
            raise ValueError(
                f"the manifests hash different fields: {list(previous.fields)} and {list(self.fields)}"
            )

        def union_sides(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
            return new_df.withColumn("side", F.lit(1)).unionByName(
                old_df.withColumn("side", F.lit(-1))
            )

        count_delta = F.sum("side").alias("surplus")
        subroots = (
            union_sides(self.sources, previous.sources)
            .groupBy("tree", "subroot")
            .agg(count_delta)
        )
        changed_trees = stage(subroots.filter("surplus != 0").select("tree").distinct())
        change = "CASE WHEN NOT was_there THEN 'added' WHEN NOT is_there THEN 'removed' ELSE 'altered' END AS change"
        return (
            union_sides(
                *(
                    manifest.leaves.join(changed_trees, "tree", "left_semi")
                    for manifest in (self, previous)
                )
            )
            .groupBy("source", "doc_id", "leaf")
            .agg(
                count_delta,
                F.expr("bool_or(side < 0) AS was_there"),
                F.expr("bool_or(side > 0) AS is_there"),
            )
            .withColumn("differs", F.col("surplus") != 0)
            .groupBy("source", "doc_id")
            .agg(
                *(
                    F.bool_or(flag).alias(flag)
                    for flag in ("differs", "was_there", "is_there")
                )
            )
            .filter("differs")
            .selectExpr("source", "doc_id", change)
        )


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    *,
    arity: int = 3,
    fields: Sequence[str] = FIELDS,
) -> Manifest:
    """Build a manifest over the documents' ``fields``, stored in a new ``folder`` or else until the application ends.

    Each source's leaves are sorted by ``doc_id`` (nulls first), then by digest. Sources are sorted by UTF-8 bytes,
    nulls first. Duplicate rows each get a leaf, a single node is its own root, and empty input has no root. Null and
    empty values hash differently, texts are hashed in full, and other columns are ignored regardless of name.
    """
    if not 2 <= arity <= 256:
        raise ValueError("a node has 2 to 256 children")
    spark = docs.sparkSession
    workspace = Workspace(spark, folder)
    if workspace.last_report("manifest"):
        raise ValueError(f"{workspace.root} already holds a manifest")

    def write_table(name: str, df: DataFrame) -> DataFrame:
        with write_settings(spark):
            return workspace.store(name, df)

    with scratch(spark) as keep:
        tree = _encode_field("source").alias("tree")
        hashed = keep(
            docs.select(doc_id(), "source", tree, leaf_digest(fields).alias("leaf"))
        )
        indexed = with_position(hashed, ["doc_id", "leaf"], within=["tree"])
        leaves = write_table("leaves", indexed.withColumnRenamed("position", "index"))
        sources = keep(
            with_position(
                hashed.groupBy("source", "tree").agg(F.count("*").alias("size")),
                ["source"],
            )
        )
        forest = Forest.of(sources.select("tree", "size"), arity)
        log = forest.build(leaves.selectExpr("tree", "index", "leaf AS digest"), keep)

        subroots = keep(
            sources.join(forest.roots(log), "tree").selectExpr(
                f"'{_TOP_TREE_NAME}' AS tree",
                "position AS index",
                "root AS digest",
                "struct(source, tree, size) AS own",
            )
        )
        top_tree = Forest.of(
            keep(subroots.groupBy("tree").agg(F.count("*").alias("size"))), arity
        )
        top_log = top_tree.build(subroots, keep)
        subroot_proofs = top_tree.with_proofs(top_log, subroots, keep)
        write_table(
            "sources",
            subroot_proofs.selectExpr("own.*", "digest AS subroot", "proof AS to_root"),
        )
        write_table("log", log.union(top_log))
        root_row = top_tree.roots(top_log).first()
    workspace.report(
        "manifest",
        {"root": root_row and root_row.root, "arity": arity, "fields": list(fields)},
    )
    return load_manifest(spark, workspace.root)


def load_manifest(spark: SparkSession, folder: str) -> Manifest:
    workspace = Workspace(spark, folder)
    if (metadata := workspace.last_report("manifest")) is None:
        raise ValueError(f"{folder} holds no finished manifest")
    return Manifest(
        **metadata,
        **{name: workspace.load(name) for name in ("leaves", "log", "sources")},
    )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    return F.sha2(F.concat(*map(_encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. Each step lists the siblings ``before`` and ``after`` the node."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat_ws("", step.before, node, step.after), 256),
    )


def _encode_field(field: str) -> Column:
    """Encode a field as '<UTF-8 byte length>:<value>', or '-' for null, so that concatenation is unambiguous."""
    value = F.col(field).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )
