"""Check the manifest against reference Merkle trees built bottom-up, and its log against a postorder traversal."""

from hashlib import sha256

import pytest

from aislecast.llm import merkle_log
from aislecast.llm.merkle import FIELDS, build_manifest, load_manifest
from aislecast.llm.queries import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

# Sizes cover every full or partial last group in a level. Names sort differently by byte, length and UTF-16 code unit.
SOURCE_SIZES = {
    None: 1,
    "": 2,
    "-": 3,
    "B": 4,
    "a" * 10: 9,
    "b": 10,
    "é": 28,
    "￿": 81,
    "😀": 83,
}
DOCS = [
    {
        "doc_id": 1000 * source_index - 7 * n,
        "text": f"é {n}",
        "lang": "en",
        "source": source,
        "n_chars": n,
    }
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for n in range(size)
] + [
    {"doc_id": doc_id, "text": text, "lang": None, "source": "odd", "n_chars": None}
    for doc_id, text in EDGE_CASE_DOCUMENTS
]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc: dict) -> str:
    return digest(
        *(
            "-" if doc[name] is None else f"{len(str(doc[name]).encode())}:{doc[name]}"
            for name in FIELDS
        )
    )


def build_reference_levels(leaves: list[str], arity: int) -> list[list[str]]:
    levels = [leaves]
    while len(nodes := levels[-1]) > 1:
        levels.append(
            [
                digest(*nodes[start : start + arity])
                for start in range(0, len(nodes), arity)
            ]
        )
    return levels


def build_reference_proof(
    levels: list[list[str]], index: int, arity: int
) -> list[tuple]:
    proof = []
    for nodes in levels[:-1]:
        start = index - index % arity
        proof.append((nodes[start:index], nodes[index + 1 : start + arity]))
        index //= arity
    return proof


def fold(node: str, proof: list[tuple]) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(*left_siblings, node, *right_siblings)
    return node


def build_reference_manifest(docs: list[dict], arity: int) -> tuple[str, list[tuple]]:
    """Return the root hash and a (document, leaf hash, subroot, inclusion proof) tuple for each document."""
    sources = sorted(
        {doc["source"] for doc in docs},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_docs = sorted(
        docs,
        key=lambda doc: (doc["doc_id"] is not None, doc["doc_id"] or 0, leaf_of(doc)),
    )
    docs_by_source = [
        [doc for doc in sorted_docs if doc["source"] == source] for source in sources
    ]
    trees = [
        build_reference_levels(list(map(leaf_of, source_docs)), arity)
        for source_docs in docs_by_source
    ]
    top_tree = build_reference_levels([tree[-1][0] for tree in trees], arity)
    return top_tree[-1][0], [
        (
            doc,
            tree[0][index],
            tree[-1][0],
            build_reference_proof(tree, index, arity)
            + build_reference_proof(top_tree, source_index, arity),
        )
        for source_index, tree in enumerate(trees)
        for index, doc in enumerate(docs_by_source[source_index])
    ]


def table(spark, docs: list[dict]):
    df = spark.createDataFrame(docs, SCHEMAS["documents"]).coalesce(3)
    return with_conflicting_columns(
        df, "tree", "leaf", "position", "index", "proof", "id", "given"
    )


@pytest.fixture(scope="module", params=[2, 3])
def manifest(request, spark, tmp_path_factory):
    """Build and reload a manifest with at most nine nodes per block, so larger sources need three build stages."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merkle_log, "_BLOCK_NODES", 9)
        manifest_dir = str(tmp_path_factory.mktemp("manifest"))
        build_manifest(table(spark, DOCS), manifest_dir, arity=request.param)
        with pytest.raises(ValueError, match="already holds"):
            build_manifest(table(spark, DOCS), manifest_dir)
        yield load_manifest(spark, manifest_dir)


def test_root_and_proofs_match_reference_trees(manifest):
    root, expected = build_reference_manifest(DOCS, manifest.arity)
    actual = [
        (row.doc_id, row.leaf, row.subroot, list(map(tuple, row.proof)))
        for row in manifest.proofs().collect()
    ]
    assert manifest.root == root
    assert sort_rows(actual) == sort_rows(
        (doc["doc_id"], *rest) for doc, *rest in expected
    )


def test_log_stores_each_tree_in_postorder_without_gaps(manifest):
    def traverse(levels: list[list[str]], level: int, index: int) -> list[str]:
        children = (
            range(len(levels[level - 1]))[index * manifest.arity :][: manifest.arity]
            if level
            else ()
        )
        return [
            node for child in children for node in traverse(levels, level - 1, child)
        ] + [levels[level][index]]

    logs = manifest.log.toPandas().sort_values("position").groupby("tree")
    assert len(logs) == len(SOURCE_SIZES) + 2
    for _, log in logs:
        levels = build_reference_levels(
            log.digest[log.level == 0].tolist(), manifest.arity
        )
        assert log.position.tolist() == list(range(len(log)))
        assert log.digest.tolist() == traverse(levels, len(levels) - 1, 0)


def test_only_modified_and_unknown_documents_fail_verification(spark, manifest):
    changes = [
        {"text": "é 0 "},
        {"lang": None},
        {"source": "b"},
        {"n_chars": 5},
        {"doc_id": 77},
    ]
    modified = [doc | change for doc, change in zip(DOCS, changes, strict=False)]
    docs_df = table(spark, [*modified, *DOCS[6:], DOCS[6]])
    results = manifest.verify(docs_df).collect()
    failed = {row.doc_id: row for row in results if not row.verified}
    assert len(results) == len(DOCS) and failed.keys() == {
        doc["doc_id"] for doc in modified
    }
    assert (failed[77].leaf, failed[77].proof, failed[77].folded_root) == (
        None,
        None,
        None,
    )
    assert failed[0].leaf == leaf_of(DOCS[0]) and failed[0].folded_root == fold(
        leaf_of(modified[0]), failed[0].proof
    )
    assert collect_sorted_tuples(manifest.missing(docs_df), "doc_id") == sort_rows(
        (doc["doc_id"],) for doc in DOCS[:6]
    )


def test_root_is_none_for_empty_corpus_and_leaf_hash_for_single_document(spark):
    empty, single_doc = (build_manifest(table(spark, DOCS[:count])) for count in (0, 1))
    assert empty.root is None and collect_sorted_tuples(
        empty.verify(table(spark, DOCS[:1])), "verified"
    ) == [(False,)]
    assert single_doc.root == leaf_of(DOCS[0])
    assert collect_sorted_tuples(
        single_doc.verify(table(spark, DOCS[:1])), "proof", "verified"
    ) == [([], True)]
