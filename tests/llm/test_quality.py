import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from aislecast.llm.learning import sample_labelled_documents
from aislecast.llm.monotone_trees import fit_forest
from aislecast.llm.quality import count_text, fit_quality_model, score_quality
from aislecast.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    split_into_words,
)

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(text: str | None) -> tuple[int, ...]:
    words = split_into_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    dup_lines = sum(
        bool(split_into_words(line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        dup_lines,
        len(repeated_positions),
    )


@given(
    st.text("aAé😀#|   \n\n\r\x0b", max_size=60)
    | st.lists(st.sampled_from("ab"), max_size=40).map(" ".join)
)
def test_counts_match_brute_force(text):
    counts = count_text(text.encode())
    assert tuple(getattr(counts, name) for name in BASE) == brute_force(text)


def test_vectorized_predictions_match_recursive_tree_traversal():
    rows = np.random.default_rng(0).random((300, 3))
    forest = fit_forest(
        rows,
        1.0 * (rows[:, 0] > rows[:, 1] ** 2),
        [1, -1, 0],
        trees=5,
        depth=3,
        learning_rate=0.3,
    )

    def get_leaf_value(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(row, tree, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [
            forest.base + sum(get_leaf_value(row, tree) for tree in range(5))
            for row in rows
        ]
    )
    assert np.allclose(forest.predict(rows), 1 / (1 + np.exp(-margins)))


def test_monotonic_constraints_hold_on_non_monotonic_labels():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 3))
    labels = (
        np.sin(9 * rows).sum(axis=1) + 2 * rows[:, 0] - 2 * rows[:, 1] > 0
    ).astype(float)
    unconstrained, constrained = (
        fit_forest(rows, labels, constraints, trees=40, depth=4, learning_rate=0.3)
        for constraints in ([0] * 3, [1, -1, 0])
    )

    def compute_prediction_deltas(forest, feature: int) -> np.ndarray:
        sweeps = [
            np.where(np.arange(3) == feature, value, rows[:100])
            for value in np.linspace(0, 1, 80)
        ]
        return np.diff([forest.predict(sweep) for sweep in sweeps], axis=0)

    assert np.mean((unconstrained.predict(rows) > 0.5) == labels) > 0.95
    assert (
        compute_prediction_deltas(unconstrained, 0).min()
        < 0
        < compute_prediction_deltas(unconstrained, 1).max()
    )
    assert (
        compute_prediction_deltas(constrained, 0).min()
        >= 0
        >= compute_prediction_deltas(constrained, 1).max()
    )
    assert (
        compute_prediction_deltas(constrained, 0).max() > 0
        and compute_prediction_deltas(constrained, 2).min()
        < 0
        < compute_prediction_deltas(constrained, 2).max()
    )


def test_held_out_accuracy(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("doc_id % 3 != 1"))
    scored_df = (
        score_quality(docs, model)
        .join(labels.filter("doc_id % 3 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    keep_rates = dict(
        scored_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_edge_cases_and_rule_thresholds_without_labels(spark):
    repeated_phrase = "a b c d e x a b c d e "
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text(1, 9)),
        (2, generate_text(2, 10)),
        (3, repeated_phrase + generate_text(3, 39)),
        (4, repeated_phrase + generate_text(4, 38)),
    ]
    docs = documents(spark, rows, "kept", "N_WORDS", "found", "label")
    scored_df = score_quality(
        docs, fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    )
    counts = [(doc_id, *brute_force(text)) for doc_id, text in rows]
    expected = [(*row, row[1] >= 10 and 5 * row[5] <= row[1]) for row in counts]
    assert collect_sorted_tuples(scored_df, "doc_id", *BASE, "kept") == sort_rows(
        expected
    )
    assert [row[-1] for row in expected[-4:]] == [False, True, True, False]


def test_sample_respects_size_limit_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")], "label"
    )
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 1)], LABELS_SCHEMA
    )
    assert collect_sorted_tuples(
        sample_labelled_documents(docs, labels, "quality", 10)
    ) == [(1, True, "a"), (2, False, "")]
    assert sample_labelled_documents(docs, labels, "quality", 1).count() == 1


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        score_quality(
            docs,
            fit_quality_model(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)),
        ).collect()
        == []
    )
