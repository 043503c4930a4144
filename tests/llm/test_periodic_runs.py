"""Test periodic run detection and the suffix tree against brute-force reference implementations."""

from fractions import Fraction
from hashlib import sha256
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislecast.llm.periodic_runs import collapse_runs, find_runs, find_word_runs
from aislecast.llm.queries import run_summary
from aislecast.llm.suffix_tree import SuffixTree
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    split_into_words,
)
from tests.support import physical_plan


def reference_runs(
    words: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Find runs by brute force, trying periods in ascending order so each span keeps its smallest period."""
    word_ids, periods = {}, {}
    symbols = np.array(
        [word_ids.setdefault(word, len(word_ids)) for word in words], np.int32
    )
    for period in range(1, len(words) // min_repeats + 1):
        is_repeat = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        spans = np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2) + [
            0,
            period,
        ]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_length, min_repeats * period)
        ].tolist():
            periods.setdefault((start, end - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_retained_words(words: list, runs: list[tuple]) -> list:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_positions]


def reference_summary(words: list[str]) -> tuple:
    runs = reference_runs(words)
    best_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    hash_inputs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), " ".join(reference_retained_words(words, runs))
    best_run_stats = (
        (*best_run, 1000 * best_run[1] // best_run[2]) if best_run else (None,) * 4
    )
    return (
        len(runs),
        *best_run_stats,
        *(sha256(text.encode()).hexdigest() for text in hash_inputs),
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_suffix_tree_ranks_and_common_prefix_lengths_match_brute_force(symbols):
    tree = SuffixTree(symbols)
    positions = range(len(symbols) + 1)
    pairs = list(combinations(positions, 2))
    assert sorted(positions, key=tree.ranks.__getitem__) == sorted(
        positions, key=lambda i: symbols[i:]
    )
    prefix_lengths = [
        len(commonprefix([symbols[first:], symbols[second:]]))
        for first, second in pairs
    ]
    assert tree.common_lengths(*np.array(pairs).T).tolist() == prefix_lengths


def test_runs_match_reference_for_all_short_binary_texts():
    for words in (
        list(words) for length in range(12) for words in product("ab", repeat=length)
    ):
        assert find_word_runs(words, 2, 2) == reference_runs(words, 2, 2)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.text("abc", max_size=9), st.integers(1, 9))),
    st.integers(1, 30),
    st.integers(2, 4),
)
def test_overlapping_and_nested_runs(segments, min_length, min_repeats):
    words = list(
        "".join(pattern * repeats for pattern, repeats in segments) * min_repeats
    )
    runs = find_word_runs(words, min_length, min_repeats)
    assert runs == reference_runs(words, min_length, min_repeats)
    assert collapse_runs(words, runs) == reference_retained_words(words, runs)


def test_run_summary_matches_reference_on_edge_cases_and_long_documents(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "go " * 23),
        (2, "Go " + "go\t" * 24),
        (3, "a b c d e f g h i " * 2 + "a b c d e f g h"),
        (4, ("x " * 30 + "y z " * 30 + "end\n") * 3),
        (5, generate_text(5, 300) + f" {generate_text(6, 2500)}" * 3),
        (6, "on " * 20_000),
    ]
    actual = collect_sorted_tuples(
        run_summary(documents(spark, rows, "runs", "best", "row"))
    )
    assert actual == sort_rows(
        (doc_id, *reference_summary(split_into_words(text))) for doc_id, text in rows
    )
    stats_by_id = {row[0]: row[1:6] for row in actual}
    assert stats_by_id[1] == stats_by_id[3] == (0, None, None, None, None)
    assert (stats_by_id[2], stats_by_id[4], stats_by_id[5][3]) == (
        (1, 1, 24, 1, 24_000),
        (7, 0, 30, 1, 30_000),
        2500,
    )


def test_find_runs_replaces_conflicting_columns_without_shuffle(spark):
    docs = documents(
        spark, [(1, "só\n la la la  la di"), (None, None)], "runs", "collapsed", "found"
    )
    runs_df = find_runs(docs, min_length=4)
    assert runs_df.columns == ["doc_id", "text", "found", "runs", "collapsed"]
    assert [(row.runs, row.collapsed) for row in runs_df.collect()] == [
        ([(1, 4, 1)], "só la di"),
        ([], ""),
    ]
    assert (
        "Exchange" not in physical_plan(runs_df)
        and find_runs(docs.limit(0)).collect() == []
    )
    assert physical_plan(run_summary(docs)).count("ArrowEvalPython") == 1
    with pytest.raises(ValueError, match="at least twice"):
        find_runs(docs, min_repeats=1)
