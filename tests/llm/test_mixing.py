import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislecast.llm.mixing import mix_sources, pivotal_round, explode_copies
from aislecast.llm.queries import build_cyclic_weights
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_tuples,
    with_conflicting_columns,
    split_into_words,
)

SCHEMA = "doc_id long, text string, source string"


@given(
    st.lists(
        st.tuples(
            st.integers(0, 50), st.integers(0, 50), st.floats(0, 1, exclude_max=True)
        ),
        min_size=1,
    )
)
def test_pivotal_round_preserves_sum_and_leaves_at_most_one_fractional_item(items):
    masses = [min(item[:2]) for item in items]
    capacities = [max(item[:2]) for item in items]
    rounded = list(
        zip(
            pivotal_round(masses, capacities, [item[2] for item in items]),
            capacities,
            strict=True,
        )
    )
    assert sum(mass for mass, _ in rounded) == sum(masses)
    assert all(0 <= mass <= capacity for mass, capacity in rounded)
    assert sum(0 < mass < capacity for mass, capacity in rounded) <= 1


def test_pivotal_round_is_unbiased():
    masses = [1, 30, 8, 3, 12]
    capacities = [10, 40, 9, 30, 20]
    rng = random.Random(0)
    samples = [
        pivotal_round(masses, capacities, [rng.random() for _ in masses])
        for _ in range(20_000)
    ]
    assert np.mean(samples, axis=0) == pytest.approx(masses, abs=0.35)


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"B": 900, "a": 10, "é": 89, "😀": 0, None: 1}
    docs_df = spark.createDataFrame(
        [(1, "w " * size, source) for source, size in sizes.items()], SCHEMA
    )
    weights_df = build_cyclic_weights(docs_df)
    assert dict(weights_df.collect()) == {"B": 1, "a": 2, "é": 3, "😀": 1, None: 2}
    targets = dict(
        mix_sources(docs_df, weights_df).select("source", "target").collect()
    )
    assert targets == pytest.approx({"B": 700, "a": 30, "é": 267, "😀": 0, None: 3})


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rows = [
        (n, "w " * (1 + n % 23), ("hot", "hot", "b", None)[n % 4]) for n in range(1500)
    ]
    rows += (
        [(*row, "odd") for row in EDGE_CASE_DOCUMENTS]
        + [(7, "same row", "b")] * 200
        + [(8, "x", "unweighted")]
    )
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "size", "leaf", "row"
    )
    weights_df = spark.createDataFrame(
        [("hot", 2), ("b", 1), (None, 1), ("odd", 9)], "source string, weight int"
    )
    mixed_df = mix_sources(docs_df, weights_df, node_rows=8)
    by_source = defaultdict(list)
    for row in mixed_df.collect():
        assert row.size == len(split_into_words(row.text)) and row.leaf == "extra"
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
        by_source[row.source].append(row)
    assert (
        sum(map(len, by_source.values())) == len(rows)
        and by_source["unweighted"][0].copies == 0
    )
    for source_rows in by_source.values():
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 0.01
        )
    assert collect_sorted_tuples(
        mix_sources(docs_df.repartition(5), weights_df, node_rows=8)
    ) == collect_sorted_tuples(mixed_df)
    assert explode_copies(mixed_df).count() == sum(
        row.copies for source_rows in by_source.values() for row in source_rows
    )


def test_explode_copies_writes_index_to_custom_column(spark):
    mixed_df = spark.createDataFrame(
        [(2, "a"), (2, "a"), (0, "b"), (None, "c"), (1, None)],
        "copies int, copy string",
    )
    assert collect_sorted_tuples(explode_copies(mixed_df, "n"), "copy", "n") == [
        ("a", 0),
        ("a", 0),
        ("a", 1),
        ("a", 1),
        (None, 0),
    ]


def test_empty_table(spark):
    docs_df = spark.createDataFrame([], SCHEMA)
    mixed_df = mix_sources(docs_df, build_cyclic_weights(docs_df))
    assert mixed_df.count() == explode_copies(mixed_df).count() == 0
