import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislecast.llm.components import connected_components
from aislecast.llm.incidence import overlap_counts
from aislecast.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_prefix_bounds,
)
from aislecast.llm.staging import stage
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    split_into_words,
)


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (n, replace_random_words(generate_text(1, 150), n, n % 4))
        for n in range(100, 220)
    ),
    *(
        (n, replace_random_words(generate_text(n // 3, 20 + n // 3), n, n % 3))
        for n in range(300, 450)
    ),
    *(
        (n, f"{generate_text(2, 90)} {generate_text(n, n % 25)}")
        for n in range(500, 560)
    ),
    *(
        (600 + n * 7 % 30, make_numbered_text(1000 + 4 * n, 1100 + 4 * n))
        for n in range(30)
    ),
    *[
        (1, make_numbered_text(0, 12)),
        (2, make_numbered_text(0, 11).upper()),
        (3, make_numbered_text(20, 31)),
        (4, make_numbered_text(20, 30)),
    ],
    *[
        (5, "a b"),
        (6, "A\n\tb"),
        (7, "a b c"),
        (8, "é"),
        (9, "É"),
        (10, replace_random_words(generate_text(9006, 60_000), 1, 500)),
    ],
]


def brute_force(rows: list[tuple], width: int, threshold: float) -> list[tuple]:
    tokenized = [split_into_words(text, lower=True) for _, text in rows]
    shingles = [
        {
            tuple(w[i : i + width])
            for i in range(max(len(w) - width + 1, min(len(w), 1)))
        }
        for w in tokenized
    ]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        zip(
            [row[0] for row in rows],
            map(len, shingles),
            component_ids,
            degrees,
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(3, 0.9, 16), (5, 0.8, 2048), (1, 0.3, 64)]
)
def test_matches_brute_force(spark, width, threshold, block_rows):
    docs_df = documents(spark, ROWS, "identity", "size", "node")
    result_df = find_near_duplicates(
        docs_df, width=width, threshold=threshold, block_rows=block_rows
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force(ROWS, width, threshold)


def test_dedup_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (3, replace_random_words(text, 0, 1)),
        (3, generate_text(2, 50)),
        (4, None),
        (5, ""),
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(documents(spark, rows))
    ) == sort_rows([rows[1], *rows[4:]])


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@given(
    st.permutations(range(130)),
    st.integers(1, 100),
    st.integers(0, 15),
    st.integers(0, 15),
)
def test_similar_sets_meet_minimum_prefix_overlap(permutation, overlap, only_a, only_b):
    a = permutation[: only_a + overlap]
    b = permutation[only_a : only_a + overlap + only_b]
    threshold = Fraction(overlap, overlap + only_a + only_b)
    (prefix_len_a, min_overlap_a), (prefix_len_b, min_overlap_b) = (
        compute_prefix_bounds(len(a), threshold),
        compute_prefix_bounds(len(b), threshold),
    )
    assert len(set(sorted(a)[:prefix_len_a]) & set(sorted(b)[:prefix_len_b])) >= max(
        min_overlap_a, min_overlap_b
    )
    assert min(prefix_len_a - only_a, prefix_len_b - only_b) >= max(
        min_overlap_a, min_overlap_b
    )


def test_overlap_counts_with_dense_and_sparse_columns():
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(20), 10), *rng.sample(range(20, 3000), 40)}
        for _ in range(260)
    ]
    rows = [np.array(sorted(items), np.uint64) for items in sets]
    assert overlap_counts(rows[:100], rows[100:]).tolist() == [
        [len(a & b) for b in sets[100:]] for a in sets[:100]
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(path), *((200, n) for n in range(100, 120)), (300, 300)]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, other long"), stage
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 120), 200], 100
    )
