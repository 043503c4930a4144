import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from aislecast.llm.bin_plan import best_fit, fix_dominant_bins, plan_bins
from aislecast.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from aislecast.llm.tokenizer import load_encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

CAPACITY = 30


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def length_histogram(lengths: list[int]) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def expand_bins(plan) -> list[list[int]]:
    return [
        [length for length, count in contents for _ in range(count)]
        for num_bins, contents in plan
        for _ in range(num_bins)
    ]


@cache
def fewest_bins(lengths: tuple[int, ...], room: int = 0) -> int:
    choices = [
        (length, lengths[:i] + lengths[i + 1 :]) for i, length in enumerate(lengths)
    ]
    costs = [
        (n > room) + fewest_bins(remaining, (CAPACITY if n > room else room) - n)
        for n, remaining in choices
    ]
    return min(costs, default=0)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 15), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remainder = fix_dominant_bins(length_histogram(lengths))
    remaining_lengths = tuple(np.repeat(np.arange(CAPACITY + 1), remainder).tolist())
    assert len(expand_bins(fixed_bins)) + fewest_bins(remaining_lengths) == fewest_bins(
        tuple(sorted(lengths))
    )


@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_plan_packs_all_items_and_best_fit_matches_reference(lengths):
    bins = expand_bins(plan_bins(length_histogram(lengths)))
    assert Counter(length for contents in bins for length in contents) == Counter(
        lengths
    )
    assert all(sum(contents) <= CAPACITY for contents in bins)
    loads = []
    for length in sorted(lengths, reverse=True):
        loads.append(0)
        loads[
            loads.index(max(load for load in loads if load + length <= CAPACITY))
        ] += length
    assert sorted(map(sum, expand_bins(best_fit(length_histogram(lengths))))) == sorted(
        filter(None, loads)
    )


def test_dominant_bins_of_up_to_three_items_are_fixed_at_large_counts():
    fixed_bins, remainder = fix_dominant_bins(
        length_histogram([29, 20, 10, 16, 8, 6]) * 10**12
    )
    assert expand_bins((1, contents) for _, contents in fixed_bins) == [
        [29],
        [20, 10],
        [16, 8, 6],
    ]
    assert {num_bins for num_bins, _ in fixed_bins} == {10**12} and not remainder.any()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_ids_match_reference_tokenizer(name):
    encode = load_encoder(tokenizer_file(name).read_text())
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.text(max_size=5)
            | st.sampled_from([" ", "\n", "'s", "<|endoftext|>", "the", "aaaa", "12"])
        )
    )
    def assert_ids_match(parts):
        text = "".join(parts)
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_ids_match()


@pytest.mark.parametrize(
    "added",
    [
        [],
        ["<|end"],
        [AddedToken("<mask>", lstrip=True)],
        [AddedToken("part", single_word=True)],
    ],
    ids=str,
)
def test_special_token_in_text_encodes_to_its_id(added):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    text = "first part <|endoftext|> second parts <mask> <|end"
    tokenizer.add_special_tokens(added)
    ids = load_encoder(tokenizer.to_str())(text).tolist()
    assert 50256 in ids and ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_encodes_very_long_whitespace_run():
    assert (
        len(load_encoder(tokenizer_file().read_text())(" " * 1_100_000 + "a"))
        == 1_100_000
    )


def test_packed_sequences_preserve_all_document_tokens(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, " a" * 63),
        (2, " a" * 64),
        (3, " a" * 127),
        *((n, generate_text(n, n)) for n in range(4, 90)),
    ]
    tokenizer, expected = Tokenizer.from_file(str(tokenizer_file())), []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % 64 or 64, len(ids), 64)]
        expected += [
            (doc_id, n, starts[n], len(piece), piece.tobytes())
            for n, piece in enumerate(np.split(ids, starts[1:]))
        ]
    pieces_df = split_into_pieces(
        documents(spark, rows, "ids", "length"),
        str(tokenizer_file()),
        end_id=0,
        capacity=64,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "position", "row"), capacity=64
    )
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)

    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )
    total_tokens = sum(piece[3] for piece in expected)
    assert (
        sum(map(len, sequences.values())) == 4 * total_tokens
        and max(map(len, sequences.values())) == 4 * 64
    )
    assert len(sequences) <= total_tokens / 64 + 4


def test_empty_table_and_oversized_pieces(spark):
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, []), str(tokenizer_file()), end_id=0)
    )
    assert packed_df.count() == assemble_sequences(packed_df).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame([(9,), (None,), (8,)], "length long"), capacity=8
        )
