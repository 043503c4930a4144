"""Detect consecutively repeated word sequences, which are common in spam and degenerate generated text.

A *run* is a maximal repetition: a span of words that cannot be extended without breaking its smallest period. By the
runs theorem (Bannai et al., 2017), every run contains a period that is the longest Lyndon word starting at its
position, under either the word ordering or its reverse. Each position therefore yields two candidates, and each is
extended in constant time: forwards with the text's suffix tree, and backwards with that of the reversed text. There is
no limit on the period length.

Documents are processed independently, so there is no shuffle. A task keeps one document's suffix trees in memory at
a time, about 400 bytes per word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.llm.rows import text_bytes, unwrap_rows, wrap_rows
from aislecast.llm.suffix_tree import SuffixTree
from aislecast.session import ship_package

type Run = tuple[int, int, int]

_RUNS_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
)
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed binary"
)


def find_runs(
    docs: DataFrame, *, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add each document's ``runs`` and its ``collapsed`` text, in which every run is reduced to its first period.

    A run must have at least ``min_length`` words and ``min_repeats`` full periods. Words are split on ASCII whitespace
    and compared exactly. ``runs`` lists the ``start``, ``length`` and ``period`` of each run in words, sorted by start
    and then period; runs may overlap or nest. A word is dropped if it falls after the first period of any run
    containing it, and ``collapsed`` joins the remaining words with single spaces.

    Text is never truncated. Null, empty or whitespace-only text has no runs and collapses to ''. Returns one row per
    input row, including duplicates, and no rows for empty input. Existing ``runs`` and ``collapsed`` columns are
    overwritten; other columns pass through unchanged, including nulls.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    ship_package(docs.sparkSession)

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_and_collapse_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, collapsed = [], []
            for text in texts:
                words = text.as_py().split()
                runs.append(find_word_runs(words, min_length, min_repeats))
                collapsed.append(b" ".join(collapse_runs(words, runs[-1])))
            columns = pa.array(runs, _RUNS_TYPE), pa.array(collapsed, pa.binary())
            yield pa.StructArray.from_arrays(columns, ["runs", "collapsed"])

    runs_df = wrap_rows(docs, found=find_and_collapse_runs(text_bytes()))
    return unwrap_rows(
        runs_df.selectExpr("row", "found.runs", "string(found.collapsed) AS collapsed"),
        "runs",
        "collapsed",
    )


def find_word_runs(words: list[bytes], min_length: int, min_repeats: int) -> list[Run]:
    """Return the (start, length, period) of each run, sorted by start and then period."""
    word_to_id = dict(zip(words, range(len(words)), strict=True))
    word_ids = [word_to_id[word] for word in words]
    forward_tree = SuffixTree(word_ids)
    roots = np.tile(np.arange(len(words)), 2)
    periods = _lyndon_ends(forward_tree.ranks) - roots
    ends = roots + periods + forward_tree.common_lengths(roots, roots + periods)
    required_lengths = np.maximum(min_length, min_repeats * periods)

    # A run's first Lyndon root starts within its first period, so backward extension adds less than one period.
    # Prune candidates that would still be too short. This also drops roots that extend to the end of the text.
    is_candidate = ends - roots + periods > required_lengths
    if not is_candidate.any():
        return []
    roots, periods, ends, required_lengths = (
        values[is_candidate] for values in (roots, periods, ends, required_lengths)
    )
    reversed_roots = len(words) - roots
    backward_lengths = SuffixTree(word_ids[::-1]).common_lengths(
        reversed_roots, reversed_roots - periods
    )
    starts = roots - backward_lengths
    runs = np.column_stack([starts, ends - starts, periods])[
        (backward_lengths < periods) & (ends - starts >= required_lengths)
    ]
    return sorted(set(map(tuple, runs.tolist())), key=lambda run: (run[0], run[2]))


def collapse_runs(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """Return ``words`` with everything after the first period of each run removed."""
    kept_words, cursor = [], 0
    for drop_start, drop_end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        kept_words += words[cursor:drop_start]
        cursor = max(cursor, drop_end)
    return kept_words + words[cursor:]


def _lyndon_ends(ranks: list[int]) -> np.ndarray:
    """Return the end of the longest Lyndon word at each position, for the word ordering and then for its reverse.

    The word ends at the next smaller or next greater suffix, respectively. If there is no greater suffix, the end of
    the text is used as a sentinel; the resulting candidate never produces a run.
    """
    text_end = len(ranks) - 1
    next_smaller = [text_end] * text_end
    next_greater = [text_end] * text_end
    for position in range(text_end - 1, -1, -1):
        rank = ranks[position]
        next_position = position + 1
        if ranks[next_position] > rank:
            next_greater[position] = next_position
            while ranks[next_position] > rank:
                next_position = next_smaller[next_position]
            next_smaller[position] = next_position
        else:
            next_smaller[position] = next_position
            while next_position < text_end and ranks[next_position] < rank:
                next_position = next_greater[next_position]
            next_greater[position] = next_position
    return np.array(next_smaller + next_greater, np.int64)
