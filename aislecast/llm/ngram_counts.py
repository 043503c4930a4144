"""Compute, for every token in a corpus, the training counts of the n-grams ending at that token.

Documents are stored in blocks of a few megabytes of words. Each block sends its distinct n-gram hashes and local counts
to reducers. A reducer (the ``adder`` column) owns one shard of the hash range for a bounded group of requesters (the
``asker`` column). It sums their counts and forwards them up a reduction tree until one group remains and the sums are
global totals. These are propagated back down in request order. Each reducer's fan-in is bounded regardless of n-gram
skew or corpus size, and the full vocabulary is never held in one place.

N-grams are shuffled as packed arrays rather than individual rows, and the hash range is processed in several waves, so
that only one wave's requests are on disk at a time.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from aislecast.llm.arrays import (
    combine_hashes,
    pack_binary,
    run_lengths,
    run_starts,
    unpack_binary,
    word_hashes,
)
from aislecast.llm.rows import doc_id, text_bytes
from aislecast.llm.staging import Keep, scratch

MAX_ORDER = 3
# The end-of-text token is whitespace, so it cannot collide with a word.
_END_TOKEN = b"\n"
_ORDER_BITS = np.uint64(MAX_ORDER)
_OVERFLOW_SENTINEL = 255
_REQUEST_SCHEMA = "adder long, asker long, ngrams binary, small binary, large binary"
_RESPONSE_SCHEMA = "adder long, asker long, new_words long, small binary, large binary"


@dataclass(frozen=True)
class Totals:
    """The document count, token count and vocabulary size of the training set."""

    documents: int
    tokens: int
    vocabulary: int


class Block:
    """A decoded block and its n-grams. Per-token arrays have one row per n-gram order, in ascending order.

    If ``hashes`` is given, only n-grams in that range are included, and the block can only be used to request counts.
    """

    def __init__(
        self, row: pa.Table | pa.RecordBatch, order: int, hashes: range | None = None
    ):
        self.doc_ids = row["doc_ids"][0].values
        self.is_training = row["is_training"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.token_docs = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths
        )
        byte_planes = pa.decompress(
            row["words"][0].as_buffer(), 4 * len(self.token_docs), "zstd"
        )
        word_ids = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<u4")
            .ravel()
        )
        keys = self._keys(
            unpack_binary(row["vocabulary"], np.uint64)[0][word_ids], order
        )
        # Sorting hashes with their position packed into the low bits is several times faster than argsort. If two
        # n-grams collide in the high bits, one may be requested twice, which does not affect the totals.
        position_mask = np.uint64((1 << len(keys).bit_length()) - 1)
        if hashes is None:
            sort_keys = keys & ~position_mask
            sort_keys |= np.arange(len(keys), dtype=np.uint64)
        else:
            positions = np.flatnonzero((keys >= hashes[0]) & (keys <= hashes[-1]))
            sort_keys = keys[positions] & ~position_mask | positions.view(np.uint64)
        sort_keys.sort()
        self._order = np.bitwise_and(sort_keys, position_mask, out=sort_keys).view(
            np.int64
        )
        keys = keys[self._order]
        self._is_distinct = run_starts(keys)
        self._shape = (order, len(word_ids))
        self.ngrams = keys[self._is_distinct]

    def training_counts(self) -> np.ndarray:
        """Count the occurrences of each of ``ngrams`` in this block's training documents."""
        training_mask = self._in_sorted_order(self.is_training[self.token_docs])
        return np.add.reduceat(
            training_mask, np.flatnonzero(self._is_distinct), dtype=np.uint32
        )

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Map values aligned with ``ngrams`` to the tokens at which those n-grams end."""
        return self._in_text_order(
            values[np.cumsum(self._is_distinct, dtype=np.int32) - 1]
        )

    def own_counts(self) -> np.ndarray:
        """Count the occurrences of each token's n-grams within its own document."""
        return self._in_text_order(
            run_lengths(
                self._is_distinct | run_starts(self._in_sorted_order(self.token_docs))
            )
        )

    def previous(self, values: np.ndarray, at_start: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``at_start`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = at_start
        return shifted

    def _keys(self, tokens: np.ndarray, order: int) -> np.ndarray:
        keys = np.empty((order, len(tokens)), np.uint64)
        keys[0] = tokens
        for length in range(1, order):
            keys[length] = combine_hashes(
                self.previous(keys[length - 1], at_start=length), tokens
            )
        keys &= ~_ORDER_BITS
        keys |= np.arange(1, order + 1, dtype=np.uint64)[:, None]
        return keys.ravel()

    def _in_sorted_order(self, token_values: np.ndarray) -> np.ndarray:
        return np.tile(token_values, self._shape[0])[self._order]

    def _in_text_order(self, sorted_values: np.ndarray) -> np.ndarray:
        values = np.empty_like(sorted_values)
        values[self._order] = sorted_values
        return values.reshape(self._shape)


@dataclass(frozen=True)
class CountedCorpus:
    """The stored blocks of a corpus and the reducers' responses to their count requests."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    totals: Totals

    def map_blocks(
        self, func: Callable[[Block, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply a function to each block and the training counts of its tokens' n-grams."""
        order = self.order

        def apply_to_block(row: pa.Table, answers: pa.Table) -> pa.Table:
            block = Block(row, order)
            return func(
                block, block.per_token(_decode_counts(answers.sort_by("adder")))
            )

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("asker"))
            .applyInArrow(apply_to_block, schema)
        )


@dataclass(frozen=True)
class _ReducerLevel:
    """One level of the reduction tree, serving ``groups`` requester groups. Reducer ids are ``group << 32 | shard``."""

    groups: int
    shards: int

    def requests(
        self, asker: int, ticket: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Partition a requester's sorted n-grams into one row per reducer in the group selected by ``ticket``."""
        shard_ids = (ngrams >> np.uint64(32)).view(np.int64) * self.shards >> 32
        starts = np.flatnonzero(run_starts(shard_ids))
        offsets = np.append(starts, len(shard_ids))
        header = {
            "adder": (ticket % self.groups << 32) | shard_ids[starts],
            "asker": np.full(len(starts), asker),
        }
        return pa.record_batch(
            header
            | {"ngrams": pack_binary(ngrams, offsets)}
            | _encode_counts(counts, offsets)
        )


def count_ngrams(
    docs: DataFrame,
    is_training: Column,
    order: int,
    keep: Keep,
    *,
    shard_ngrams: int,
    waves: int,
    fan_in: int,
) -> CountedCorpus:
    """Count n-grams up to ``order``. A reducer gets about ``shard_ngrams`` n-grams from about ``fan_in`` requesters."""
    if not 1 <= order <= MAX_ORDER or fan_in < 2:
        raise ValueError(
            f"the order must be from 1 to {MAX_ORDER}, and the fan-in at least 2"
        )
    is_training = F.coalesce(is_training, F.lit(False)).alias("is_training")
    blocks = keep(
        docs.select(doc_id(), is_training, text_bytes().alias("text")).mapInArrow(
            _make_blocks,
            "block long, doc_ids array<long>, is_training array<boolean>, lengths array<long>, "
            "vocabulary binary, words binary",
        )
    )
    sizes = blocks.select(F.inline(F.arrays_zip("is_training", "lengths")))
    sizes = sizes.selectExpr(
        "sum(lengths)",
        "count_if(is_training)",
        "sum(lengths) FILTER (WHERE is_training)",
    )
    total_tokens, training_docs, training_tokens = (size or 0 for size in sizes.first())
    levels, groups = [], blocks.count()
    while groups > 1 or not levels:
        groups = max(math.ceil(groups / fan_in), 1)
        levels.append(
            _ReducerLevel(
                groups,
                waves
                * max(
                    math.ceil(total_tokens * order / groups / shard_ngrams / waves), 1
                ),
            )
        )

    def process_wave(wave: int) -> DataFrame:
        hashes = range(
            *(-(-(boundary << 32) // waves) << 32 for boundary in (wave, wave + 1))
        )
        with scratch(docs.sparkSession) as keep_for_wave:
            return keep(
                _serve(
                    _build_count_requests(blocks, order, hashes, levels[0]),
                    levels[1:],
                    keep_for_wave,
                )
            )

    responses = reduce(DataFrame.unionByName, map(process_wave, range(waves)))
    vocab_size = responses.agg(F.sum("new_words")).first()[0] or 0
    return CountedCorpus(
        blocks, responses, order, Totals(training_docs, training_tokens, vocab_size)
    )


def _make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one block per batch. Words are dictionary-encoded per block and split into byte planes to compress well."""
    for block_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        hashed_docs = [
            word_hashes([*text.lower().split(), _END_TOKEN])
            for text in batch["text"].to_pylist()
        ]
        word_ids, vocabulary = pd.factorize(np.concatenate(hashed_docs))
        byte_planes = word_ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
        yield pa.record_batch(
            {
                "block": [block_id],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "is_training": pa.ListArray.from_arrays(
                    [0, len(batch)], batch["is_training"]
                ),
                "lengths": [[len(doc) for doc in hashed_docs]],
                "vocabulary": [vocabulary.tobytes()],
                "words": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )


def _build_count_requests(
    blocks: DataFrame, order: int, hashes: range, level: _ReducerLevel
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = Block(row, order, hashes)
            block_id = row["block"][0].as_py()
            yield level.requests(
                block_id,
                xxh3_64_intdigest(block_id.to_bytes(8)),
                block.ngrams,
                block.training_counts(),
            )

    return blocks.mapInArrow(build_requests, _REQUEST_SCHEMA)


def _serve(
    requests: DataFrame, above: Sequence[_ReducerLevel], keep: Keep
) -> DataFrame:
    """Return a response to each request at one reducer level, recursing through the parent levels in ``above``."""
    if not above:
        return requests.groupBy("adder").applyInArrow(
            _compute_root_responses, _RESPONSE_SCHEMA
        )

    def merge_requests(received: pa.Table) -> pa.Table:
        ngrams, codes = np.unique(
            unpack_binary(received["ngrams"], np.uint64)[0], return_inverse=True
        )
        reducer_id = received["adder"][0].as_py()
        sums = np.bincount(codes, _decode_counts(received)).astype(np.int64)
        return pa.Table.from_batches(
            [above[0].requests(reducer_id, reducer_id >> 32, ngrams, sums)]
        )

    by_reducer = keep(requests).groupBy("adder")
    totals = keep(
        _serve(
            by_reducer.applyInArrow(merge_requests, _REQUEST_SCHEMA), above[1:], keep
        )
    )
    return by_reducer.cogroup(totals.groupBy("asker")).applyInArrow(
        _propagate_responses, _RESPONSE_SCHEMA
    )


def _compute_root_responses(requests: pa.Table) -> pa.Table:
    """Compute the responses of a root-level reducer, whose sums are the global totals."""
    requested_ngrams, offsets = unpack_binary(requests["ngrams"], np.uint64)
    codes, ngrams = pd.factorize(requested_ngrams)
    totals = np.bincount(codes, _decode_counts(requests)).astype(np.int64)
    return _build_responses(
        requests,
        totals[codes],
        offsets,
        np.count_nonzero(totals[ngrams & _ORDER_BITS == 1]),
    )


def _propagate_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    """Build a lower-level reducer's responses from those it received from the parent level."""
    requested_ngrams, offsets = unpack_binary(requests["ngrams"], np.uint64)
    totals = _decode_counts(answers.sort_by("adder"))[
        np.unique(requested_ngrams, return_inverse=True)[1]
    ]
    return _build_responses(
        requests, totals, offsets, answers["new_words"].to_numpy().sum()
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, offsets: np.ndarray, words: int
) -> pa.Table:
    """Build one row of totals per request. The first also carries ``words``, a count of distinct training words."""
    new_words = np.zeros(len(requests), np.int64)
    new_words[0] = words
    header = {
        "adder": requests["adder"],
        "asker": requests["asker"],
        "new_words": new_words,
    }
    return pa.table(header | _encode_counts(totals, offsets))


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode counts as one byte each, storing the few that overflow in a separate int64 array."""
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_SENTINEL)
    return {
        "small": pack_binary(
            np.minimum(counts, _OVERFLOW_SENTINEL).astype(np.uint8), offsets
        ),
        "large": pack_binary(
            counts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, offsets),
        ),
    }


def _decode_counts(rows: pa.Table) -> np.ndarray:
    counts = unpack_binary(rows["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _OVERFLOW_SENTINEL] = unpack_binary(rows["large"], np.int64)[0]
    return counts
