"""Executor-side operations for the suffix index: sample suffixes, scan sorted batches, and compare spans.

A *window* is a substring of the minimum length that counts as a duplicate. Each window selects one position, its
*minimizer*, based only on its content, so equal windows select suffixes with the same prefix (``head``). Only these
suffixes are indexed. Windows that share a minimizer position cover one *span* of text, and each window
belongs to exactly one span.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from aislecast.llm.arrays import (
    ranges,
    run_lengths,
    run_starts,
    mix_bits,
    unpack_binary,
    window_hashes,
)

MIN_WINDOW = 16
RESOLVED_BUCKET = -1
_MAX_HEAD_BYTES = 32
_GRAM_BYTES = 8
# Long texts are sampled this many windows at a time, to bound memory.
_CHUNK_SIZE = 2**18
_POSITION_MASK = np.uint64(2**32 - 1)


def sample_suffixes(docs: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of sampled suffixes: document keys, ``head``, and the span's ``digest``, ``start`` and ``end``."""
    minimizers = []
    for row_idx, text in enumerate(docs["text"].to_pylist()):
        for offset in range(0, len(text) - window + 1, _CHUNK_SIZE):
            minimizers.extend(
                _select_minimizers(
                    row_idx,
                    text[offset : offset + _CHUNK_SIZE + window - 1],
                    offset,
                    window,
                )
            )
            if len(minimizers) >= _CHUNK_SIZE // 2:
                yield _build_entry_batch(docs, minimizers)
                minimizers = []
    if minimizers:
        yield _build_entry_batch(docs, minimizers)


def scan_neighbours(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Flag matches that involve a new entry (``level_size`` 0) in a batch sorted by head and digest.

    ``is_first``: the first entry with this span. ``is_copy``: the entire span also occurs elsewhere.
    ``is_seed``: a different span has the same head, so the two may share windows. The first and last heads may
    continue in adjacent batches, so their spans are always flagged as seeds.
    """
    heads = entries["head"]
    is_new = entries["level_size"].to_numpy() == 0
    is_head_start = np.append(
        True, pc.not_equal(heads[1:], heads[:-1]).to_numpy(zero_copy_only=False)
    )
    is_first = is_head_start | run_starts(entries["digest"].to_numpy())
    head_ids = np.cumsum(is_head_start)
    span_ids = np.cumsum(is_first)
    is_copy = ((np.bincount(span_ids) > 1) & (np.bincount(span_ids, is_new) > 0))[
        span_ids
    ]
    has_shared_head = (
        (np.bincount(head_ids, is_first) > 1) & (np.bincount(head_ids, is_new) > 0)
    )[head_ids]
    is_seed = is_first & (
        has_shared_head | (head_ids == head_ids[0]) | (head_ids == head_ids[-1])
    )
    flags = {"is_first": is_first, "is_copy": is_copy, "is_seed": is_seed}
    return pa.record_batch(
        [*entries.columns, *flags.values()], names=[*entries.schema.names, *flags]
    )


def compare_windows(
    seeds: pa.RecordBatch, window: int, num_buckets: int
) -> pa.RecordBatch:
    """Find duplicate windows in the ``bytes`` of a batch of seeds sorted by ``head_hash``.

    The row whose ``bucket`` is ``RESOLVED_BUCKET`` holds the ``ranges`` of duplicate windows. The first and last heads
    may continue in adjacent batches, so each of their distinct windows is also emitted once, bucketed by
    fingerprint, for ``repeated_across_stretches``.
    """
    data, offsets = unpack_binary(seeds["bytes"], np.uint8)
    window_counts = np.diff(offsets) - window + 1
    seed_idx = np.repeat(np.arange(len(seeds)), window_counts)
    positions = ranges(offsets[:-1], window_counts)
    fingerprints = window_hashes(mix_bits(_byte_ngrams(data)), window, _GRAM_BYTES)[
        positions
    ]
    head_hashes = seeds["head_hash"].to_numpy()
    order = np.argsort(fingerprints)
    is_distinct = run_starts(fingerprints[order]) | run_starts(
        head_hashes[seed_idx[order]]
    )
    duplicates = np.sort(order[run_lengths(is_distinct) > 1])
    is_range_start = run_starts(positions[duplicates] - np.arange(len(duplicates)))
    distinct = order[is_distinct]
    unresolved = distinct[
        ((head_hashes == head_hashes[0]) | (head_hashes == head_hashes[-1]))[
            seed_idx[distinct]
        ]
    ]
    bucket_ids = (fingerprints[unresolved] >> np.uint64(32)).view(
        np.int64
    ) * num_buckets >> 32
    bucket_ids = np.concatenate(
        [np.full(is_range_start.sum(), RESOLVED_BUCKET), bucket_ids]
    )

    first_idx = np.concatenate([duplicates[is_range_start], unresolved])
    last_idx = np.concatenate([duplicates[np.roll(is_range_start, -1)], unresolved])
    shift = (seeds["start"].to_numpy() - offsets[:-1])[seed_idx[first_idx]]
    range_cols = {
        "start": (positions[first_idx] + shift).astype(np.int32),
        "end": (positions[last_idx] + shift + window).astype(np.int32),
        "fingerprint": fingerprints[first_idx].view(np.int64),
    }
    key_cols = {
        name: seeds[name].take(seed_idx[first_idx])
        for name in ("doc_id", "text_hash", "head_hash")
    }
    bucket_starts = np.flatnonzero(run_starts(bucket_ids))
    entries = pa.record_batch(key_cols | range_cols).to_struct_array()
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts],
            "ranges": pa.ListArray.from_arrays(
                [*bucket_starts, len(bucket_ids)], entries
            ),
        }
    )


def repeated_across_stretches(bucket: pa.Table) -> pa.Table:
    """Return the windows in a bucket that were emitted by more than one Arrow batch."""
    windows = pa.Table.from_struct_array(pc.list_flatten(bucket["ranges"])).sort_by(
        "fingerprint"
    )
    is_distinct = run_starts(windows["fingerprint"].to_numpy()) | run_starts(
        windows["head_hash"].to_numpy()
    )
    return windows.filter(run_lengths(is_distinct) > 1).drop_columns(
        ["head_hash", "fingerprint"]
    )


def cut_out(text: bytes, starts: list[int], ends: list[int]) -> dict:
    """Merge ranges sorted by start into maximal ``spans`` and return them with the remaining bytes as ``kept``."""
    spans, segments, max_end = [], [], 0
    for start, end in zip(starts, ends, strict=True):
        if not spans or start > max_end:
            segments.append(text[max_end:start])
            spans.append({"start": start})
        spans[-1]["end"] = max_end = max(max_end, end)
    return {"spans": spans, "kept": b"".join([*segments, text[max_end:]])}


def _byte_ngrams(data: bytes | np.ndarray) -> np.ndarray:
    """Return the 8-byte n-gram at each position as a uint64."""
    return np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=(1,)).copy()


def _select_minimizers(
    row_idx: int, text: bytes, offset: int, window: int
) -> list[tuple]:
    """Select each window's minimizer: the leftmost position with the lowest 8-byte hash where a full head fits."""
    head_len = min(_MAX_HEAD_BYTES, window // 2)
    positions = np.arange(len(text) - head_len + 1, dtype=np.uint64)
    minima = (
        mix_bits(_byte_ngrams(text)[: len(positions)]) & ~_POSITION_MASK | positions
    )
    num_candidates, covered = window - head_len + 1, 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    starts = np.flatnonzero(run_starts(minima)).tolist()
    ends = [start + window - 1 for start in [*starts[1:], len(minima)]]
    return [
        (
            row_idx,
            text[pos : pos + head_len],
            xxh3_64_intdigest(text[start:end]),
            offset + start,
            offset + end,
        )
        for pos, start, end in zip(
            (minima[starts] & _POSITION_MASK).tolist(), starts, ends, strict=True
        )
    ]


def _build_entry_batch(docs: pa.RecordBatch, minimizers: list[tuple]) -> pa.RecordBatch:
    row_indices, heads, digests, starts, ends = zip(*minimizers, strict=True)
    row_indices = np.array(row_indices)
    return pa.record_batch(
        {
            "head": pa.array(heads, pa.binary()),
            "digest": np.array(digests, np.uint64).view(np.int64),
            "doc_id": docs["doc_id"].take(row_indices),
            "text_hash": docs["text_hash"].take(row_indices),
            "start": np.array(starts, np.int32),
            "end": np.array(ends, np.int32),
        }
    )
