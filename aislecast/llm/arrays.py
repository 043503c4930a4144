"""Numpy and Arrow helpers for the work inside a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Two odd multipliers of the SplitMix64 generator.
_COMBINE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of the bits of 64-bit values."""
    mixed = values >> np.uint64(32)
    mixed ^= values
    mixed *= _MIX_MULTIPLIER
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs of hashes."""
    return mix_bits(first * _COMBINE_MULTIPLIER + second)


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """The hash of each run of ``width`` items, by doubling, from the hashes of each run of ``covered`` items."""
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def run_starts(values: np.ndarray) -> np.ndarray:
    """Marks each item that differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def run_lengths(starts: np.ndarray) -> np.ndarray:
    """For each item, the length of its run, given the marks of ``run_starts``."""
    sizes = np.diff(np.flatnonzero(starts), append=len(starts))
    return np.repeat(sizes, sizes)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the raw bytes of ``values`` between successive ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type[np.generic]
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a binary column without nulls; the inverse of ``pack``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
