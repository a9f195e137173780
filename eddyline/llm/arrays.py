"""NumPy helpers for ragged arrays: variable-length sequences stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunk_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous chunks. A chunk may exceed ``budget`` by at most the cost of its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_sequences(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty sequence of bytes or code points."""
    indexed_symbols = (concat_ranges(1, lengths) << 32 | symbols).view(np.uint64)
    return np.add.reduceat(mix64(indexed_symbols), lengths_to_offsets(lengths)[:-1])


def hash_ngrams(tokens: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Compute 64-bit hashes of all n-grams in ``tokens``, returning one array for each n from 1 to ``max_n``."""
    hashes = [mix64(tokens + np.uint64(0x9E3779B97F4A7C15))]
    for n in range(1, max_n):
        hashes.append(mix64(hashes[-1][:-1] + tokens[n:]))
    return hashes


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated code points with their text indices."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    return code_points, np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) + 2 for text in texts]
    )
