"""Shingle sets, MinHash LSH bands and odd sketches for text similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches", 2014)
flips one bit per MinHash sample. Samples shared by two texts cancel out in the XOR of their sketches, leaving all
bits available to measure the few samples that differ.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from eddyline.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    find_run_starts,
    mix64,
    hash_sequences,
)
from eddyline.llm.batches import to_list_array

DESCRIPTION = "n_shingles long, digest binary, sketch array<long>, bands array<long>"

_SHINGLES_PER_STEP = 512

# Reject a candidate only if its estimated similarity is this many standard errors below the threshold.
_MARGIN_STD_ERRORS = 5.5


def build_shingle_sets(texts: list[str], shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``shingle_size`` words
    produces a single shingle, and a text with no words produces none.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]).lower(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = find_run_starts(in_word)[1:].reshape(-1, 2).T
    word_hashes = hash_sequences(data[in_word], ends - starts)
    ngram_hashes = hash_ngrams(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(
        np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        ).tolist()
    ):
        span = max(1, min(shingle_size, end - start))
        shingles = np.sort(ngram_hashes[span - 1][start : end - span + 1])
        shingle_sets.append(shingles[find_run_starts(shingles)])
    return shingle_sets


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate criteria: at least ``percent`` percent Jaccard similarity on ``shingle_words``-word shingles.

    LSH bands are chosen so that a pair exactly at the threshold is missed with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    sketch_bits: int = 512
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "need at least one word, a percentage above 0, and a multiple of 64 bits"
            )
        if self._bands_needed(1) > self.samples:
            raise ValueError(
                f"{self.samples} samples cannot reach a miss rate of {self.miss_rate}"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The band count and band size of the most selective banding that fits in the available samples."""
        band_size = 1
        while (band_size + 1) * self._bands_needed(band_size + 1) <= self.samples:
            band_size += 1
        return self._bands_needed(band_size), band_size

    @property
    def lowest_estimate(self) -> float:
        """The estimated similarity below which a pair can safely be rejected."""
        threshold = self.percent / 100
        num_differing = 2 * self.samples * (1 - threshold)
        collision_variance = (
            self.sketch_bits / 4 * math.expm1(4 * num_differing / self.sketch_bits)
            - num_differing
        )
        variance = (
            threshold * (1 - threshold) / self.samples
            + collision_variance / (2 * self.samples) ** 2
        )
        return threshold - _MARGIN_STD_ERRORS * math.sqrt(variance)

    def describe(self, texts: list[str]) -> list:
        """Compute the columns of the ``DESCRIPTION`` schema. Texts with identical shingle sets share a ``digest``."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        signatures = self._min_hashes(shingle_sets)
        num_bands, band_size = self.banding
        band_keys = (
            signatures[:, : num_bands * band_size]
            .reshape(len(shingle_sets), num_bands, band_size)
            .sum(axis=2)
        )
        bit_indices = (signatures % self.sketch_bits).astype(
            np.int64
        ) + self.sketch_bits * np.arange(len(shingle_sets))[:, None]
        parities = (
            np.bincount(
                bit_indices.ravel(), minlength=len(shingle_sets) * self.sketch_bits
            )
            & 1
        )
        return [
            [len(shingles) for shingles in shingle_sets],
            [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            to_list_array(
                np.packbits(parities).view(np.int64),
                [self.sketch_bits // 64] * len(shingle_sets),
            ),
            to_list_array(
                band_keys.ravel().view(np.int64), [num_bands] * len(shingle_sets)
            ),
        ]

    def estimate(self, sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the popcount of the XOR of each pair of sketches."""
        popcounts = np.bitwise_count((sketches ^ other_sketches).view(np.uint64)).sum(
            axis=-1, dtype=np.int64
        )
        parity_bias = np.maximum(
            1 - 2 * popcounts / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            0, 1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias)
        )

    def may_link(
        self,
        sketches: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray | int,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the row pairs that pass both the set size filter and the odd sketch filter."""
        similar_size = 100 * np.minimum(
            sizes[left], sizes[right]
        ) >= self.percent * np.maximum(sizes[left], sizes[right])
        return similar_size & (
            self.estimate(sketches[left], sketches[right]) >= self.lowest_estimate
        )

    def links(self, shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Flag the ``candidates`` whose exact Jaccard similarity to non-empty ``shingles`` meets the threshold."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        intersection_sizes = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )

    def _bands_needed(self, band_size: int) -> int:
        match_prob = (self.percent / 100) ** band_size
        return (
            1
            if match_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-match_prob))
        )

    def _min_hashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures: each set's minimum under each permutation, hashed with the permutation id."""
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        multipliers = mix64(permutation_ids).astype(np.uint32) | 1
        minima = np.full(
            (len(shingle_sets), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        for row_minima, shingles in zip(minima, shingle_sets, strict=True):
            odd_hashes = (shingles.astype(np.uint32) | 1)[:, None]
            for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
                np.minimum(
                    row_minima,
                    (odd_hashes[start : start + _SHINGLES_PER_STEP] * multipliers).min(
                        axis=0
                    ),
                    out=row_minima,
                )
        return mix64(permutation_ids << 32 | minima)
