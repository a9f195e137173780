"""Logistic regression on hashed features, trained with follow-the-regularised-leader (FTRL) updates.

Uses FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Examples are
hash-partitioned into shards of bounded size, each task trains online on its shard, and Spark averages the weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, octet_length, pmod, xxhash64

from eddyline.llm.arrays import hash_ngrams, lengths_to_offsets, find_run_starts
from eddyline.llm.batches import to_list_array, map_groups, to_matrix, chunk_texts

HASH_BITS = 18
NUM_FEATURES = 1 << HASH_BITS

_SHARD_ROWS = 2_000
_SHARD_BYTES = 8 << 20


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class SparseRows:
    """Unit-length feature vectors in CSR format: row offsets in ``bounds``, feature indices in ``slots``."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of_ngrams(
        cls,
        sequences: Sequence[np.ndarray],
        row_ids: np.ndarray,
        max_n: int,
        num_rows: int,
    ) -> SparseRows:
        """Build hashed n-gram features from aligned token ``sequences``; ``row_ids`` maps each token to its row.

        A feature's value is the square root of its relative frequency in the row, which normalises for text length.
        """
        key_dtype = np.min_scalar_type((num_rows + 1) << HASH_BITS)
        prefixes = row_ids.astype(key_dtype) << HASH_BITS
        key_arrays = [
            (prefixes[offset:] | (hashes >> 64 - HASH_BITS).astype(key_dtype))[
                row_ids[offset:] == row_ids[: len(hashes)]
            ]
            for tokens in sequences
            for offset, hashes in enumerate(hash_ngrams(tokens, max_n))
        ]
        keys = np.sort(np.concatenate(key_arrays))
        starts = find_run_starts(keys)
        counts = np.diff(starts, append=len(keys))
        bounds = np.searchsorted(
            keys[starts], np.arange(num_rows + 1, dtype=key_dtype) << HASH_BITS
        )
        totals = np.repeat(np.diff(lengths_to_offsets(counts)[bounds]), np.diff(bounds))
        return cls(
            bounds,
            (keys[starts] & NUM_FEATURES - 1).astype(np.int32),
            np.sqrt(counts / totals).astype(np.float32),
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.slots[start:end], self.values[start:end])
            for start, end in pairwise(self.bounds.tolist())
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's sparse dot product with each column of ``weights``, whose last row is the intercept."""
        return np.array(
            [
                values @ weights.take(indices, axis=0) + weights[NUM_FEATURES]
                for indices, values in self
            ],
            np.float64,
        )


Featurizer = Callable[[list[str]], SparseRows]


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with L1 and L2 penalties and learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    Training makes ``epochs`` passes over each shard, or more if needed to reach ``min_updates``.
    """

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    min_updates: int = 2_000

    def fit(
        self, examples: DataFrame, featurize: Featurizer, outputs: int
    ) -> np.ndarray:
        """Fit weights for ``SparseRows.margins`` on materialised ``examples`` (doc_id, text, targets).

        ``targets`` holds a binary label for each of the ``outputs`` independent classifiers. Training is
        deterministic. Empty input returns all-zero weights.
        """
        weights = np.zeros((NUM_FEATURES + 1, outputs), np.float32)
        num_rows, num_bytes = examples.agg(
            count("*"), F.sum(octet_length("text"))
        ).first()
        if not num_rows or not outputs:
            return weights
        num_shards = max(
            math.ceil(num_rows / _SHARD_ROWS), math.ceil(num_bytes / _SHARD_BYTES)
        )
        sharded = examples.select(
            "text", "targets", xxhash64("text", "doc_id", "targets").alias("draw")
        )
        sharded = sharded.withColumn("shard", pmod("draw", lit(num_shards)))
        shard_weights = map_groups(
            sharded,
            ["shard"],
            partial(self._learn, featurize),
            "slot int, w array<float>",
            ["draw"],
        )
        mean = array(
            *(F.sum(col("w")[output]) / num_shards for output in range(outputs))
        )
        avg_weights = shard_weights.groupBy("slot").agg(mean.alias("w")).toArrow()
        if len(avg_weights):
            weights[avg_weights["slot"].to_numpy()] = to_matrix(
                avg_weights["w"].combine_chunks()
            )
        return weights

    def train(
        self, rows: Sequence[tuple[np.ndarray, np.ndarray]], targets: np.ndarray
    ) -> np.ndarray:
        """Train on the feature ``rows`` in order and return the weights."""
        rows = [
            (np.append(indices, NUM_FEATURES), np.append(values, np.float32(1)))
            for indices, values in rows
        ]
        z_acc, n_acc = np.zeros((2, NUM_FEATURES + 1, targets.shape[1]), np.float32)
        for _ in range(max(self.epochs, math.ceil(self.min_updates / len(rows)))):
            for (indices, values), target in zip(
                rows, targets.astype(np.float32), strict=True
            ):
                z = z_acc.take(indices, axis=0)
                n = n_acc.take(indices, axis=0)
                weights = self._leader(z, n)
                gradient = np.outer(values, sigmoid(values @ weights) - target)
                n_acc[indices] = new_n = n + gradient**2
                z_acc[indices] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                )
        return self._leader(z_acc, n_acc)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def _learn(
        self, featurize: Featurizer, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[list]:
        for start, end in pairwise(bounds.tolist()):
            texts = batch["text"][start:end]
            rows = [
                row
                for chunk in chunk_texts(texts)
                for row in featurize(texts[chunk].to_pylist())
            ]
            weights = self.train(rows, to_matrix(batch["targets"][start:end]))
            indices = np.flatnonzero(weights.any(axis=1))
            yield [
                indices,
                to_list_array(
                    weights[indices].ravel(), [weights.shape[1]] * len(indices)
                ),
            ]
