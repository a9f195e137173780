"""A quality classifier: logistic regression over hashed word n-grams, trained by FTRL and scored by dot products."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from eddyline.llm.arrays import to_code_points, find_run_starts, hash_sequences
from eddyline.llm.batches import map_texts
from eddyline.llm.linear import Ftrl, SparseRows, sigmoid
from eddyline.llm.scratch import scratch_tables
from eddyline.llm.training import sample_binary_examples

_MAX_NGRAM_LENGTH = 2

# Word shape bit flags. A word is a run of alphanumeric characters, or a run of punctuation and symbols.
_SMALL = 1
_CAPITAL = 2
_DIGIT = 4
_SIGN = 8
_REPEATED = 16


def word_features(texts: list[str]) -> SparseRows:
    """Extract hashed unigram and bigram features from each text's words and word shapes.

    A shape encodes a word's character classes and whether it repeats the previous word. Shapes let the model
    generalise patterns such as all-caps text and keyword stuffing to words not seen in training.
    """
    code_points, row_ids = to_code_points(texts)
    char_flags = _char_shape_bits(code_points)
    starts = find_run_starts(np.where(char_flags == _SIGN, _SIGN, char_flags > 0))
    is_word = char_flags[starts] > 0
    word_hashes = hash_sequences(
        code_points[char_flags > 0], np.diff(starts, append=len(code_points))[is_word]
    )
    shapes = np.bitwise_or.reduceat(char_flags, starts)[is_word]
    row_ids = row_ids[starts[is_word]]
    shapes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    ] |= _REPEATED
    return SparseRows.of_ngrams(
        [word_hashes, shapes], row_ids, _MAX_NGRAM_LENGTH, len(texts)
    )


def _char_shape_bits(code_points: np.ndarray) -> np.ndarray:
    """Return the shape flag of each character, or 0 for whitespace."""
    unique_codes = np.flatnonzero(np.bincount(code_points)).astype(np.uint32)
    predicates = (
        np.strings.isspace,
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdigit,
    )
    lookup = np.zeros(unique_codes[-1] + 1, np.uint8)
    lookup[unique_codes] = np.select(
        [predicate(unique_codes.view("U1")) for predicate in predicates],
        [0, _CAPITAL, _SMALL, _DIGIT],
        _SIGN,
    )
    return lookup.take(code_points)


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model with one weight per hashed feature plus an intercept: about 1 MB regardless of corpus size."""

    weights: np.ndarray

    def score(
        self, docs: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``passthrough_cols`` and ``score``, the probability that each row's full ``text`` is high quality.

        Null or empty text is scored on the intercept alone. Requires no shuffle.
        """
        return map_texts(docs, self._score, "score double", passthrough_cols)

    def _score(self, texts: list[str]) -> list:
        return [sigmoid(word_features(texts).margins(self.weights)[:, 0])]


def fit_quality_classifier(
    labelled_df: DataFrame, max_rows: int = 40_000, ftrl: Ftrl = Ftrl()
) -> QualityClassifier:
    """Train on a sample of up to ``max_rows`` rows of ``labelled_df`` (doc_id, text, label); 1 means high quality.

    Rows with a null id or label are ignored, and duplicate rows count once. With no examples, every score is 0.5.
    """
    with scratch_tables(labelled_df.sparkSession) as persist:
        examples = persist(
            sample_binary_examples(labelled_df, max_rows).selectExpr(
                "doc_id", "text", "array(label) AS targets"
            )
        )
        return QualityClassifier(ftrl.fit(examples, word_features, outputs=1))
