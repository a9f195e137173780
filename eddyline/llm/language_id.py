"""Language identification using error-correcting output codes (ECOC).

Every language has a codeword, and one binary classifier over character n-grams predicts each bit. Decoding is
loss-weighted (Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010):
the distance to a codeword is the sum of the classifiers' losses, weighted by their reliability on that language.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    count_if,
    desc,
    from_json,
    get,
    lit,
    posexplode,
    shiftrightunsigned,
    xxhash64,
    zip_with,
)

from eddyline.llm.arrays import to_code_points
from eddyline.llm.batches import to_list_array, map_texts
from eddyline.llm.joins import filter_by_ids
from eddyline.llm.linear import Ftrl, SparseRows
from eddyline.llm.scratch import scratch_tables
from eddyline.llm.words import sanitized_text

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_SPACE = ord(" ")

# Use an exhaustive code (one bit per binary split) up to this many languages, else the best of several random codes.
_MAX_EXHAUSTIVE_LANGUAGES = 5
_BITS_PER_DOUBLING = 6
_RANDOM_CODE_TRIALS = 100


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language, well separated in Hamming distance."""
    if num_languages < 2:
        return np.ones((num_languages, 0), np.int64)
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        return (
            2
            * (
                np.arange(1, 2 ** (num_languages - 1))
                >> np.arange(num_languages)[:, None]
                & 1
            )
            - 1
        )
    num_bits = math.ceil(_BITS_PER_DOUBLING * math.log2(num_languages))
    balanced_code = np.tile(2 * (np.arange(num_languages)[:, None] % 2) - 1, num_bits)
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def letter_features(texts: list[str]) -> SparseRows:
    """Extract lowercase letter 1- to 3-grams, with one space after each word. Texts without letters yield none."""
    code_points, rows = to_code_points([text.lower() for text in texts])
    unique_codes = np.flatnonzero(np.bincount(code_points)).astype(np.uint32)
    letter_lookup = np.zeros(unique_codes[-1] + 1, bool)
    letter_lookup[unique_codes] = np.strings.isalpha(unique_codes.view("U1"))
    is_letter = letter_lookup.take(code_points)
    mask = is_letter | np.roll(is_letter, 1)
    return SparseRows.of_ngrams(
        [np.where(is_letter, code_points, _SPACE)[mask]],
        rows[mask],
        _MAX_NGRAM_LENGTH,
        len(texts),
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted ECOC model: languages, codewords, bit classifier weights, and each bit's reliability per language."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def identify(
        self,
        docs: DataFrame,
        carry: Sequence[str] = ("doc_id",),
        min_score_gap: float = 0.2,
    ) -> DataFrame:
        """Predict the language of each row's full ``text``, passing through the ``carry`` columns.

        ``lang_pred`` is the language with the nearest codeword, with ties broken alphabetically. ``score`` is its
        likelihood normalized over all codewords, from 0 to 1. ``ambiguous`` is true if the top two scores differ by
        less than ``min_score_gap``. If the text is null or has no letters, or the model has no languages, the result
        is ``und`` with score 0 and is not ambiguous. Does not shuffle.
        """
        added_schema = "lang_pred string, score double, ambiguous boolean"
        return map_texts(
            docs, partial(self._identify, min_score_gap), added_schema, carry
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities. The nearest codeword scores highest."""
        losses = np.logaddexp(0, -margins) @ (self.reliability * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (self.reliability * (self.code < 0)).T
        # Two codewords differ in about half of their bits, so twice the loss difference is one classifier's log odds.
        likelihood = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return likelihood / likelihood.sum(axis=1, keepdims=True)

    def _identify(self, min_score_gap: float, texts: list[str]) -> list:
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                [0.0] * len(texts),
                [False] * len(texts),
            ]
        features = letter_features(texts)
        has_letters = np.diff(features.bounds) > 0
        probs = self.decode(features.margins(self.weights))
        second_score, top_score = np.sort(np.pad(probs, [(0, 0), (1, 0)]), axis=1)[
            :, -2:
        ].T
        predictions = np.where(
            has_letters,
            np.array(self.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        return [
            predictions,
            top_score * has_letters,
            has_letters & (top_score - second_score < min_score_gap),
        ]


def fit_language_identifier(
    docs: DataFrame, max_rows: int = 20_000, ftrl: Ftrl = Ftrl()
) -> LanguageIdentifier:
    """Fit a model on a deterministic sample of at most ``max_rows`` rows of ``docs`` (doc_id, text, lang).

    Each language gets an equal sampling quota. Rows with a null id or language, the language ``und``,
    or no letters are ignored, and duplicate rows count once.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        labelled = docs.select("doc_id", sanitized_text(), col("lang").cast("string"))
        labelled = labelled.filter(
            col("doc_id").isNotNull() & (col("lang") != UNDETERMINED)
        )
        raw_sample = filter_by_ids(
            labelled, checkpoint(_sample_balanced_ids(labelled, max_rows)), "semi"
        )
        sample = checkpoint(raw_sample.filter(col("text").rlike(r"\p{L}")).distinct())
        languages = tuple(
            sorted(row.lang for row in sample.select("lang").distinct().collect())
        )
        code = build_codewords(len(languages))
        codewords = from_json(
            lit(str((code > 0).astype(int).tolist())), "array<array<int>>"
        )
        lang_index = (
            array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
        ).cast("int")
        examples = sample.withColumns(
            {"language": lang_index, "targets": get(codewords, lang_index)}
        )
        weights = ftrl.fit(examples, letter_features, outputs=code.shape[1])
        return LanguageIdentifier(
            languages, code, weights, _compute_bit_reliability(examples, code, weights)
        )


def _sample_balanced_ids(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` ids, roughly balanced across languages with enough rows."""
    lang_counts = (
        labelled.groupBy("lang").count().orderBy(desc("count"), "lang").limit(max_rows)
    )
    quotas = lang_counts.select(
        "lang",
        "count",
        (max_rows / count("*").over(Window.partitionBy())).alias("quota"),
    )
    # Estimate each row's rank within its language. The broadcast quota table has at most ``max_rows`` rows.
    rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53 * col("count")
    sample = labelled.join(broadcast(quotas), "lang").filter(rank < col("quota"))
    return sample.orderBy(rank, "doc_id").limit(max_rows).select("doc_id")


def _compute_bit_reliability(
    examples: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each bit classifier's accuracy on each language, normalized to sum to 1 per language."""

    def predict_bits(texts: list[str]) -> list:
        bits = (letter_features(texts).margins(weights) > 0).astype(np.int32)
        return [to_list_array(bits.ravel(), [code.shape[1]] * len(texts))]

    accuracy = np.ones(code.shape)
    if code.size:
        predictions = map_texts(
            examples, predict_bits, "bits array<int>", ["language", "targets"]
        )
        bit_matches = predictions.select(
            "language", posexplode(zip_with("bits", "targets", lambda a, b: a == b))
        )
        smoothed_accuracy = (count_if("col") + 1) / (count("*") + 2)
        for language, bit, bit_accuracy in (
            bit_matches.groupBy("language", "pos").agg(smoothed_accuracy).collect()
        ):
            accuracy[language, bit] = bit_accuracy
    return accuracy / accuracy.sum(axis=1, keepdims=True)
