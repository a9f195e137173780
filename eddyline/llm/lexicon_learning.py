"""Extend a toxicity lexicon from labelled documents to cover new languages and slang.

Spark counts words and stems by label and generates candidates that are far more frequent in toxic documents. Most
candidates only co-occur with toxic terms or come from duplicate documents, so terms are then selected greedily by
their marginal coverage of the toxic documents.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    log,
    size,
)

from eddyline.llm.batches import map_texts
from eddyline.llm.folding import normalize_words
from eddyline.llm.scratch import scratch_tables
from eddyline.llm.toxicity import Lexicon, Matcher, normalize_term
from eddyline.llm.training import sample_binary_examples
from eddyline.session import Materialiser

_STEM_LENGTHS = range(3, 9)
_MIN_OCCURRENCES = 3
_MIN_WORDS_PER_STEM = 3
_MIN_LIFT = 6

# Minimum gain to select a term: toxic documents newly covered, minus false positives on clean documents.
_MIN_GAIN = 1.25


def learn_lexicon(
    labelled_df: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    threshold: float = 0.5,
    max_rows: int = 50_000,
    max_candidates: int = 4_000,
) -> Lexicon:
    """Extend ``base_lexicon`` using a sample of up to ``max_rows`` rows of ``labelled_df`` (doc_id, text, label).

    Label 1 means toxic. A term's weight is the fraction of its occurrences that are in toxic documents. Scores are
    calibrated so that ``threshold`` best separates the examples. Rows with a null id or label are ignored, and
    duplicate rows count once. Returns ``base_lexicon`` unchanged unless the sample contains both labels.
    """
    with scratch_tables(labelled_df.sparkSession) as persist:
        examples = persist(sample_binary_examples(labelled_df, max_rows))
        if examples.select("label").distinct().count() < 2:
            return base_lexicon
        candidates = _candidates(examples, max_candidates, persist)
        terms = list(
            {
                normalize_term(term): term
                for term in [*candidates, *base_lexicon.terms]
            }.values()
        )
        lexicon = replace(
            base_lexicon, terms=_select_terms(examples, terms, base_lexicon)
        )
        scored = lexicon.score(examples, ["label"]).select("density", "label").toArrow()
        cutoff = _find_best_threshold(
            scored["density"].to_numpy(), scored["label"].to_numpy()
        )
        return (
            lexicon
            if cutoff is None
            else replace(lexicon, even_density=cutoff * math.sqrt(1 / threshold - 1))
        )


def _candidates(examples: DataFrame, limit: int, persist: Materialiser) -> list[str]:
    """Return the words and stems that are most significantly overrepresented in toxic documents."""

    def extract_distinct_words(texts: list[str]) -> list:
        return [[list(set(normalize_words(text))) for text in texts]]

    occurrences = map_texts(
        examples, extract_distinct_words, "words array<string>", ["label"]
    )
    occurrences = occurrences.select(
        explode("words").alias("term"),
        col("label").alias("toxic"),
        expr("1 - label AS clean"),
    )
    label_sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    word_counts = persist(occurrences.groupBy("term").agg(*label_sums))
    total_toxic, total_clean = word_counts.agg(*label_sums).first()

    stem_lengths = explode(lit(list(_STEM_LENGTHS))).alias("length")
    exploded = word_counts.select("*", stem_lengths).filter(
        col("length") <= length("term")
    )
    stems = exploded.groupBy(concat(left("term", "length"), lit("*")).alias("term"))
    stems = stems.agg(*label_sums, count_if(exploded["toxic"] > 0).alias("words"))
    term_counts = word_counts.union(
        stems.filter(col("words") >= _MIN_WORDS_PER_STEM).drop("words")
    )

    observed = col("toxic")
    expected = (col("clean") + 0.5) * ((total_toxic or 1) / (total_clean or 1))
    log_likelihood_ratio = observed * log(observed / expected) - observed + expected
    frequent_terms = term_counts.filter(
        (observed >= _MIN_OCCURRENCES) & (observed >= _MIN_LIFT * expected)
    )
    return [
        row.term
        for row in frequent_terms.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(limit)
        .collect()
    ]


def _select_terms(
    examples: DataFrame, terms: list[str], base_lexicon: Lexicon
) -> dict[str, float]:
    """Return weights for the base terms and for the candidates selected by greedy set cover of the toxic examples."""
    # Sort longest first so that ties in gain go to the most specific term.
    terms = sorted(terms, key=lambda term: (-len(normalize_term(term)), term))
    matcher = Matcher(terms, base_lexicon.exceptions)

    def count_hits(texts: list[str]) -> list:
        lengths, hits_per_text = zip(*map(matcher.hits, texts), strict=True)
        counters = [Counter(term_id for _, term_id in hits) for hits in hits_per_text]
        return [
            lengths,
            [list(counter) for counter in counters],
            [list(counter.values()) for counter in counters],
        ]

    matched = map_texts(
        examples,
        count_hits,
        "n_words long, terms array<int>, uses array<int>",
        ["doc_id", "label"],
    )
    hits = matched.filter(size("terms") > 0).toArrow().sort_by("doc_id")
    term_ids = hits["terms"].combine_chunks()
    counts = hits["uses"].combine_chunks()
    doc_idx = np.repeat(np.arange(len(hits)), term_ids.value_lengths().to_numpy())
    term_idx = term_ids.flatten().to_numpy()
    freqs = counts.flatten().to_numpy()
    is_toxic = hits["label"].to_numpy()[doc_idx] == 1

    # A base term's weight acts as a prior worth one occurrence; new terms have a prior of zero.
    prior = np.array([base_lexicon.terms.get(term, 0.0) for term in terms])
    weights = (np.bincount(term_idx, freqs * is_toxic, len(terms)) + prior) / (
        np.bincount(term_idx, freqs, len(terms)) + 1
    )
    evidence = (
        freqs
        * (base_lexicon.extra_words + 1)
        / (hits["n_words"].to_numpy()[doc_idx] + base_lexicon.extra_words)
    )
    coverage = -np.expm1(-evidence)
    selected = prior > 0
    while not selected.all():
        uncovered = np.exp(
            -np.bincount(doc_idx, evidence * selected[term_idx], len(hits))
        )
        gains = np.bincount(
            term_idx,
            coverage * np.where(is_toxic, uncovered[doc_idx] ** 2, -coverage),
            len(terms),
        )
        gains[selected] = 0
        if gains.max() < _MIN_GAIN:
            break
        selected[gains.argmax()] = True
    return {
        terms[term_id]: float(weights[term_id]) for term_id in np.flatnonzero(selected)
    }


def _find_best_threshold(densities: np.ndarray, labels: np.ndarray) -> float | None:
    """Return the midpoint between adjacent densities that misclassifies the fewest examples."""
    values, inverse = np.unique(densities, return_inverse=True)
    if len(values) < 2:
        return None
    split_idx = np.cumsum(np.bincount(inverse, 2 * labels - 1))[:-1].argmin()
    return float(values[split_idx : split_idx + 2].mean())
