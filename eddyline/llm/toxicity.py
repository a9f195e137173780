"""Toxicity scoring with a weighted lexicon, matched against normalized text by a single Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from eddyline.llm.batches import map_texts
from eddyline.llm.folding import normalize_words

# Seed lexicon of abusive English terms. Words with harmless uses have lower weights. A trailing * matches any suffix.
INSULTS = {
    **dict.fromkeys(
        [
            "asshole*",
            "bastard",
            "bastards",
            "bitch*",
            "cunt*",
            "dickhead*",
            "dumbass*",
            "fuck*",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "go to hell",
            "idiot*",
            "imbecile*",
            "kill yourself",
            "moron*",
            "scum",
            "scumbag*",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "disgusting",
            "hate you",
            "loser",
            "losers",
            "pathetic",
            "shit*",
            "stupid*",
            "worthless",
        ],
        0.7,
    ),
    **dict.fromkeys(
        ["clown", "clowns", "dumb", "garbage", "jerk", "shut up", "trash", "ugly"], 0.4
    ),
}

# Allowlist of phrases in which those terms are harmless.
HARMLESS_PHRASES = (
    "circus clown*",
    "clown fish",
    "garbage can*",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "shitake*",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can*",
    "ugly duckling",
)


def normalize_term(term: str) -> str:
    """Normalize a term for the automaton and pad it with spaces, omitting the trailing space for wildcard terms."""
    return _join_for_matching(normalize_words(term)).removesuffix(
        " " if term.endswith("*") else ""
    )


def _join_for_matching(words: list[str]) -> str:
    # The digit 1 can stand for either i or l, so treat the two letters as equivalent.
    return f" {' '.join(words)} ".replace("l", "i")


class Matcher:
    """Finds all terms and exception phrases in one pass over a text."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_index, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if (pattern := normalize_term(phrase)).strip():
                self._automaton.add_word(
                    pattern, (term_index, len(pattern), len(pattern.rstrip()))
                )
        self._automaton.make_automaton()

    def hits(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        """Return the word count and the (position, term index) of each match not contained in an exception phrase."""
        words = normalize_words(text)
        matches = (
            self._automaton.iter(_join_for_matching(words))
            if len(self._automaton)
            else ()
        )
        spans = (
            (end - length, term_index is not None, trimmed_length, term_index)
            for end, (term_index, length, trimmed_length) in matches
        )
        term_hits, exception_end = [], -1
        for start, is_term, trimmed_length, term_index in sorted(
            spans, key=lambda span: span[:3]
        ):
            if not is_term:
                exception_end = max(exception_end, start + trimmed_length)
            elif start + trimmed_length > exception_end:
                term_hits.append((start, term_index))
        return len(words), term_hits


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, stems and phrases, with their exception phrases and scoring parameters.

    A text's density is the total weight of its hits divided by the sum of its word count and ``extra_words``. This
    smoothing keeps a single hit from inflating the score of a short text. The odds of the score grow with the squared
    density, and the score is 0.5 at ``even_density``.
    """

    terms: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: Sequence[str] = HARMLESS_PHRASES
    extra_words: int = 200
    even_density: float = 0.003

    def score(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Score the toxicity of the full ``text`` of every row of ``docs``, passing through the ``carry`` columns.

        The added columns are ``score`` (0 to 1), ``density``, ``n_words``, ``n_hits`` and the distinct ``terms`` found.
        If several terms start at the same word, only the highest-weighted one counts. Null or empty text scores 0.
        Duplicate rows are scored independently. No shuffle is required.
        """
        terms = list(self.terms)
        weights = list(self.terms.values())
        matcher = Matcher(terms, self.exceptions)

        def compute_metrics(text: str) -> tuple:
            n_words, term_hits = matcher.hits(text)
            term_indices = dict(
                sorted(term_hits, key=lambda hit: weights[hit[1]])
            ).values()
            density = sum(weights[index] for index in term_indices) / max(
                1, n_words + self.extra_words
            )
            return (
                density,
                n_words,
                len(term_indices),
                sorted({terms[index] for index in term_indices}),
            )

        def score_texts(texts: list[str]) -> list:
            densities, *other_metrics = zip(*map(compute_metrics, texts), strict=True)
            odds = np.square(np.array(densities) / self.even_density)
            return [odds / (1 + odds), densities, *other_metrics]

        score_schema = "score double, density double, n_words long, n_hits long, terms array<string>"
        return map_texts(docs, score_texts, score_schema, carry)
