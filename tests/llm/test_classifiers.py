"""Test the FTRL learner, the quality classifier and the language identifier."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from eddyline.llm.language_id import (
    LanguageIdentifier,
    build_codewords,
    fit_language_identifier,
    letter_features,
)
from eddyline.llm.linear import NUM_FEATURES, Ftrl
from eddyline.llm.quality_classifier import fit_quality_classifier, word_features
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    junk,
    generate_text,
)


@pytest.mark.parametrize("featurize", [word_features, letter_features])
@given(
    texts=st.lists(
        st.text("abAß1!| \nж\U0001f600", max_size=12), min_size=1, max_size=5
    )
)
def test_features_have_unit_norm_and_are_independent_of_batch(featurize, texts):
    for text, (indices, values) in zip(texts, featurize(texts), strict=True):
        ((unbatched_indices, unbatched_values),) = featurize([text])
        assert (indices.tolist(), values.tolist()) == (
            unbatched_indices.tolist(),
            unbatched_values.tolist(),
        )
        assert not len(values) or values @ values == pytest.approx(1, abs=1e-5)


def test_ftrl_matches_published_per_coordinate_update():
    ftrl = Ftrl(l1=0.2, epochs=2, min_updates=0)
    rng = random.Random(0)
    rows = [
        {index: rng.random() for index in rng.sample(range(12), 3)} for _ in range(30)
    ]
    labels = [int(min(row) < 3) for row in rows]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(index: int) -> float:
        scale = (ftrl.beta + math.sqrt(n[index])) / ftrl.alpha + ftrl.l2
        return (
            0
            if abs(z[index]) <= ftrl.l1
            else -(z[index] - math.copysign(ftrl.l1, z[index])) / scale
        )

    for row, label in [*zip(rows, labels)] * 2:
        features = row | {NUM_FEATURES: 1}
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(index) * value
                        for index, value in features.items()
                    )
                )
            )
            - label
        )
        for index, value in features.items():
            gradient = error * value
            z[index] += gradient - (
                math.sqrt(n[index] + gradient**2) - math.sqrt(n[index])
            ) / ftrl.alpha * compute_weight(index)
            n[index] += gradient**2

    sparse_rows = [
        (np.array(list(row)), np.array(list(row.values()), np.float32)) for row in rows
    ]
    learned_weights = ftrl.train(sparse_rows, np.array(labels)[:, None])[:, 0]
    assert learned_weights[list(z)] == pytest.approx(
        [compute_weight(index) for index in z], abs=1e-4
    )


def test_predicts_quality_on_held_out_texts_and_unseen_language(spark):
    def build_labelled_docs(doc_ids: range, lang: str):
        rows = [
            (n, generate_text(n, lang=lang) if n % 5 else junk(n, lang))
            for n in doc_ids
        ]
        return documents(spark, rows).withColumn("label", expr("int(doc_id % 5 > 0)"))

    edge_case_df = documents(
        spark,
        [*enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)], 1000), (None, "x")],
    )
    train_df = build_labelled_docs(range(300), "aa").union(
        edge_case_df.withColumn("label", expr("nullif(doc_id % 2, 0)"))
    )
    classifier = fit_quality_classifier(train_df)

    held_out = classifier.score(
        build_labelled_docs(range(300, 400), "aa").union(
            build_labelled_docs(range(100), "cc")
        ),
        ["label"],
    ).collect()
    assert np.mean([(row.score >= 0.3) == row.label for row in held_out]) >= 0.98
    scores = [
        row.score
        for row in classifier.score(edge_case_df.union(edge_case_df)).collect()
    ]
    assert len(scores) == 2 * edge_case_df.count() and all(
        0 <= score <= 1 for score in scores
    )
    assert np.array_equal(
        fit_quality_classifier(train_df.union(train_df).repartition(5)).weights,
        classifier.weights,
    )


def test_empty_training_set_gives_neutral_quality_score(spark):
    empty_df = documents(spark, []).withColumn("label", lit(1))
    classifier = fit_quality_classifier(empty_df)
    assert classifier.score(empty_df).collect() == []
    assert classifier.score(documents(spark, [(1, "some text")])).first().score == 0.5


@pytest.mark.parametrize(
    ("languages", "errors"), [(2, 0), (3, 0), (4, 1), (5, 3), (12, 3), (100, 4)]
)
def test_decoding_corrects_bit_errors(languages, errors):
    codewords = build_codewords(languages)
    margins = 3.0 * codewords
    margins[:, :errors] *= -1
    identifier = LanguageIdentifier(
        (), codewords, np.empty(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    assert identifier.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    uniform_weights = np.full((2, 2), 0.5)
    skewed_weights = np.array([[0.9, 0.1], [0.5, 0.5]])
    assert (
        LanguageIdentifier((), codewords, np.empty(0), uniform_weights)
        .decode(margins)
        .argmax()
        == 1
    )
    assert (
        LanguageIdentifier((), codewords, np.empty(0), skewed_weights)
        .decode(margins)
        .argmax()
        == 0
    )


def test_identifies_languages_of_held_out_texts_despite_class_imbalance(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(["aa"] * 900 + ["bb"] * 90 + ["cc"] * 8)
    ]
    rows += [
        (-1, None, "aa"),
        (-2, "123", "digits"),
        (-3, generate_text(0), None),
        (None, generate_text(1), "bb"),
        rows[0],
    ]
    identifier = fit_language_identifier(documents(spark, rows), max_rows=150)
    assert identifier.languages == tuple(LANGUAGES)

    held_out = [
        (n, generate_text(-n, 100_000 if n == 1 else 25, lang), lang)
        for n in range(1, 30)
        for lang in LANGUAGES
    ]
    for row in identifier.identify(documents(spark, held_out), ["lang"]).collect():
        assert row.lang_pred == row.lang and row.score > 0.6 and not row.ambiguous

    bilingual_rows = [
        (n, f"{generate_text(1, n, 'aa')} {generate_text(2, 100 - n, 'bb')}")
        for n in range(101)
    ]
    ambiguous_ids = [
        row.doc_id
        for row in identifier.identify(documents(spark, bilingual_rows))
        .filter("ambiguous")
        .collect()
    ]
    assert ambiguous_ids and 20 < min(ambiguous_ids) and max(ambiguous_ids) < 80

    edge_case_predictions = collect_by_id(
        identifier.identify(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (edge_case_predictions[doc_id][1:] == ("und", 0, False)) == (
            not any(map(str.isalpha, text or ""))
        )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, False)), ([(1, "ka no", "aa")], ("aa", 1, False))],
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    identifier = fit_language_identifier(documents(spark, rows))
    assert identifier.identify(documents(spark, [(1, "words")])).first()[1:] == expected
    assert identifier.identify(documents(spark, [])).collect() == []
