"""Test the quality rules against pure-Python reference counts and distances."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from eddyline.llm.quality_rules import (
    FitSettings,
    QualityThresholds,
    LanguageReference,
    assess_quality,
    fit_and_assess,
    fit_references,
)
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    junk,
    get_physical_plan,
    generate_text,
)
from tests.support import RecordingMaterialiser, assert_same_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated,
        failed,
        not failed,
    )


def distance(p: list[float], q: list[float]) -> float:
    def entropy(values: list[float]) -> float:
        return -sum(value * math.log2(value) for value in values if value)

    mixture = [(p_i + q_i) / 2 for p_i, q_i in zip(p, q, strict=True)]
    return math.sqrt(entropy(mixture) - (entropy(p) + entropy(q)) / 2)


def reference_common_words(rows: list[tuple], settings: FitSettings) -> list[tuple]:
    doc_freqs = defaultdict(Counter)
    for _, text, lang in rows:
        if len(words := WORD_PATTERN.findall(text or "")) >= settings.min_words:
            doc_freqs[lang].update(set(words))
    max_doc_freqs = {lang: max(counts.values()) for lang, counts in doc_freqs.items()}
    top_languages = sorted(
        max_doc_freqs, key=lambda lang: (-max_doc_freqs[lang], lang is not None, lang)
    )[: settings.max_languages]
    return [
        (
            lang,
            tuple(
                sorted(
                    sorted(
                        doc_freqs[lang], key=lambda word: (-doc_freqs[lang][word], word)
                    )[: settings.common_words]
                )
            ),
        )
        for lang in top_languages
        if max_doc_freqs[lang] >= settings.min_documents
    ]


def test_quality_counts_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        "\r\n",
        " \n",
        "#<",
        "\U0001f600 ",
        "\xa0",
        "\x0c",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 150_000),
        "a " * 100_000,
        generate_text(1, 49),
        generate_text(1, 50),
        "a b c x a b c",
        "a a a a",
    ]
    texts += [
        f"{generate_text(2, 15)} {generate_text(3, num_filler_words)} {generate_text(2, 15)}"
        for num_filler_words in (29, 30)
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    actual_df = assess_quality(documents(spark, rows), []).drop(
        "reference_lang", "class_distance", "word_distance"
    )
    assert_same_rows(
        actual_df,
        [(doc_id, *reference_quality_counts(text or "")) for doc_id, text in rows],
    )


def test_distances_and_length_thresholds_on_known_example(spark):
    # Character classes: whitespace, lowercase, uppercase, symbols, digits, punctuation and other.
    reference = LanguageReference(
        "aa", ("of", "to"), (0.1, 0.2, 0.7), (0.2, 0.8, 0, 0, 0, 0, 0)
    )
    docs_df = documents(spark, [(1, "to to A# 12.+ " * 5)])
    lenient_thresholds = {"min_words": 1, "max_repeat_percent": 100}
    row = assess_quality(
        docs_df, [reference], QualityThresholds(**lenient_thresholds)
    ).first()
    assert row.word_distance == pytest.approx(
        distance([0, 0.5, 0.5], reference.word_shares)
    )
    class_shares = [count / 14 for count in (4, 4, 1, 1, 2, 1, 1)]
    assert row.class_distance == pytest.approx(
        distance(class_shares, reference.class_shares)
    )
    assert (
        row.kept
        and not assess_quality(
            docs_df,
            [reference],
            QualityThresholds(**lenient_thresholds, min_judged_chars=10),
        )
        .first()
        .kept
    )


def test_rejects_junk_and_keeps_prose_when_a_third_of_corpus_is_duplicate_junk(spark):
    prose_rows = [
        (generate_text(n, 50 + 7 * n, lang), lang)
        for lang in LANGUAGES
        for n in range(30)
    ]
    prose_rows += [
        (generate_text(1, lang="cc"), None),
        (generate_text(1, lang="bb"), "rare"),
    ]
    junk_rows = [
        (junk(n, lang), lang) for lang in LANGUAGES for n in (0, 2, 3, *[1] * 16)
    ]
    docs_df = documents(
        spark, [(n, *row) for n, row in enumerate([*prose_rows, *junk_rows])]
    )
    references = fit_references(docs_df)
    assessments = collect_by_id(assess_quality(docs_df, references))

    assert sorted(reference.lang for reference in references) == list(LANGUAGES)
    assert all(
        set(LANGUAGES[reference.lang][0]) <= set(reference.words)
        for reference in references
    )
    assert {doc_id for doc_id, row in assessments.items() if row.kept} == set(
        range(len(prose_rows))
    )
    assert [
        assessments[len(prose_rows) - offset].reference_lang for offset in (2, 1)
    ] == ["cc", "bb"]
    assert collect_by_id(fit_and_assess(docs_df)) == assessments


@pytest.mark.parametrize(
    ("pools", "likely_lists", "fitting"),
    [
        pytest.param(8192, 32, FitSettings(common_words=6), id="no pool places"),
        pytest.param(8192, 1, FitSettings(max_languages=3), id="pools tie with words"),
        pytest.param(
            64,
            32,
            FitSettings(common_words=6, max_languages=4),
            id="pools place in some languages",
        ),
        pytest.param(
            1,
            1,
            FitSettings(common_words=6, max_languages=2),
            id="one pool outweighs every word",
        ),
    ],
)
def test_common_words_match_reference_regardless_of_pooling(
    spark, monkeypatch, pools, likely_lists, fitting
):
    overrides = {
        "_SAMPLED_SHARE": 0.3,
        "_MIN_SAMPLED_DOCUMENTS": 4,
        "_POOLS": pools,
        "_LIKELY_LISTS": likely_lists,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(f"eddyline.llm.quality_rules.{name}", value)
    doc_specs = [
        ("aa", "aa", 40, 60),
        (None, "bb", 40, 400),
        ("", "cc", 30, 400),
        ("x", "bb", 6, 80),
        ("y", "cc", 2, 80),
    ]
    rows = [
        (n, generate_text(n, num_words, text_lang), lang)
        for lang, text_lang, num_docs, num_words in doc_specs
        for n in range(num_docs)
    ]
    rows += [
        (None, text, lang) for text in EDGE_CASE_TEXTS for lang in ("aa", None)
    ] + [(7, "ka " * 50, "copies")] * 35
    references = fit_references(documents(spark, rows), fitting)
    assert [
        (reference.lang, reference.words) for reference in references
    ] == reference_common_words(rows, fitting)


@pytest.mark.parametrize("lang", ["'aa'", "string(NULL)"])
def test_rare_words_are_not_shuffled(spark, monkeypatch, lang):
    num_docs = 5000
    rare_words_per_doc = 60
    common_words = tuple("abcdefghijklmnop")
    rare_words_expr = (
        f"transform(sequence(1, {rare_words_per_doc}), n -> hex(xxhash64(id, n)))"
    )
    corpus_df = spark.range(0, num_docs, 1, 2).selectExpr(
        f"concat_ws(' ', array{common_words}, {rare_words_expr}) AS text",
        f"{lang} AS lang",
    )
    recorder = RecordingMaterialiser()
    monkeypatch.setattr(
        type(corpus_df), "take", lambda df, count: recorder(df.limit(count)).collect()
    )
    assert [reference.words for reference in fit_references(corpus_df)] == [
        common_words
    ]
    assert (
        0
        < sum(recorder.counts("Exchange", "shuffleRecordsWritten"))
        < num_docs * rare_words_per_doc / 10
    )


def test_quality_filter_avoids_shuffle_python_udfs_and_repeated_tokenization(spark):
    docs_df = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) AS text", "'aa' AS lang"
    )
    plan = get_physical_plan(assess_quality(docs_df, []).filter("kept"))
    assert not any(
        node_name in plan
        for node_name in ("Exchange", "Python", "Arrow", "ExistingRDD")
    )
    assert plan.count("array_remove(split(") == plan.count("sort_array(hashed") == 1


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert fit_references(docs_df) == [] == fit_and_assess(docs_df).collect()
