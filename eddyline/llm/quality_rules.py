"""Quality rules that compare a document's histograms with its language reference, using only Spark SQL functions.

Two histograms are compared by Jensen-Shannon distance: character class frequencies and the frequencies of the
language's most common words. All-caps text, symbol spam, menus and keyword lists differ from prose in one or both.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    asc_nulls_first,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    log2,
    pmod,
    posexplode,
    regexp_replace,
    rint,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from eddyline.llm.words import WORD_PATTERN, split_words, sanitized_text
from eddyline.session import materialize

# The histogram bins are whitespace, then these character classes, then a final bin for unmatched characters.
_CHAR_CLASS_PATTERNS = {
    "small_letters": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "capitals": r"[\p{Lu}\p{Lt}]+",
    "symbols": r"[#*$%&|<>]+",
    "digits": r"\p{N}+",
    "punctuation": r"\p{P}+",
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_POSITION_BITS = 32
_SHARE_STEPS = 2_000
_REFERENCES_SCHEMA = "array<struct<lang string, words array<string>, word_shares array<double>, class_shares array<double>>>"

# Performance tuning for the common word search. These never affect which words are found.
_SAMPLED_SHARE = 0.01
_MIN_SAMPLED_DOCUMENTS = 20
_LIKELY_LISTS = 32
_POOLS = 8_192


@dataclass(frozen=True)
class LanguageReference:
    """A language's common words and reference histograms. The last ``word_shares`` bin covers all other words."""

    lang: str | None
    words: tuple[str, ...]
    word_shares: tuple[float, ...] = ()
    class_shares: tuple[float, ...] = ()


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    The base rules require ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated trigrams.
    Histograms are checked only once a text reaches ``min_judged_chars`` or ``min_judged_words``, and their distances
    are corrected for sampling bias at that length. The two maximum distances are the semi-axes of an elliptical
    acceptance region, so each applies in full only when the other distance is 0.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.28
    min_judged_chars: int = 200
    min_judged_words: int = 50


@dataclass(frozen=True)
class FitSettings:
    """Settings for fitting references: ``common_words`` per language, from documents with at least ``min_words``.

    References are fitted for the ``max_languages`` largest languages that have a word in at least ``min_documents``.
    """

    common_words: int = 16
    min_words: int = 50
    min_documents: int = 5
    max_languages: int = 512


def fit_references(
    docs: DataFrame, settings: FitSettings = FitSettings()
) -> list[LanguageReference]:
    """Fit a reference per language from all of its ``docs`` (text, lang). Null is treated as a separate language.

    Common words are ranked by document frequency, with ties broken by code point. Each histogram bin is the median
    across documents, which is robust to junk and large groups of duplicates. An empty table yields no references.
    """
    references = _find_common_words(docs, settings)
    return _with_median_histograms(
        references, _with_histograms(_with_words(docs, []), references), settings
    )


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply the quality rules to the full text of every row of ``docs`` (text, lang), without a shuffle.

    Returns the ``carry`` columns, then ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one), ``n_repeat_words``, ``base_failed``, ``kept``, and the ``reference_lang``,
    ``class_distance`` and ``word_distance`` used for the decision.

    A document whose language is null or has no reference is compared with the nearest reference. If there are no
    references or the text has no words, the distances are null and only the base rules apply. Null text is treated as
    empty and fails them. Duplicate rows are evaluated independently.
    """
    return _evaluate_rules(
        _build_profiles(docs, references, carry), references, thresholds
    )


def fit_and_assess(
    docs: DataFrame,
    settings: FitSettings = FitSettings(),
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Like ``assess_quality``, with references fitted on ``docs``. Materializes profiles to save a pass over the text."""
    references = _find_common_words(docs, settings)
    profiles = materialize(_build_profiles(docs, references, ["doc_id"]))
    return _evaluate_rules(
        profiles, _with_median_histograms(references, profiles, settings), thresholds
    )


def jensen_shannon_distance(p_dist: Column, q_dist: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(p_dist, q_dist, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(
        greatest(aggregate(terms, lit(0.0), lambda acc, x: acc + x) / 2, lit(0.0))
    )


def _find_common_words(
    docs: DataFrame, settings: FitSettings
) -> list[LanguageReference]:
    """Find each language's most common words and return them as references with empty histograms.

    Most words are rare, and counting each one would shuffle much of the corpus. For large languages, only candidate
    words are counted individually and the rest are counted in hash buckets. A bucket's count is an upper bound for its
    words, so the top-k list is exact if it contains no bucket. Otherwise the language is recounted without bucketing.
    """
    candidates = _sample_candidate_words(docs, settings)
    ranked = _rank_top_words(
        _bucket_rare_words(_explode_distinct_words(docs, settings), candidates),
        settings,
    ).take(settings.max_languages + len(candidates))
    languages = [row for row in ranked if not row.has_pool]
    if langs_to_recount := [row.lang for row in ranked if row.has_pool]:
        languages += _rank_top_words(
            _explode_distinct_words(docs, settings).filter(
                _is_in_languages(langs_to_recount)
            ),
            settings,
        ).collect()
        languages.sort(key=lambda row: (-row["count"], row.lang is not None, row.lang))
    return [
        LanguageReference(row.lang, tuple(sorted(row.words)))
        for row in languages[: settings.max_languages]
    ]


def _explode_distinct_words(docs: DataFrame, settings: FitSettings) -> DataFrame:
    """Return a (lang, word) row for each distinct word of every document with at least ``min_words`` words."""
    eligible_docs = _with_words(docs, []).filter(col("n_words") >= settings.min_words)
    return eligible_docs.select("lang", explode(array_distinct("words")).alias("word"))


def _rank_top_words(
    occurrences: DataFrame, settings: FitSettings, *partition_cols: Column
) -> DataFrame:
    """Return one row per language, largest first, with its top ``words`` overall or per ``partition_cols`` group.

    A hash bucket is ranked as a null word and wins ties. ``has_pool`` is true if a bucket is among the top entries.
    """
    rank = row_number().over(
        Window.partitionBy("lang", *partition_cols).orderBy(
            desc("count"), asc_nulls_first("word")
        )
    )
    top_words = (
        occurrences.groupBy(*occurrences.columns)
        .count()
        .withColumn("rank", rank)
        .filter(col("rank") <= settings.common_words)
    )
    languages = top_words.groupBy("lang").agg(
        F.max("count").alias("count"),
        collect_list("word").alias("words"),
        bool_or(isnull("word")).alias("has_pool"),
    )
    return languages.filter(col("count") >= settings.min_documents).orderBy(
        desc("count"), "lang"
    )


def _sample_candidate_words(
    docs: DataFrame, settings: FitSettings
) -> list[LanguageReference]:
    """Estimate a superset of the common words from a sample, for languages with enough sampled documents."""
    sampled_words = _explode_distinct_words(
        docs.sample(_SAMPLED_SHARE, seed=1), settings
    )
    # Rank within hash partitions so that a single task does not have to rank a whole language.
    word_partition = pmod(F.hash("word"), lit(_LIKELY_LISTS))
    languages = _rank_top_words(
        sampled_words,
        replace(settings, min_documents=_MIN_SAMPLED_DOCUMENTS),
        word_partition,
    )
    return [
        LanguageReference(row.lang, tuple(row.words))
        for row in languages.take(settings.max_languages)
    ]


def _bucket_rare_words(
    occurrences: DataFrame, candidates: Sequence[LanguageReference]
) -> DataFrame:
    """For languages with ``candidates``, replace each non-candidate ``word`` with a hash bucket id in ``pool``."""
    if not candidates:
        return occurrences
    join_key = xxhash64("lang", "word")
    candidate_words = (
        occurrences.sparkSession.range(1)
        .select(inline(_references_to_literal(candidates)))
        .withColumn("word", explode("words"))
    )
    candidate_keys = candidate_words.select(join_key.alias("likely_key")).distinct()
    is_bucketed = isnull("likely_key") & _is_in_languages(
        [reference.lang for reference in candidates]
    )
    return occurrences.join(
        broadcast(candidate_keys), join_key == col("likely_key"), "left"
    ).select(
        "lang",
        when(~is_bucketed, col("word")).alias("word"),
        when(is_bucketed, pmod(join_key, lit(_POOLS))).alias("pool"),
    )


def _is_in_languages(languages: Sequence[str | None]) -> Column:
    """Check whether ``lang`` is in ``languages``, which may include null. The result is never null."""
    is_non_null_match = col("lang").isNotNull() & col("lang").isin(
        [lang for lang in languages if lang is not None]
    )
    return (
        is_non_null_match | isnull("lang") if None in languages else is_non_null_match
    )


def _with_median_histograms(
    references: Sequence[LanguageReference],
    histograms: DataFrame,
    settings: FitSettings,
) -> list[LanguageReference]:
    """Return ``references`` populated with the median histograms of their documents."""
    lang_matches = transform(
        _references_to_literal(references),
        lambda reference: reference.lang.eqNullSafe(col("lang")),
    )
    eligible_docs = histograms.filter(col("n_words") >= settings.min_words)
    df = eligible_docs.withColumn(
        "number", array_position(lang_matches, True).cast("int") - 1
    )
    frequencies = concat("class_shares", get("word_shares", "number"))
    bins = df.select("number", posexplode(frequencies).alias("bin", "share")).groupBy(
        "number", "bin"
    )
    # An exact median keeps a count per distinct value, so quantize the frequencies to bound its memory use.
    median_rows = bins.agg(F.median(rint(col("share") * _SHARE_STEPS))).collect()
    medians = [[] for _ in references]
    for reference_index, _, median in sorted(median_rows):
        medians[reference_index].append(median)
    n_classes = len(_CHAR_CLASS_PATTERNS) + 2
    return [
        replace(
            reference,
            class_shares=_l1_normalize(lang_medians[:n_classes]),
            word_shares=_l1_normalize(lang_medians[n_classes:]),
        )
        for reference, lang_medians in zip(references, medians, strict=True)
    ]


def _build_profiles(
    docs: DataFrame, references: Sequence[LanguageReference], carry: Sequence[str]
) -> DataFrame:
    """Compute the per-document counts and histograms that the rules need."""
    df = _with_histograms(_with_words(docs, carry), references)
    df = _with_columns_once(
        df,
        hashed=_trigram_keys(),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    # Keep the sort separate from any lambda so that it uses codegen and runs on primitive integers.
    df = _with_columns_once(
        df,
        keys=sort_array("hashed"),
        n_dup_lines=size("lines") - size(array_distinct("lines")),
    )
    df = _with_columns_once(df, windows=_sorted_candidate_trigrams())
    df = _with_columns_once(df, n_repeat_words=_count_repeated_words())
    counts = (col(name).cast("long") for name in _COUNT_COLUMNS)
    return df.select(
        "carried", "lang", *counts, "n_chars", "class_shares", "word_shares"
    )


def _evaluate_rules(
    profiles: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds,
) -> DataFrame:
    n_words = col("n_words")
    n_chars = col("n_chars")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    class_distance_sq = _bias_corrected_distance(
        col("nearest.class_distance"),
        size("class_shares"),
        n_chars,
        thresholds.min_judged_chars,
    )
    word_distance_sq = _bias_corrected_distance(
        col("nearest.word_distance"),
        col("nearest.word_bins"),
        n_words,
        thresholds.min_judged_words,
    )
    within_thresholds = (
        class_distance_sq / thresholds.max_class_distance**2
        + word_distance_sq / thresholds.max_word_distance**2
        <= 1
    )
    return _with_columns_once(
        profiles, nearest=_nearest_reference_distances(references)
    ).select(
        "carried.*",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & within_thresholds).alias("kept"),
        *(
            f"nearest.{name}"
            for name in ("reference_lang", "class_distance", "word_distance")
        ),
    )


def _with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row. Catalyst would inline a plain alias into each filter and lambda."""
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _references_to_literal(references: Sequence[LanguageReference]) -> Column:
    return from_json(
        lit(json.dumps([asdict(reference) for reference in references])),
        _REFERENCES_SCHEMA,
    )


def _l1_normalize(values: Sequence[float]) -> tuple[float, ...]:
    total = sum(values)
    return tuple(value / total if total else 1 / len(values) for value in values)


def _with_words(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    df = docs.select(
        struct(*carry).alias("carried"), sanitized_text(), col("lang").cast("string")
    )
    return _with_columns_once(df, words=split_words(col("text"))).withColumn(
        "n_words", size("words")
    )


def _with_histograms(
    df: DataFrame, references: Sequence[LanguageReference]
) -> DataFrame:
    """Add the character counts, ``class_shares``, and ``word_shares`` for each reference that applies to the row."""
    vocabulary = sorted({word for reference in references for word in reference.words})
    df = _with_columns_once(df, rest_0=concat_ws("", "words"), n_chars=length("text"))
    # Strip each class from the previous remainder. Letters go first so that later patterns scan little text.
    for i, pattern in enumerate(_CHAR_CLASS_PATTERNS.values()):
        df = _with_columns_once(
            df, **{f"rest_{i + 1}": regexp_replace(f"rest_{i}", pattern, "")}
        )
    remainder_cols = [f"rest_{i}" for i in range(len(_CHAR_CLASS_PATTERNS) + 1)]
    df = _with_columns_once(
        df, left=array("n_chars", *map(length, remainder_cols), lit(0))
    ).drop(*remainder_cols)
    counts = [
        col("left")[i] - col("left")[i + 1] for i in range(len(remainder_cols) + 1)
    ]
    df = _with_columns_once(
        df,
        word_chars=col("left")[1],
        n_symbols=counts[1 + list(_CHAR_CLASS_PATTERNS).index("symbols")],
        class_shares=array(*(try_divide(count, col("n_chars")) for count in counts)),
        common=F.filter("words", lambda word: word.isin(vocabulary)),
    )
    has_reference = (
        col("lang").isin([reference.lang for reference in references]).eqNullSafe(True)
    )

    def build_word_histogram(reference: Column) -> Column:
        is_applicable = (col("n_words") > 0) & (
            ~has_reference | (reference.lang == col("lang"))
        )
        return when(is_applicable, _word_frequencies(reference.words))

    return _with_columns_once(
        df,
        word_shares=transform(_references_to_literal(references), build_word_histogram),
    )


def _word_frequencies(vocabulary: Column) -> Column:
    """Return the relative frequency of each ``vocabulary`` word in a text, plus a final bin for all other words."""
    counts = transform(
        vocabulary, lambda word: size("common") - size(array_remove("common", word))
    )

    def to_frequencies(word_counts: Column) -> Column:
        oov_count = aggregate(
            word_counts, col("n_words"), lambda acc, count: acc - count
        )
        return transform(
            array_append(word_counts, oov_count), lambda count: count / col("n_words")
        )

    return transform(array(counts), to_frequencies)[0]


def _nearest_reference_distances(references: Sequence[LanguageReference]) -> Column:
    """Return the distances to the nearest reference among those for which the row has a word histogram."""

    def compute_distances(reference: Column, word_shares: Column) -> Column:
        distances = struct(
            jensen_shannon_distance(word_shares, reference.word_shares).alias(
                "word_distance"
            ),
            jensen_shannon_distance(col("class_shares"), reference.class_shares).alias(
                "class_distance"
            ),
            reference.lang.alias("reference_lang"),
            size(word_shares).alias("word_bins"),
        )
        return when(word_shares.isNotNull(), distances)

    return array_min(
        zip_with(_references_to_literal(references), "word_shares", compute_distances)
    )


def _bias_corrected_distance(
    distance: Column, n_bins: Column, n_samples: Column, min_samples: int
) -> Column:
    """Return the squared distance minus its sampling bias, or 0 if there are too few samples or the distance is null."""
    bias = try_divide(n_bins - 1, 8 * math.log(2) * n_samples)
    return greatest(
        when(n_samples >= min_samples, distance * distance - bias), lit(0.0)
    )


def _trigram_keys() -> Column:
    """Pack each trigram's hash (high bits) and position (low bits) into a key, so equal hashes sort together."""

    def pack_key(word: Column, position: Column) -> Column:
        trigram_hash = F.hash(
            word, get("words", position + 1), get("words", position + 2)
        )
        return shiftleft(trigram_hash.cast("long"), _POSITION_BITS).bitwiseOR(
            position.cast("long")
        )

    return transform("words", pack_key)


def _sorted_candidate_trigrams() -> Column:
    """Return trigrams with a repeated hash, sorted by words and position. Sorting all trigrams would cost far more."""

    def hash_matches_previous(index: Column) -> Column:
        return (
            shiftrightunsigned(
                get("keys", index).bitwiseXOR(get("keys", index - 1)), _POSITION_BITS
            )
            == 0
        )

    def get_key_pair(index: Column) -> Column:
        return array(get("keys", index - 1), get("keys", index))

    def key_to_trigram(key: Column) -> Column:
        position = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        words = (
            get("words", position + offset).alias(name)
            for offset, name in enumerate(("first", "second", "third"))
        )
        return struct(*words, position.alias("position"))

    collisions = F.filter(sequence(lit(0), size("keys")), hash_matches_previous)
    return sort_array(
        transform(
            array_distinct(flatten(transform(collisions, get_key_pair))), key_to_trigram
        )
    )


def _count_repeated_words() -> Column:
    """Count the words covered by a repeated trigram, by comparing adjacent entries of the sorted ``windows``."""

    def equals_previous(index: Column) -> Column:
        current = get("windows", index)
        previous = get("windows", index - 1)
        return (
            (current.third == previous.third)
            & (current.second == previous.second)
            & (current.first == previous.first)
        )

    def get_word_positions(index: Column) -> Column:
        return array(
            *(
                get("windows", index - lag).position + offset
                for lag in (0, 1)
                for offset in (0, 1, 2)
            )
        )

    duplicate_indices = F.filter(sequence(lit(0), size("windows")), equals_previous)
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )
