"""Test byte-pair encoding and decoding against the ``tokenizers`` library."""

from __future__ import annotations

import os
import random
import string
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eddyline.llm.bpe import BytePairTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, frame

VOCABULARY_PATH = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
OURS = BytePairTokenizer.from_file(VOCABULARY_PATH)
LIBRARY = Tokenizer.from_file(str(VOCABULARY_PATH))

TEXT_FRAGMENTS = [
    *"aaeth.=0'  \n\t\x1c\x85\xa0é中\U0001f600",
    "'ll",
    "'S",
    " the",
    "<|endoftext|>",
    "<|endoftext|",
    "aaaaaaa",
]


def reference_token_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def assert_same_ids(texts: list[str]) -> None:
    ids, counts = OURS.ids_of(texts)
    for text, actual_ids in zip(texts, np.split(ids, np.cumsum(counts))):
        assert actual_ids.tolist() == reference_token_ids(text), ascii(text[:80])
    assert OURS.texts_of(ids, counts) == texts


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference(texts):
    assert_same_ids(texts)


def test_pretokenization_matches_reference_for_every_character():
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    assert_same_ids(
        [
            "".join(f"{chr(code)}'s" for code in code_points[start : start + 64])
            for start in range(0, len(code_points), 64)
        ]
    )


@pytest.mark.parametrize("number", range(3))
def test_very_long_words(number):
    rng = random.Random(number)
    alphabets = [string.ascii_lowercase, "ab", "-=*", "01", "éa中"]
    runs = "".join(rng.choice("-=_.") * rng.randrange(1, 700) for _ in range(100))
    assert_same_ids(
        [
            "".join(
                rng.choice("aelos") * rng.choice([1, 1, 2, 3, 127, 256, 301])
                for _ in range(400)
            )
        ]
    )
    assert_same_ids(
        [
            "a" * 100_001,
            " " * 5_000,
            runs,
            *("".join(rng.choices(alphabet, k=30_000)) for alphabet in alphabets),
        ]
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_256), max_size=12))
def test_decoding_arbitrary_ids_matches_reference(ids):
    expected = LIBRARY.decode(ids, skip_special_tokens=False)
    assert OURS.texts_of(np.array(ids, np.int32), np.array([len(ids)])) == [expected]


def test_special_tokens_can_be_encoded_as_plain_text():
    ids, _ = BytePairTokenizer.from_file(
        VOCABULARY_PATH, match_special_tokens=False
    ).ids_of(["<|endoftext|>"])
    assert ids.tolist() == reference_token_ids("<|") + reference_token_ids(
        "endoftext|>"
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="only byte-level"):
        BytePairTokenizer.from_file(VOCABULARY_PATH.with_name("word_bpe_49k.json"))


def test_dataframe_round_trip_preserves_text(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000, "cc")]),
        (3, "one"),
        (None, "no id"),
    ]
    docs_df = documents(spark, rows)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows(
        OURS.round_trip(docs_df),
        [(doc_id, reference_token_ids(text), text) for doc_id, text in texts],
    )
    assert_same_rows(OURS.decode(OURS.encode(docs_df)), texts)
    assert OURS.decode(OURS.encode(documents(spark, []))).collect() == []


def test_null_and_unknown_ids_are_skipped(spark):
    tokens_df = frame(
        spark,
        [(1, None), (2, [64, None, -1, 2**40, 65])],
        "doc_id long, ids array<long>",
    )
    assert_same_rows(OURS.decode(tokens_df), [(1, ""), (2, "ab")])
