"""Byte-level BPE encoding and decoding with a pretrained vocabulary, using vectorized NumPy merge rounds.

The symbols of all distinct words in a chunk of text are stored in one flat array. Each round merges the lowest-ranked
pair in every word, then looks up the ranks of the new pairs by binary search over the sorted pair keys.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce
from pyspark.sql.types import StructType

from eddyline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    chunk_by_budget,
)
from eddyline.llm.batches import to_list_array, map_texts
from eddyline.llm.pretokens import character_classes, flag_word_starts

# Bytes that map to themselves in a vocabulary file. All other bytes map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_CONTINUATION_BYTE = 0x80
_NO_MERGE = np.iinfo(np.int32).max

# Larger chunks have fewer distinct words per byte.
_CHUNK_BYTES = 1 << 20
_TOKENS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class BytePairTokenizer:
    """Byte-level BPE tokenizer that stores its vocabulary in a few megabytes of flat arrays.

    ``pair_keys`` holds the mergeable id pairs in ascending order and ``pair_ranks`` their ranks. ``merged`` maps each
    rank to the resulting token id. Token ``i`` is ``token_bytes[token_bounds[i] : token_bounds[i + 1]]``.
    """

    classes: np.ndarray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    token_bytes: np.ndarray
    token_bounds: np.ndarray
    added_tokens: dict[str, int]

    @classmethod
    def from_file(
        cls, path: str | Path, match_special_tokens: bool = True
    ) -> BytePairTokenizer:
        """Load a tokenizer from a ``tokenizers`` JSON file. The file is only read on the driver.

        Special tokens in the input are encoded as their ids if ``match_special_tokens`` is set, else as ordinary text.
        Raises ``ValueError`` if the file does not define plain byte-level BPE.
        """
        config = json.loads(Path(path).read_text("utf-8"))
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(non_printable, 0x100)
        )
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        return cls(
            classes=character_classes(),
            byte_ids=np.array(
                [
                    vocab[chr(code)]
                    for code in sorted(byte_decoder, key=byte_decoder.get)
                ],
                np.int32,
            ),
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.int32),
            merged=np.array([vocab[left + right] for left, right in merges], np.int32),
            token_bytes=np.frombuffer(b"".join(tokens), np.uint8),
            token_bounds=lengths_to_offsets([len(token) for token in tokens]),
            added_tokens={
                t["content"]: t["id"]
                for t in added_tokens
                if match_special_tokens or not t["special"]
            },
        )

    def encode(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Tokenize each row's full ``text`` and return the ``carry`` columns and the token ``ids``.

        Null or empty text produces no ids. Duplicate rows are preserved. Does not shuffle.
        """
        return map_texts(docs, self._encode, "ids array<int>", carry, _CHUNK_BYTES)

    def decode(
        self, tokens: DataFrame, carry: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Decode each row's ``ids`` and return the ``carry`` columns and the ``decoded`` text.

        A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        valid_ids = F.filter(
            "ids", lambda token: token.between(0, len(self.token_bounds) - 2)
        ).cast("array<int>")
        input_df = tokens.select(
            *carry, coalesce(valid_ids, array()).alias("_known_ids")
        )
        schema = StructType(input_df.schema.fields[:-1]).add("decoded", "string")

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = batch.columns[-1].value_lengths().to_numpy()
                for chunk in chunk_by_budget(counts, _TOKENS_PER_STEP):
                    *passthrough, ids = batch[chunk].columns
                    texts = pa.array(
                        self.texts_of(ids.flatten().to_numpy(), counts[chunk]),
                        pa.string(),
                    )
                    yield pa.record_batch([*passthrough, texts], schema.names)

        return input_df.mapInArrow(decode_batches, schema)

    def round_trip(
        self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Encode and decode in a single Python pass, returning the ``encode`` columns plus ``decoded``."""
        return map_texts(
            docs,
            self._round_trip,
            "ids array<int>, decoded string",
            carry,
            _CHUNK_BYTES,
        )

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""
        words, text_offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        tokens, counts = self._merge(
            *self._symbols(dict_encoded.dictionary), len(dict_encoded.dictionary)
        )
        word_ids = dict_encoded.indices.to_numpy()
        ids = tokens[
            concat_ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])
        ]
        return ids, np.diff(lengths_to_offsets(counts[word_ids])[text_offsets])

    def texts_of(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Decode flattened ``ids``, given the token count per text. All ids must be valid."""
        starts = self.token_bounds[ids]
        lengths = self.token_bounds[ids + 1] - starts
        data = self.token_bytes[concat_ranges(starts, lengths)].tobytes()
        offsets = lengths_to_offsets(lengths)[lengths_to_offsets(counts)].tolist()
        return [
            data[start:end].decode(errors="replace") for start, end in pairwise(offsets)
        ]

    def _encode(self, texts: list[str]) -> list:
        return [to_list_array(*self.ids_of(texts))]

    def _round_trip(self, texts: list[str]) -> list:
        ids, counts = self.ids_of(texts)
        return [to_list_array(ids, counts), self.texts_of(ids, counts)]

    def _split(self, texts: list[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Pre-tokenize texts, returning the words and each text's word offsets. An added token counts as one word."""
        joined = "".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        added_pattern = re.compile(
            "|".join(map(re.escape, sorted(self.added_tokens, key=len, reverse=True)))
        )
        matches = (
            match
            for span in pairwise(text_offsets)
            for match in added_pattern.finditer(joined, *span)
        )
        spans = np.array(
            [match.span() for match in matches] if self.added_tokens else [], np.int64
        ).reshape(-1, 2)

        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_word_start = flag_word_starts(
            code_points, self.classes, np.append(text_offsets, spans)
        )
        is_word_start[concat_ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)] = (
            False
        )
        offsets = np.flatnonzero(is_word_start)

        data = f"{joined} ".encode()
        char_starts = np.flatnonzero(
            np.frombuffer(data, np.uint8) & 0xC0 != _CONTINUATION_BYTE
        )
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (char_starts[offsets], data))
        )
        return words, np.searchsorted(offsets, text_offsets)

    def _symbols(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged symbol ids and the word index of each. An added token is a single symbol."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words) + 1)
        symbols = self.byte_ids[np.frombuffer(data, np.uint8, offsets[-1])]
        for token, token_id in self.added_tokens.items():
            if (word_id := words.index(token).as_py()) >= 0:
                symbols[offsets[word_id] : offsets[word_id + 1]] = -1
                symbols[offsets[word_id]] = token_id
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        return symbols[symbols >= 0], word_ids[symbols >= 0]

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the rank of the pair starting at each position, or ``_NO_MERGE`` if it has none or spans words."""
        keys = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        key_indices = np.searchsorted(self.pair_keys, keys).clip(
            max=len(self.pair_keys) - 1
        )
        same_word = (positions + 1 < len(symbols)) & (
            word_ids[positions] == word_ids.take(positions + 1, mode="clip")
        )
        return np.where(
            same_word & (self.pair_keys[key_indices] == keys),
            self.pair_ranks[key_indices],
            _NO_MERGE,
        )

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return flattened tokens and per-word counts. Fully merged words skip later rounds."""
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        max_token_length = np.diff(self.token_bounds).max()
        while len(symbols):
            starts = find_run_starts(word_ids)
            lengths = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))
            if lengths.max() > 3 * max_token_length:
                min_ranks = _min_nearby_rank(ranks, lengths, max_token_length)
            positions = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE)), ranks
            )
            symbols[positions] = self.merged[ranks[positions]]
            is_active[positions + 1] = False
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            positions = np.searchsorted(remaining, positions)
            changed = np.concatenate([positions[positions > 0] - 1, positions])
            ranks[changed] = self._ranks(symbols, word_ids, changed)
        tokens, word_ids = map(np.concatenate, zip(*finished, strict=True))
        return tokens[np.argsort(word_ids, kind="stable")], np.bincount(
            word_ids, minlength=num_words
        )


def _min_nearby_rank(ranks: np.ndarray, lengths: np.ndarray, radius: int) -> np.ndarray:
    """Return, for each pair, the minimum rank in its word over at least ``radius`` symbols on either side.

    No token is longer than ``radius``, so more distant merges cannot consume a symbol of a locally minimal pair. This
    lets a very long word merge at many positions per round and finish in a few hundred rounds regardless of length.
    """
    positions = concat_ranges(0, lengths)
    block_starts = np.flatnonzero(positions % radius == 0)
    block_min = np.minimum.reduceat(ranks, block_starts)
    continues_word = positions[block_starts] > 0
    prev_min = np.where(continues_word, np.roll(block_min, 1), block_min)
    next_min = np.where(np.roll(continues_word, -1), np.roll(block_min, -1), block_min)
    return np.repeat(
        np.minimum.reduce([prev_min, block_min, next_min]),
        np.diff(block_starts, append=len(ranks)),
    )


def _drop_overlapping_pairs(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair in a consecutive run, as in "aaaa". Skip runs whose first pair is not in ``positions``."""
    starts = find_run_starts(positions - np.arange(len(positions)))
    lengths = np.diff(starts, append=len(positions))
    has_run_start = ranks[positions[starts] - 1] != ranks[positions[starts]]
    return positions[
        (concat_ranges(0, lengths) % 2 == 0) & np.repeat(has_run_start, lengths)
    ]


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
        or not model["merges"]
    ):
        raise ValueError(
            "only byte-level BPE without normaliser, prefix space or word markers is supported"
        )
