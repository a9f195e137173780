r"""Vectorised pre-tokenisation for byte-level BPE: find the word boundaries that merges never cross.

The boundaries match those of the regular expression

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Character classes come from Arrow's Unicode tables, which match those of the ``tokenizers`` library. Python's own
tables and regular expressions recognise different sets of letters.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# English contraction suffixes, each of which forms one pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SURROGATES = slice(0xD800, 0xE000)
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[_SURROGATES] = code_points[_INFORMATION_SEPARATORS] = 0
    characters = pa.array(code_points.view("U1"))
    predicates = pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    return np.select(masks, [_LETTER, _NUMBER, _SPACE], _OTHER).astype(np.uint8)


def flag_word_starts(
    code_points: np.ndarray, class_table: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Flag each word start in ``code_points`` and the end of the last word. ``text_bounds`` holds the text offsets."""
    char_classes = class_table.take(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_bounds] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace character before a word from its run. If it is a plain space, attach it to the word.
    last_spaces = np.flatnonzero(
        (char_classes == _SPACE) & is_start[1:] & ~is_text_boundary[1:]
    )
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_text_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1] = False
        is_start[positions + 1 + len(suffix)] = True
    return is_start
