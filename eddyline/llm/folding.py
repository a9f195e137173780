"""Text normalization for common word obfuscations: homoglyphs, invisible characters and leetspeak."""

from __future__ import annotations

import re
import unicodedata

# Cyrillic, Greek and a few rare Latin homoglyphs, keyed by the ASCII letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Soft hyphen, zero-width space, non-joiner and joiner, word joiner, byte order mark.
_INVISIBLE_CHARS = "­​‌‍⁠﻿"

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")

_NORMALIZATION_TABLE = {
    ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_NORMALIZATION_TABLE |= dict.fromkeys(map(ord, _INVISIBLE_CHARS))
_OBFUSCATED_CHAR_PATTERN = re.compile(f"[{''.join(map(chr, _NORMALIZATION_TABLE))}]")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")
_WORD_PATTERN = re.compile(r"\w+")


def normalize_words(text: str) -> list[str]:
    """Split text into deobfuscated, case-folded words. Accents are preserved because they distinguish words."""
    if not text.isascii():
        text = unicodedata.normalize(
            "NFKC",
            (
                text.translate(_NORMALIZATION_TABLE)
                if _OBFUSCATED_CHAR_PATTERN.search(text)
                else text
            ),
        )
    return _WORD_PATTERN.findall(
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text.casefold()).replace("_", " ")
    )


def _decode_leetspeak(found: re.Match) -> str:
    """Decode digits and symbols adjacent to a letter. Standalone numbers and trailing punctuation are not decoded."""
    chars, (start, end) = found[0], found.span()
    after_letter = found.string[start - 1 : start].isalpha()
    before_letter = found.string[end : end + 1].isalpha()
    if before_letter:
        return (chars if after_letter else chars.replace("!", " ")).translate(
            _LEETSPEAK_TABLE
        )
    if after_letter:
        return f"{chars.rstrip('@$!').translate(_LEETSPEAK_TABLE)} "
    return chars
