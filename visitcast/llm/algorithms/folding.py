"""Text normalisation that reverses common obfuscation: mixed case, homoglyphs, invisible characters and leetspeak."""

import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np

from visitcast.llm.algorithms.arrays import code_points

# Maps Latin letters to their homoglyphs in Cyrillic, Greek and other scripts.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "м",
    "n": "ηո",
    "o": "оοօ",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
    "z": "ζ",
}

# Leetspeak substitutions. "1", "!" and "|" can each mean i or l, so all are normalised to "1".
SUBSTITUTIONS = dict(zip("0345789@$!|", "oeastbgas11"))

_WORD_INTERIOR_TABLE = str.maketrans(SUBSTITUTIONS)
_WORD_EDGE_TABLE = str.maketrans(
    {symbol: letter for symbol, letter in SUBSTITUTIONS.items() if symbol not in "@!|"}
)
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!|]+")
_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}

# Beyond the first two Unicode planes there are only ideographs and special-purpose characters, which are not folded.
_FOLD_TABLE_SIZE = 0x20000
_DROPPED, _SPACE = 0, ord(" ")
_MAX_AMBIGUOUS_LETTERS = 5


def fold_text(text: str) -> str:
    """Return the normalised words of ``text``, with exactly one space before, between and after them.

    Diacritics are preserved because they distinguish words in most languages that use them.
    """
    codes = code_points(
        _LEETSPEAK_PATTERN.sub(
            _decode_leetspeak, f" {unicodedata.normalize('NFC', text)} "
        )
    )
    codes = np.where(
        codes < _FOLD_TABLE_SIZE, _fold_table().take(codes, mode="clip"), codes
    )
    codes = codes[codes != _DROPPED]
    in_word = codes != _SPACE
    return (
        codes[np.append(True, in_word[1:] | in_word[:-1])].tobytes().decode("utf-32-le")
    )


def generate_spelling_variants(folded_term: str) -> Iterator[str]:
    """Generate variants with each i and l kept or replaced by 1. If there are too many, replace all or none."""
    if folded_term.count("i") + folded_term.count("l") > _MAX_AMBIGUOUS_LETTERS:
        return iter((folded_term, re.sub("[il]", "1", folded_term)))
    return map(
        "".join,
        product(
            *(letter + "1" if letter in "il" else letter for letter in folded_term)
        ),
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits and symbols adjacent to a letter. At word boundaries, most symbols are treated as punctuation."""
    prev_is_alpha = run.string[run.start() - 1].isalpha()
    next_is_alpha = run.string[run.end()].isalpha()
    if prev_is_alpha and next_is_alpha:
        return run[0].translate(_WORD_INTERIOR_TABLE)
    return (
        run[0].translate(_WORD_EDGE_TABLE)
        if (prev_is_alpha or next_is_alpha) and "$$$" not in run[0]
        else run[0]
    )


@cache
def _fold_table() -> np.ndarray:
    return np.array(
        [_fold_character(chr(code_point)) for code_point in range(_FOLD_TABLE_SIZE)],
        np.uint32,
    )


def _fold_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf":
        return _DROPPED
    folded = unicodedata.normalize("NFKC", character)
    folded = (folded if len(folded) == 1 else character).lower()[0]
    return (
        ord(_HOMOGLYPH_TO_LATIN.get(folded, folded))
        if folded.isalnum() or category.startswith("M")
        else _SPACE
    )
