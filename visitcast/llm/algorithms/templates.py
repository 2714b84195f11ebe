"""Tokenization of texts into hash sequences, in literal form and as templates with typed placeholders."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visitcast.llm.algorithms.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    code_points,
    sizes_to_offsets,
    mix64,
)

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English word lists used to classify tokens. A unit is only recognized directly after a number.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen"""
UNITS = """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard
    yards mile miles mg g kg gram grams kilogram kilograms ounce ounces oz lb lbs pound pounds ton tons ml l liter
    liters litre litres cup cups gallon gallons second seconds minute minutes hour hours day days week weeks month
    months year years cent cents dollar dollars euro euros yen rupees mph kph degrees percent"""
PRONOUNS = "he she they him her them his hers their himself herself themselves"
# Words that often start a sentence, so capitalisation should not mark them as names.
COMMON_WORDS = """a after all also an and are as at because before but by calculate can compute determine did do does
    during each every find first for from given how i if in is it its later let next now of on or so solve suppose
    that the then there these this to today was we were what when where which while who why will with yesterday you"""

_OTHER, _LETTER, _DIGIT, _IDEOGRAPH = range(4)
_CHARACTER_TABLE_SIZE = 0x20001


class Tokens(NamedTuple):
    """The tokens of a batch of texts, stored as flat arrays."""

    offsets: np.ndarray  # boundaries of each text's tokens
    kinds: np.ndarray
    literal: np.ndarray  # hash of the lowercased token
    template: (
        np.ndarray
    )  # the literal hash for WORD tokens, otherwise the placeholder hash for the kind


def tokenize(texts: list[str]) -> Tokens:
    """Split texts into words, numbers and single ideographs, ignoring case, punctuation and whitespace.

    Any capitalised word with no other role is classified as a name.
    """
    offsets, literal, is_number, is_capitalised = _hash_tokens(texts)
    hashes, roles = _build_role_lookup()
    role = np.append(roles, -1)[
        pc.index_in(pa.array(literal), hashes).fill_null(-1).to_numpy()
    ]
    is_number |= role == NUMBER
    is_unit = (role == UNIT) & np.roll(is_number, 1)
    is_unit[offsets[offsets < len(literal)]] = False
    conditions = [is_number, is_unit, role == PRONOUN, is_capitalised & (role < 0)]
    kinds = np.select(conditions, [NUMBER, UNIT, PRONOUN, NAME], WORD).astype(np.uint8)
    return Tokens(
        offsets,
        kinds,
        literal,
        np.where(kinds == WORD, literal, mix64(np.arange(5, dtype=np.uint64))[kinds]),
    )


def hash_windows(token_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` token hashes."""
    hashes = np.full(max(0, len(token_hashes) - width + 1), width, np.uint64)
    for shift in range(width):
        hashes += token_hashes[shift : shift + len(hashes)]
        hashes *= GOLDEN_GAMMA
    return hashes


def _hash_tokens(texts: list[str]) -> tuple[np.ndarray, ...]:
    class_table, lowercase_deltas = _build_character_tables()
    texts = [unicodedata.normalize("NFKC", text) for text in texts]
    codes = code_points(" ".join(texts) + " ")
    classes = class_table.take(codes, mode="clip")
    # Treat a period or comma between digits as part of the number.
    between_digits = 1 + np.flatnonzero(
        (classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)
    )
    classes[between_digits[np.isin(codes[between_digits], (ord("."), ord(",")))]] = (
        _DIGIT
    )

    in_token = classes != _OTHER
    starts = np.flatnonzero(
        in_token & (run_start_mask(classes) | (classes == _IDEOGRAPH))
    )
    lowercased = codes + lowercase_deltas.take(codes, mode="clip")
    # Polynomial hash: weight each character by a power of GOLDEN_GAMMA based on its position in the token.
    gaps = np.diff(starts, prepend=0, append=len(codes))
    positions = np.arange(len(codes), dtype=np.int32) - np.repeat(
        np.append(0, starts).astype(np.int32), gaps
    )
    terms = np.cumprod(np.full(gaps.max(), GOLDEN_GAMMA)).take(positions)
    terms *= lowercased * in_token
    hashes = mix64(np.add.reduceat(terms, starts))
    offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return (
        offsets,
        hashes,
        classes[starts] == _DIGIT,
        lowercased[starts] != codes[starts],
    )


@cache
def _build_role_lookup() -> tuple[pa.Array, np.ndarray]:
    offsets, hashes, _, _ = _hash_tokens([NUMBER_WORDS, UNITS, PRONOUNS, COMMON_WORDS])
    return pa.array(hashes), np.repeat(
        [NUMBER, UNIT, PRONOUN, WORD], np.diff(offsets)
    ).astype(np.int8)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build class and lowercase-delta lookup tables by code point. The last entry covers all higher code points."""
    characters = list(map(chr, range(_CHARACTER_TABLE_SIZE)))
    deltas = np.array(
        [ord(character.lower()[0]) - ord(character) for character in characters]
    )
    return np.array(
        list(map(_classify_character, characters)), np.uint8
    ), deltas.astype(np.uint32)


def _classify_character(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if unicodedata.category(character)[0] not in "LM":
        return _OTHER
    return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
