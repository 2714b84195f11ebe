"""License detection: match notice phrases and SPDX tags with Aho-Corasick, then evaluate the SPDX expressions.

The scan is a projection and needs no shuffle. Scores rank documents for review; they are not legal advice.
"""

import re
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from visitcast.llm.tasks import map_texts

# Maps each license notice phrase (lowercase words) to its license family.
NOTICES = {
    "affero general public license": "agpl",
    "all rights reserved": "reserved",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "into the public domain": "cc0",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

# Restrictiveness of each license family, from 0 (unrestricted) to 1 (no license granted). SPDX identifiers are mapped
# to families by longest prefix match.
RESTRICTIVENESS = {
    "0bsd": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "bsd": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "zlib": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "epl": 0.4,
    "mpl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "unknown": 0.9,
    "reserved": 1.0,
}

# A license exception ("WITH") grants extra permissions, so it lowers the score.
EXCEPTION_FACTOR = 0.75

SPDX_TAG = "spdx license identifier"

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SEPARATORS_TO_SPACES = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
)
_AFTER_TAG = re.compile(rb"identifier[\"']?[ \t]*[:=][ \t]*[\"']?")
_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}


class Notice(NamedTuple):
    """A matched notice phrase. ``word`` is the zero-based index of its first word in the text."""

    word: int
    phrase: str
    label: str


@dataclass(frozen=True)
class LicenseScanner:
    """Finds notice phrases and scores their restrictiveness. Labels without a score are scored as ``unknown``."""

    notices: Mapping[str, str] = field(default_factory=NOTICES.copy)
    restrictiveness: Mapping[str, float] = field(default_factory=RESTRICTIVENESS.copy)

    def scan(
        self, text: bytes
    ) -> tuple[int, list[Notice], list[str], list[str], float]:
        """Return the ``scan_licenses`` column values for a single text."""
        text = text.lower()
        words = text.translate(_SEPARATORS_TO_SPACES).split()
        matches = self._find(b" ".join([b"", *words, b""]).decode("latin-1"))
        has_tag = any(notice.phrase == SPDX_TAG for notice in matches)
        word_starts = [word.start() for word in _WORD.finditer(text)] if has_tag else []

        notices = [notice for notice in matches if notice.phrase != SPDX_TAG]
        labels = {notice.label for notice in notices}
        expressions = []
        score = 0.0
        scored_until = 0
        for word_index, phrase, label in matches:
            end_word = word_index + phrase.count(" ") + 1
            # Skip phrases nested in a longer phrase or an expression that has already been scored.
            if end_word <= scored_until:
                continue
            scored_until = end_word
            if phrase != SPDX_TAG:
                score = max(score, self._restriction(label))
            elif tag_match := _AFTER_TAG.match(text, word_starts[end_word - 1]):
                postfix, stop = parse_expression(text, tag_match.end())
                families, expr_score = self.evaluate(postfix or ["unknown"])
                labels = labels | families
                score = max(score, expr_score)
                scored_until = bisect_left(word_starts, stop)
                expressions.append(text[tag_match.end() : stop].decode())
        return len(words), notices, expressions, sorted(labels), score

    def evaluate(self, postfix: list[str]) -> tuple[set[str], float]:
        """Return a postfix expression's license families and restrictiveness (minimum for OR, maximum for AND)."""
        stack: list[tuple[set[str], float]] = []
        for token in postfix:
            if token not in _PRECEDENCE:
                candidates = (
                    name
                    for name in self.restrictiveness
                    if f"{token.rstrip('+')}-".startswith(f"{name}-")
                )
                family = max(candidates, key=len, default="unknown")
                stack.append(({family}, self._restriction(family)))
                continue
            (right_families, right), (left_families, left) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((left_families, left * EXCEPTION_FACTOR))
            else:
                stack.append(
                    (
                        left_families | right_families,
                        (min if token == "or" else max)(left, right),
                    )
                )
        return stack.pop()

    def _restriction(self, label: str) -> float:
        return self.restrictiveness.get(label, RESTRICTIVENESS["unknown"])

    def _find(self, normalized_text: str) -> list[Notice]:
        """Return all phrase and tag matches, sorted by start position and then longest first."""
        matches = sorted(
            (end - len(phrase) - 1, -len(phrase), phrase)
            for end, phrase in self._automaton.iter(normalized_text)
        )
        notices, word_index, prev_start = [], 0, 0
        for start, _, phrase in matches:
            word_index = word_index + normalized_text.count(" ", prev_start, start)
            prev_start = start
            notices.append(
                Notice(
                    word_index,
                    phrase := phrase.encode("latin-1").decode(),
                    self.notices.get(phrase),
                )
            )
        return notices

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in (*self.notices, SPDX_TAG):
            encoded_phrase = phrase.encode().decode("latin-1")
            automaton.add_word(f" {encoded_phrase} ", encoded_phrase)
        automaton.make_automaton()
        return automaton


def parse_expression(text: bytes, start: int = 0) -> tuple[list[str] | None, int]:
    """Parse a lowercase SPDX expression with the shunting-yard algorithm; return its postfix form and end offset.

    Operator precedence is WITH, then AND, then OR. Parsing stops at the end of the line or at the first unexpected
    token. The postfix form is None if an operand or a closing parenthesis is missing at that point.
    """
    postfix = []
    operators = []
    depth = 0
    expects_operand = True
    while match := _TOKEN.match(text, start):
        token = match[1].decode()
        is_operand_or_open_paren = token not in ("and", "or", "with", ")")
        if is_operand_or_open_paren != expects_operand or token == ")" and not depth:
            break
        if token == "(":
            operators.append(token)
            depth += 1
        elif token == ")":
            while (operator := operators.pop()) != "(":
                postfix.append(operator)
            depth -= 1
        elif expects_operand:
            postfix.append(token)
            expects_operand = False
        else:
            while operators and _PRECEDENCE[operators[-1]] >= _PRECEDENCE[token]:
                postfix.append(operators.pop())
            operators.append(token)
            expects_operand = True
        start = match.end()
    return None if expects_operand or depth else postfix + operators[::-1], start


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Return doc_id, n_words, notices (word, phrase, label), expressions, labels and score for each row.

    ASCII letters are lowercased, and words are split on non-alphanumeric ASCII characters. ``notices`` lists every
    phrase match, including nested ones. ``expressions`` holds the expressions that follow SPDX identifier tags;
    malformed ones count as ``unknown``. ``labels`` holds the sorted license families from both. ``score`` is the
    highest restrictiveness of any notice or expression, or 0 if there are none (e.g. for an empty text).
    """
    notices_ddl = "notices array<struct<word long, phrase string, label string>>"
    schema = f"n_words long, {notices_ddl}, expressions array<string>, labels array<string>, score double"
    return map_texts(docs, (scanner or LicenseScanner()).scan, schema)
