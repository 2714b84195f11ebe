"""Encoding of texts to token ids from a ``tokenizers`` definition, with a cache to avoid re-encoding words."""

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from visitcast.llm.algorithms.arrays import (
    from_binary_array,
    sizes_to_offsets,
    to_binary_array,
)

MAX_REMEMBERED_WORDS = 800_000
MAX_CACHED_CHUNK_BYTES = 32

# An optional space followed by Latin-1 letters in UTF-8, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")

# Byte-level vocabularies map bytes with no visible Latin-1 character to U+0100 and up.
_NON_PRINTABLE_BYTES = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}
_BYTE_TO_CODE_POINT = [_NON_PRINTABLE_BYTES.get(byte, byte) for byte in range(256)]


class TextEncoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer has context-independent token boundaries: after the last letter of a word, and at
    whitespace adjacent to a visible character. Texts are split at these boundaries, and only words missing from the
    per-process cache are tokenized. Any other tokenizer receives whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._boundaries = _boundaries(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and the offsets that delimit each text."""
        content = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        word_offsets = self._word_offsets(content, text_offsets)
        if len(self._known) > MAX_REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = dict(
                islice(self._known.items(), MAX_REMEMBERED_WORDS * 2 // 3)
            )
        words = to_binary_array(content, word_offsets).dictionary_encode()
        lookup = self._known.get
        encoded = [
            lookup(word) or self._encode_word(word)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, id_offsets = from_binary_array(
            pa.array(encoded, pa.binary()).take(words.indices), np.uint32
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _word_offsets(
        self, content: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if self._boundaries is not None:
            before_visible = (
                (content[1:] > ord(" "))
                & (content[1:] <= ord("~"))
                & ~is_boundary[1:-1]
            )
            line_ends = (content[:-1] == ord("\n")) & before_visible
            is_boundary[:-2] |= line_ends | (content[:-1] == ord(" ")) & before_visible
            is_boundary[1:-1] |= line_ends | self._boundaries.take(
                content[:-1].astype(np.uint16) << 8 | content[1:]
            )
        return np.flatnonzero(is_boundary)

    def _encode_word(self, word: bytes) -> bytes:
        if self._boundaries is not None and _PLAIN_WORD.fullmatch(word):
            ids = [
                token.id
                for token in self._model.tokenize(
                    word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        else:
            ids = self._tokenizer.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids
        packed = array("I", ids).tobytes()
        if len(word) <= MAX_CACHED_CHUNK_BYTES:
            self._known[word] = packed
        return packed


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder for a tokenizer's JSON definition, reusing its word cache across tasks."""
    return TextEncoder(definition)


def _boundaries(definition: dict) -> np.ndarray | None:
    """Return a mask of the byte pairs no token can span, or None if this is not a plain byte-level tokenizer."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added = definition.get("added_tokens", ())
    is_plain_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not is_plain_byte_level
        or pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
    ):
        return None
    if any(
        token["lstrip"]
        or token["rstrip"]
        or not re.fullmatch(r"<\S+>", token["content"])
        for token in added
    ):
        return None
    characters = [bytes([byte]) for byte in range(256)]
    is_letter, is_ascii, is_space = (
        np.array(list(map(predicate, characters)))
        for predicate in (bytes.isalpha, bytes.isascii, bytes.isspace)
    )
    is_visible = np.array([b"!" <= character <= b"~" for character in characters])
    boundaries = np.outer(is_letter, is_ascii & ~is_letter) | np.outer(
        is_visible, is_space
    )
    for token in added:
        for pair in pairwise(token["content"].encode()):
            boundaries[pair] = False
    return boundaries.ravel()
