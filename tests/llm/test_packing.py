"""Tests that packing round-trips exactly and that its schedule matches a token-by-token round-robin reference."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, create_docs_df, generate_text
from visitcast.llm import packing, queries
from visitcast.llm.algorithms import tokenizing
from visitcast.llm.algorithms.arrays import concat_ranges
from visitcast.llm.algorithms.round_robin import DeficitRoundRobin


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], packing.DEFAULT_TOKENIZER).read_text()


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_full_sequences(pieces, sequence_length):
    total_tokens = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(
            total_tokens, sequence_length
        )
        assert 0 < piece.length <= sequence_length - piece.offset
        total_tokens += piece.length


def test_per_word_encoding_matches_full_text_encoding(definition, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 300)
    rng = random.Random(1)
    encoder = tokenizing.TextEncoder(definition)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x1c",
        "'s",
        "'",
        "a",
        "ll",
        "é",
        "×",
        "í",
        "7",
        ".",
        "|",
        "🚗",
    ]
    fragments.append("<|endoftext|>")
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(300)
        ]
        ids, offsets = encoder.encode([text.encode() for text in texts])
        assert [[*token_ids, 0] for token_ids in np.split(ids, offsets[1:-1])] == list(
            map(ids_of, texts)
        )


def reference_round_robin(lengths, shares, tokens_per_round):
    """Return each token's queue index under deficit round-robin, tracking deficits in units of 1/65,536 token."""
    remaining = np.array(lengths)
    deficits = np.zeros(len(lengths), int)
    stream = []
    while remaining.any():
        weights = np.where(remaining > 0, shares, 0)
        weights = weights if weights.any() else np.where(remaining > 0, lengths, 0)
        deficits += np.ceil(weights / weights.sum() * (tokens_per_round << 16)).astype(
            int
        )
        for queue in range(len(lengths)):
            while remaining[queue] and deficits[queue] >= 1 << 16:
                stream.append(queue)
                remaining[queue] -= 1
                deficits[queue] -= 1 << 16
    return np.array(stream)


@pytest.mark.parametrize(
    "shares", [[1, 1, 1, 1], [70, 20, 9, 1], [0, 3, 0, 1000], [0, 0, 0, 0]]
)
def test_schedule_matches_sequential_reference_for_any_token_range(shares):
    lengths = [900, 37, 0, 411]
    schedule = DeficitRoundRobin(lengths, shares, 16)
    stream = reference_round_robin(lengths, shares, 16)
    for queue in (0, 1, 3):
        expected = np.flatnonzero(stream == queue).tolist()
        starts, counts = np.array([0, 5, 11, lengths[queue] - 3]), np.array(
            [lengths[queue], 1, 20, 3]
        )
        range_indices, positions, sizes = schedule.turns(queue, starts, counts)
        assert concat_ranges(positions, sizes).tolist() == [
            expected[token_index] for token_index in concat_ranges(starts, counts)
        ]
        assert np.bincount(range_indices, sizes).tolist() == counts.tolist()


def test_query_packs_each_token_once_and_preserves_source_mix(
    spark, corpus_dir, corpus_texts, ids_of
):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert_full_sequences(pieces, 1024)
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in corpus_texts.items()
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }

    counts_by_source = defaultdict(lambda: np.zeros(packed_counts.total() // 1024 + 1))
    for piece in pieces:
        counts_by_source[piece.source][piece.sequence_id] += piece.length
    for tokens_per_sequence in counts_by_source.values():
        assert (
            np.abs(
                tokens_per_sequence[1:-2]
                - 1024 * tokens_per_sequence.sum() / packed_counts.total()
            ).max()
            < 10
        )


def test_target_mix_holds_until_source_is_exhausted_regardless_of_partitioning(spark):
    docs = create_docs_df(
        spark,
        [(i, generate_text(i, 40), "web" if i % 3 else "books") for i in range(60)]
        + [(99, "last", None)],
    )
    pieces = packing.pack_documents(
        docs, {"web": 0.3, "books": 0.7}, window=64
    ).collect()
    assert_full_sequences(pieces, 64)
    book_token_counts = Counter()
    for piece in pieces:
        book_token_counts[piece.sequence_id] += piece.length * (piece.source == "books")
    cumulative_counts = np.cumsum(
        [
            book_token_counts[sequence_id]
            for sequence_id in range(int(book_token_counts.total() / 44.8))
        ]
    )
    assert (
        np.abs(
            cumulative_counts - 44.8 * np.arange(1, len(cumulative_counts) + 1)
        ).max()
        < 2
    )
    assert max(pieces, key=lambda piece: (piece.sequence_id, piece.offset)).doc_id == 99
    assert set(
        packing.pack_documents(
            docs.coalesce(1), {"web": 0.3, "books": 0.7}, window=64
        ).collect()
    ) == set(pieces)


def test_round_trips_edge_case_long_and_duplicate_rows(spark, ids_of, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 2)
    rows = [
        *((i, text, f"source {i % 4}") for i, text in enumerate(EDGE_CASE_TEXTS)),
        (20, generate_text(1, 9000), None),
    ]
    rows += [(None, "no id", ""), (30, "twice", "x"), (30, "twice", "x")]
    pieces_df = packing.pack_documents(create_docs_df(spark, rows), window=100)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(pieces_df, 100).collect()
    }
    assert {len(ids) for ids in sequences.values()} <= {100, 1, 2, 4, 8, 16, 32, 64}
    unpacked = Counter(
        (piece.doc_id, piece.start + i, sequences[piece.sequence_id][piece.offset + i])
        for piece in pieces_df.collect()
        for i in range(piece.length)
    )
    assert unpacked == Counter(
        (doc_id, *token)
        for doc_id, text, _ in rows
        for token in enumerate(ids_of(text))
    )


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(create_docs_df(spark, [])).collect() == []
