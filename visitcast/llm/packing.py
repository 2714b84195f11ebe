"""Pack documents into training sequences, each with a target mixture of sources.

Each source is a token queue ordered by document id. Deficit round-robin interleaves the queues, one window of tokens
per round, and the resulting stream is split into sequences. A document's queue offset is a running total over id
ranges, and is all a task needs to position that document's tokens. No task holds an entire source, and the result
is independent of input partitioning.
"""

import os
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from visitcast.core.cumulative import add_running_totals
from visitcast.core.storage import materialize
from visitcast.llm.algorithms.arrays import (
    run_start_mask,
    from_binary_array,
    sizes_to_offsets,
    concat_ranges,
    to_binary_array,
)
from visitcast.llm.algorithms.round_robin import DeficitRoundRobin
from visitcast.llm.algorithms.tokenizing import text_encoder
from visitcast.llm.tasks import split_batches_by_size, flat_map_texts, id_nulls_last

WINDOW = 1024
SEPARATOR_ID = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# When no proportions are given, the largest sources each get a queue and the rest share one additional queue.
MAX_QUEUES = 64

_PIECES_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    proportions: Mapping[str, float] | None = None,
    window: int = WINDOW,
    tokenizer_file: str | None = None,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a sequence of ``window`` tokens.

    Returns one row per piece: doc_id, source, start and length (within the document's token ids), doc_tokens,
    sequence_id, offset (within the sequence) and ids (32-bit little-endian). Only the last sequence may be partial.

    ``proportions`` sets each source's target share of a sequence and defaults to its share of the corpus. Unlisted
    sources, including null, form one queue with the remaining share. No tokens are dropped: once a source is
    exhausted, its share is redistributed to the others. ``separator_id`` is appended to each document's token ids, so
    an empty document has one token. Duplicate rows are packed once per occurrence.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine. It defaults to ``DEFAULT_TOKENIZER``
    in the directory set by the TOKENIZER_DIR environment variable.
    """
    if window < 1 or any(not share >= 0 for share in (proportions or {}).values()):
        raise ValueError("window must be positive and no proportion may be negative")
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_json = path.read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(text_encoder(tokenizer_json).vocabulary_size, separator_id + 1)
        <= 1 << 16
        else "<u4"
    )
    tokenized = _tokenize(docs, tokenizer_json, separator_id, id_type)

    # Queue 0 is shared by all sources without a dedicated queue.
    sources = sorted(proportions) if proportions else _get_largest_sources(tokenized)
    source_array = array(*map(lit, sources)).cast("array<string>")
    queued = tokenized.withColumn(
        "queue", coalesce(array_position(source_array, col("source")), lit(0))
    )
    tokens_by_queue = dict(queued.groupBy("queue").agg(F.sum("doc_tokens")).collect())
    queue_lengths = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    weights = queue_lengths
    if proportions:
        weights = [
            max(0.0, round(1 - sum(proportions.values()), 9)),
            *map(proportions.get, sources),
        ]
    schedule = DeficitRoundRobin(queue_lengths, weights, window)

    sizes = queued.select(
        "queue",
        struct(id_nulls_last().alias("id"), "checksum", "row").alias("turn"),
        "doc_tokens",
    )
    queue_offsets = add_running_totals(sizes, ["queue"], "turn", ["doc_tokens"])
    queue_offsets = queue_offsets.selectExpr(
        "turn.row", "queue", "doc_tokens_running - doc_tokens AS first"
    )
    with_offsets = tokenized.join(queue_offsets, "row").select(
        "doc_id", "source", "queue", "first", "ids"
    )
    return with_offsets.mapInArrow(
        partial(_split_into_pieces, schedule, window, id_type),
        f"doc_id long, source string, {_PIECES_SCHEMA}",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, padding_id: int = SEPARATOR_ID
) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, ids (as in ``pack_documents``) and piece start offsets.

    A short sequence is padded to ``window`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    n_padded_bytes = expr(f"int(4 * IF(bit_count(n_tokens) = 1, n_tokens, {window}))")
    padded_ids = call_function(
        "rpad", ids, n_padded_bytes, lit(padding_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        col("pieces.offset").alias("piece_offsets"),
    )


def _tokenize(
    docs: DataFrame, tokenizer_json: str, separator_id: int, id_type: str
) -> DataFrame:
    """Tokenize each row and assign it a row id. The result is materialized because tokenization is expensive."""

    def encode(texts: list[bytes]) -> tuple:
        ids, offsets = text_encoder(tokenizer_json).encode(texts)
        ids = np.insert(ids.astype(id_type), offsets[1:], separator_id)
        offsets = offsets + np.arange(len(offsets))
        return np.arange(len(texts)), np.diff(offsets), to_binary_array(ids, offsets)

    df = docs.select(col("doc_id").cast("long"), col("source").cast("string"), "text")
    df = flat_map_texts(df, encode, "doc_tokens long, ids binary", ["doc_id", "source"])
    df = df.withColumns(
        {"checksum": xxhash64("source", "ids"), "row": monotonically_increasing_id()}
    )
    return materialize(df, "tokens")


def _get_largest_sources(tokenized: DataFrame) -> list[str]:
    sizes = (
        tokenized.filter("source IS NOT NULL")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    return sorted(
        row.source
        for row in sizes.orderBy(desc("tokens"), "source").limit(MAX_QUEUES).collect()
    )


def _split_into_pieces(
    schedule: DeficitRoundRobin,
    window: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each document into pieces at queue switches and sequence boundaries."""
    for batch in split_batches_by_size(batches, "ids"):
        ids, offsets = from_binary_array(batch["ids"], id_type)
        sizes = np.diff(offsets)
        rows, positions, lengths = _runs(
            schedule, batch["queue"].to_numpy(), batch["first"].to_numpy(), sizes
        )

        n_pieces = (positions + lengths - 1) // window - positions // window + 1
        sequence_ids = concat_ranges(positions // window, n_pieces)
        rows, starts, ends = (
            np.repeat(column, n_pieces)
            for column in (rows, positions, positions + lengths)
        )
        starts = np.maximum(starts - sequence_ids * window, 0)
        ends = np.minimum(ends - sequence_ids * window, window)
        piece_bounds = sizes_to_offsets(ends - starts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "source": batch["source"].take(rows),
                "start": piece_bounds[:-1] - offsets[rows],
                "length": ends - starts,
                "doc_tokens": sizes[rows],
                "sequence_id": sequence_ids,
                "offset": starts,
                "ids": to_binary_array(ids.astype("<u4"), piece_bounds),
            }
        )


def _runs(
    schedule: DeficitRoundRobin,
    queues: np.ndarray,
    queue_offsets: np.ndarray,
    sizes: np.ndarray,
) -> tuple:
    """Return the row index, stream position and length of each document's contiguous runs, in input token order."""
    segments = []
    for queue in np.unique(queues):
        queue_rows = np.flatnonzero(queues == queue)
        doc_indices, positions, lengths = schedule.turns(
            queue, queue_offsets[queue_rows], sizes[queue_rows]
        )
        segments.append((queue_rows[doc_indices], positions, lengths))
    rows, positions, lengths = map(np.concatenate, zip(*segments))
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    positions = positions[order]
    offsets = sizes_to_offsets(lengths[order])
    run_starts = np.flatnonzero(run_start_mask(rows, positions - offsets[:-1]))
    return (
        rows[run_starts],
        positions[run_starts],
        np.diff(offsets[run_starts], append=offsets[-1]),
    )
