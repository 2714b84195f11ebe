"""Detection of benchmark items in a corpus, even when their numbers, names and units have been changed.

Items and documents are split into sliding token windows, with those slots replaced by typed placeholders, and joined
on the window hash. Windows that match at the same relative offset form a passage. A passage counts only if its slots
are consistent: values repeated in the item must be repeated in the document, and distinct names must stay distinct.
Literal windows are joined too, so verbatim copies are found regardless of capitalisation.

A size-bounded Bloom filter of the benchmark's windows drops nearly all other windows before the join. The benchmark
is broadcast if its measured size is small; otherwise windows shared by many documents are salted. Documents with
identical benchmark overlap are deduplicated before matching, so a phrase common to many items and many documents
does not produce their cross product.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lit,
    struct,
    xxhash64,
)

from visitcast.core.joins import join_lookup
from visitcast.core.storage import materialize
from visitcast.llm.algorithms.arrays import GOLDEN_GAMMA, sizes_to_offsets
from visitcast.llm.algorithms.templates import (
    NAME,
    PRONOUN,
    WORD,
    Tokens,
    tokenize,
    hash_windows,
)
from visitcast.llm.joins import salted_join
from visitcast.llm.tasks import flat_map_texts

WINDOW_TOKENS = 8
MIN_MATCHED_TOKENS = 13

# Minimum tokens per item and fixed words per template window. Fewer would match ordinary prose and tables.
MIN_FIXED_TOKENS = 4

# The Bloom filter uses about 64 bits per window, clamped to these powers of two (8 KB to 32 MB).
_BLOOM_LOG2_BITS_RANGE = (16, 28)
_BLOOM_PROBES = 3

# A slot is encoded as the hash of its value, with the token kind in the lowest bits.
_KIND_MASK = 7
_WINDOWS_SCHEMA = "place long, width int, is_literal boolean, hash long, slots array<long>, n_tokens long"
_SHARED_COLUMNS = ("hash", "is_literal", "place", "slots")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_tokens: int = MIN_MATCHED_TOKENS,
) -> DataFrame:
    """Return one row per matching document and benchmark item: doc_id, item_id, n_matched, coverage and is_verbatim.

    An item matches if consistent passages cover at least ``min_tokens`` of its tokens, or all of a shorter item.
    ``coverage`` is the fraction of tokens covered; ``is_verbatim`` means all covered tokens matched literally. Items
    under ``MIN_FIXED_TOKENS`` tokens, including empty ones, never match. Duplicate rows in either table count once.
    """
    doc_overlaps, leaks = _find_leaks_by_overlap(docs, benchmark, window, min_tokens)
    return salted_join(doc_overlaps, leaks, "overlap", "doc_id").select(
        "doc_id", *leaks.drop("overlap").columns
    )


def score_contamination(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Return each row's doc_id, contaminated, n_items and maximum ``find_leaks`` coverage (zeros if it is clean)."""
    doc_overlaps, leaks = _find_leaks_by_overlap(docs, benchmark, **settings)
    leaks = leaks.groupBy("overlap").agg(
        count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    leaks = salted_join(doc_overlaps, leaks, "overlap", "doc_id").withColumnRenamed(
        "doc_id", "leaking_id"
    )
    joined = docs.select("doc_id").join(leaks, expr("doc_id <=> leaking_id"), "left")
    metric_cols = ["n_items", "coverage"]
    return joined.fillna(0, metric_cols).selectExpr(
        "doc_id", "n_items > 0 AS contaminated", *metric_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop all rows whose doc_id is reported by ``find_leaks``."""
    doc_overlaps, leaks = _find_leaks_by_overlap(docs, benchmark, **settings)
    contaminated_ids = salted_join(
        doc_overlaps, leaks.select("overlap").distinct(), "overlap", "doc_id"
    )
    # Materialize the ids so Spark knows their size before deciding whether to shuffle the documents.
    contaminated_ids = materialize(
        contaminated_ids.selectExpr("doc_id AS leaking_id"), "leaking-ids"
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["leaking_id"]),
        "left_anti",
    )


def overlaps(shared_windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group documents that have the same windows at the same relative positions.

    Returns the ``(doc_id, overlap)`` mapping and each overlap's deduplicated windows. An overlap is identified by a
    128-bit fingerprint, and its positions are relative to its first window.
    """
    by_doc = Window.partitionBy("doc_id")
    deduped = shared_windows.select("doc_id", *_SHARED_COLUMNS).distinct()
    aligned = deduped.withColumn("place", col("place") - F.min("place").over(by_doc))
    hashes = (
        bit_xor(xxhash64(lit(half), *_SHARED_COLUMNS)).over(by_doc).alias(half)
        for half in ("high", "low")
    )
    fingerprinted = materialize(
        aligned.withColumn("overlap", struct(*hashes)), "overlaps"
    )
    return (
        fingerprinted.select("doc_id", "overlap").distinct(),
        fingerprinted.drop("doc_id").distinct(),
    )


def _find_leaks_by_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_tokens: int = MIN_MATCHED_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(doc_id, overlap)`` mapping and the ``find_leaks`` rows keyed by overlap instead of doc_id."""
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item", xxhash64("item_id", "text"))
    )
    item_windows = flat_map_texts(
        items,
        partial(_extract_item_windows, window),
        _WINDOWS_SCHEMA,
        ["item_id", "item"],
    )
    item_windows = materialize(item_windows, "benchmark-windows")
    n_windows, widths = item_windows.select(count("*"), collect_set("width")).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )
    doc_windows = flat_map_texts(
        docs,
        lambda texts: _extract_doc_windows(widths or [window], bloom.value, texts),
        _WINDOWS_SCHEMA,
    )
    # Materialize because a salted join reads its input twice, and recomputing it would rescan the corpus.
    doc_windows = materialize(doc_windows, "document-windows")
    doc_overlaps, windows = overlaps(
        join_lookup(
            doc_windows, item_windows.select("hash").distinct(), "hash", "left_semi"
        )
    )

    windows = windows.selectExpr(
        "overlap",
        "hash",
        "is_literal AS doc_is_literal",
        "place AS doc_place",
        "slots AS doc_slots",
    )
    matches = join_lookup(windows, item_windows, "hash").filter(
        "is_literal = doc_is_literal"
    )
    return doc_overlaps, _covered_items(matches, min_tokens)


def _covered_items(matches: DataFrame, min_tokens: int) -> DataFrame:
    """Return the items for each overlap whose consistent passages meet the matched-token threshold."""
    group_cols = ["overlap", "item", "item_id", "n_tokens", "width"]
    passages = matches.groupBy(
        *group_cols, "is_literal", expr("doc_place - place")
    ).agg(
        collect_set("place").alias("places"),
        array_distinct(flatten(collect_set(arrays_zip("slots", "doc_slots")))).alias(
            "fillings"
        ),
    )
    name_slots = f"filter(fillings, filling -> filling.slots & {_KIND_MASK} = {NAME})"
    consistent = passages.filter(
        f"{_all_distinct('fillings.slots')} AND {_all_distinct(f'{name_slots}.doc_slots')}"
    )

    def count_covered_sql(positions: str) -> str:
        return f"size(array_distinct(flatten(transform({positions}, first -> sequence(first, first + width - 1)))))"

    return (
        consistent.select(*group_cols, "is_literal", explode("places").alias("place"))
        .groupBy(*group_cols)
        .agg(
            expr(count_covered_sql("collect_set(place)"))
            .cast("long")
            .alias("n_matched"),
            expr(count_covered_sql("collect_set(IF(is_literal, place, NULL))")).alias(
                "n_literal"
            ),
        )
        .filter(f"n_matched >= least(n_tokens, {min_tokens})")
        .withColumns(
            {
                "coverage": expr("n_matched / n_tokens"),
                "is_verbatim": expr("n_literal = n_matched"),
            }
        )
        .select("overlap", "item_id", "n_matched", "coverage", "is_verbatim")
    )


def _all_distinct(array_expr: str) -> str:
    return f"size(array_distinct({array_expr})) = size({array_expr})"


def _extract_item_windows(window: int, texts: list[bytes]) -> tuple:
    """Extract all windows of each item. An item shorter than ``window`` yields a single narrower window."""
    tokens = tokenize([text.decode(errors="replace") for text in texts])
    sizes = np.diff(tokens.offsets)
    parts = []
    for width in {
        window,
        *sizes[(sizes >= MIN_FIXED_TOKENS) & (sizes < window)].tolist(),
    }:
        for is_literal, hashes in _iter_hash_variants(tokens, width):
            starts = (
                np.arange(len(hashes))
                if width == window
                else tokens.offsets[:-1][sizes == width]
            )
            parts.append(_build_window_rows(tokens, width, is_literal, hashes, starts))
    return tuple(map(pa.concat_arrays, zip(*parts)))


def _extract_doc_windows(
    widths: Sequence[int], bloom: np.ndarray, texts: list[bytes]
) -> tuple:
    """Extract the document windows that pass the benchmark's Bloom filter."""
    tokens = tokenize([text.decode(errors="replace") for text in texts])
    parts = []
    for width in widths:
        for is_literal, hashes in _iter_hash_variants(tokens, width):
            starts = np.flatnonzero(_is_bit_set(bloom, hashes, 0))
            for probe in range(1, _BLOOM_PROBES):
                starts = starts[_is_bit_set(bloom, hashes[starts], probe)]
            parts.append(_build_window_rows(tokens, width, is_literal, hashes, starts))
    return tuple(map(pa.concat_arrays, zip(*parts)))


def _iter_hash_variants(
    tokens: Tokens, width: int
) -> Iterator[tuple[bool, np.ndarray]]:
    yield True, hash_windows(tokens.literal, width)
    yield False, hash_windows(tokens.template, width)


def _build_window_rows(
    tokens: Tokens, width: int, is_literal: bool, hashes: np.ndarray, starts: np.ndarray
) -> list[pa.Array]:
    """Return text indices and window columns, skipping cross-text windows and templates with too few fixed words."""
    text_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
    token_idx = starts[:, None] + np.arange(width)
    has_enough_words = is_literal | (
        (tokens.kinds[token_idx] == WORD).sum(axis=1) >= MIN_FIXED_TOKENS
    )
    is_valid = has_enough_words & (starts + width <= tokens.offsets[text_idx + 1])
    starts = starts[is_valid]
    text_idx = text_idx[is_valid]
    token_idx = token_idx[is_valid]

    kinds = tokens.kinds[token_idx]
    is_slot = (kinds != WORD) & (kinds != PRONOUN) & (not is_literal)
    values = (
        tokens.literal.view(np.int64)[token_idx[is_slot]] & ~_KIND_MASK | kinds[is_slot]
    )
    slots = pa.ListArray.from_arrays(sizes_to_offsets(is_slot.sum(axis=1)), values)
    constants = np.full(len(starts), width, np.int32), np.full(len(starts), is_literal)
    columns = (
        text_idx,
        starts - tokens.offsets[text_idx],
        *constants,
        hashes[starts].view(np.int64),
    )
    return [*map(pa.array, columns), slots, pa.array(np.diff(tokens.offsets)[text_idx])]


def _bloom_bit_indices(n_bytes: int, hashes: np.ndarray, probe: int) -> np.ndarray:
    for _ in range(probe):
        hashes = hashes * GOLDEN_GAMMA
    return (hashes >> np.uint64(62 - n_bytes.bit_length())).view(np.int64)


def _is_bit_set(bloom: np.ndarray, hashes: np.ndarray, probe: int) -> np.ndarray:
    bits = _bloom_bit_indices(len(bloom), hashes, probe)
    return (bloom.take(bits >> 3) >> (bits & 7).astype(np.uint8) & 1).view(bool)


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build the Bloom filter as a byte array. Beyond the size cap, more windows only raise the false positive rate."""
    words = np.zeros(
        1 << (int(np.clip((64 * n_windows).bit_length(), *_BLOOM_LOG2_BITS_RANGE)) - 6),
        "<i8",
    )
    n_bytes = words.nbytes

    def iter_bit_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in range(_BLOOM_PROBES):
                yield pa.record_batch(
                    {
                        "bit": _bloom_bit_indices(
                            n_bytes, batch["hash"].to_numpy().view(np.uint64), probe
                        )
                    }
                )

    bits = windows.select("hash").mapInArrow(iter_bit_indices, "bit long")
    nonzero_words = (
        bits.groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    words[nonzero_words.column(0).to_numpy()] = nonzero_words.column(1).to_numpy()
    return words.view(np.uint8)
