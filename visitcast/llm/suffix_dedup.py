"""Exact substring deduplication using a distributed, longest-common-prefix (LCP) aware merge sort of suffixes.

Documents are partitioned into shards of a few megabytes, and their suffixes are shuffled into as many buckets:

1. Shards send short anchor fingerprints to the buckets, which report those that occur more than once. A suffix with
   a unique anchor cannot be a duplicate, so it is not shuffled (Bingmann, Sanders and Schimek, 2020).
2. Each shard sorts its remaining suffixes and sends every bucket a front-coded run with its LCP array.
3. Each bucket merges its runs with LCP-aware loser trees. Duplicates are LCP intervals in the resulting suffix array.
4. The duplicate spans are shuffled back to their shards and removed from the text.

Hashes are used only for partitioning and pruning; duplicates are confirmed by comparing the actual bytes.
Buckets use hash partitioning rather than range partitioning, because equal strings only need to be co-located and
real text is too skewed for balanced key ranges. Each message is one row with arrays packed into binary columns, so
Spark shuffles a small number of large rows.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from visitcast.llm.algorithms.anchored_suffixes import Suffixes, SuffixSampler
from visitcast.llm.algorithms.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    from_binary_array,
    sizes_to_offsets,
    mix64,
    to_binary_array,
)
from visitcast.llm.algorithms.string_merge import (
    compute_lcp_array,
    front_code,
    front_decode,
    merge_runs,
    sort_keys,
)
from visitcast.llm.tasks import flat_map_texts, task_count, to_utf8_bytes

MIN_DUPLICATE_BYTES = 50
SHARD_BYTES = 8 << 20

# An anchor this frequent is a hot key that could skew its bucket, so its windows are partitioned individually.
CROWDED_ANCHOR = 20_000

# Approximate maximum number of suffixes that a shard sorts per batch.
SUFFIXES_PER_SORT = 300_000

_UNIQUE, _SHARED, _CROWDED = range(3)


def _message_schema(*array_columns: str) -> pa.Schema:
    return pa.schema(
        [
            ("shard", pa.int32()),
            ("bucket", pa.int32()),
            *((name, pa.binary()) for name in array_columns),
        ]
    )


_ANCHORS_SCHEMA = _message_schema("fingerprints", "counts")
_VERDICTS_SCHEMA = _message_schema("verdicts")
# ``repeats`` holds duplicate spans already found within the shard; the bucket passes them through unchanged.
_RUNS_SCHEMA = _message_schema("tails", "lcps", "ids", "n_places", "places", "repeats")
_REPEATS_SCHEMA = _message_schema("repeats")
_REPEAT_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4")])

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("removed", pa.list_(_SPAN_TYPE)),
        ("kept", pa.binary()),
    ]
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = MIN_DUPLICATE_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: doc_id, n_bytes, ``removed`` (maximal byte spans, end exclusive) and ``kept`` (the
    remaining bytes; a span boundary may split a UTF-8 character). Duplicates are detected on the original input and
    never cross document boundaries. Texts shorter than ``length`` are unchanged. Duplicates within a document, or
    among rows with the same id, are retained.

    The texts are compressed and shuffled once, and the shuffle output is read three times. The message count is the
    square of the shard count, capped at one per suffix, so for a large corpus use the largest shards that fit in
    memory: a task needs about 25 times ``shard_bytes``.
    """
    spark = docs.sparkSession
    total_bytes = docs.select(F.sum(octet_length(to_utf8_bytes()))).first()[0] or 0
    n_shards = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_bytes / shard_bytes),
    )
    texts = flat_map_texts(
        docs.select(col("doc_id").cast("long"), "text"), _compress, "text binary"
    )
    sorter = _SuffixSort(
        SuffixSampler(length), n_shards, CROWDED_ANCHOR, SUFFIXES_PER_SORT
    )

    def repartition_and_group(column: str, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(task_count(spark, n_shards), column).groupBy(column)

    def group_texts_by_shard() -> GroupedData:
        shard = pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int")
        return repartition_and_group(
            "shard",
            texts.select(shard, "doc_id", "text").toDF("shard", "doc_id", "text"),
        )

    # Spark includes ``self`` when counting a function's parameters, so wrap the bound methods in lambdas.
    anchors = group_texts_by_shard().applyInArrow(
        lambda rows: sorter.count_anchors(rows), from_arrow_schema(_ANCHORS_SCHEMA)
    )
    anchor_classes = repartition_and_group("bucket", anchors).applyInArrow(
        lambda rows: sorter.judge_anchors(rows), from_arrow_schema(_VERDICTS_SCHEMA)
    )
    runs = group_texts_by_shard().cogroup(
        repartition_and_group("shard", anchor_classes)
    )
    runs = runs.applyInArrow(
        lambda rows, answers: sorter.sorted_runs(rows, answers),
        from_arrow_schema(_RUNS_SCHEMA),
    )
    duplicate_spans = repartition_and_group("bucket", runs).applyInArrow(
        lambda rows: sorter.merge(rows), from_arrow_schema(_REPEATS_SCHEMA)
    )
    return (
        group_texts_by_shard()
        .cogroup(repartition_and_group("shard", duplicate_spans))
        .applyInArrow(_remove_duplicate_spans, from_arrow_schema(_RESULT_SCHEMA))
    )


class _Shard:
    """A shard's documents, concatenated in a deterministic order that is independent of input row order."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.doc_ids = rows["doc_id"]
        texts = _decompress(rows["text"])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = sizes_to_offsets(list(map(len, texts)))

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            self.documents_at(positions)
        ]


@dataclass(frozen=True)
class _SuffixSort:
    """Stages of the suffix sort. Each is a pure function of one group's rows, so failed tasks are safe to retry."""

    sampler: SuffixSampler
    n_buckets: int
    crowded_anchor: int
    suffixes_per_sort: int

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        """Count anchor occurrences in a shard and emit the counts by bucket."""
        shard = _Shard(rows)
        keys, counts = np.unique(self._anchors(shard)[1], return_counts=True)
        buckets, offsets = _find_run_boundaries(keys >> 32)
        arrays = keys.astype(np.uint32), np.minimum(counts, self.crowded_anchor).astype(
            np.uint16
        )
        return _build_message_table(
            _ANCHORS_SCHEMA,
            shard.number,
            buckets,
            *(to_binary_array(array, offsets) for array in arrays),
        )

    def judge_anchors(self, anchors: pa.Table) -> pa.Table:
        """Classify each anchor fingerprint by its corpus frequency, preserving input order."""
        fingerprints, offsets = from_binary_array(anchors["fingerprints"], np.uint32)
        inverse = np.unique(fingerprints, return_inverse=True)[1]
        totals = np.bincount(
            inverse, from_binary_array(anchors["counts"], np.uint16)[0]
        )
        anchor_classes = np.select(
            [totals >= self.crowded_anchor, totals > 1], [_CROWDED, _SHARED], _UNIQUE
        ).astype(np.uint8)
        return pa.table(
            [
                anchors["shard"],
                anchors["bucket"],
                to_binary_array(anchor_classes[inverse], offsets),
            ],
            schema=_VERDICTS_SCHEMA,
        )

    def sorted_runs(self, rows: pa.Table, answers: pa.Table) -> pa.Table:
        """Sort suffixes into front-coded runs, skipping those whose anchor is classified as unique in ``answers``."""
        shard = _Shard(rows)
        suffixes, keys = self._anchors(shard)
        anchor_classes = from_binary_array(
            answers.sort_by("bucket")["verdicts"], np.uint8
        )[0]
        anchor_classes = anchor_classes[np.unique(keys, return_inverse=True)[1]]
        candidates = np.flatnonzero(anchor_classes != _UNIQUE)
        cumulative_counts = np.cumsum(
            np.where(
                anchor_classes == _CROWDED, self.sampler.count_windows(suffixes), 1
            )[candidates]
        )

        runs = [_RUNS_SCHEMA.empty_table()]
        for start, end in pairwise(
            _find_run_boundaries(cumulative_counts // self.suffixes_per_sort)[1]
        ):
            batch = candidates[start:end]
            shared_indices = batch[anchor_classes[batch] == _SHARED]
            hot_indices = batch[anchor_classes[batch] == _CROWDED]
            if len(shared_indices):
                runs.append(
                    self._runs(
                        shard, suffixes.take(shared_indices), keys[shared_indices] >> 32
                    )
                )
            if len(hot_indices):
                runs.append(
                    self._runs(
                        shard, self.sampler.one_per_window(suffixes.take(hot_indices))
                    )
                )
        return pa.concat_tables(runs)

    def merge(self, runs: pa.Table) -> pa.Table:
        """Merge a bucket's runs and return, per run, the spans that also occur in a document with a smaller id."""
        lcps, run_offsets = from_binary_array(runs["lcps"], np.int16)
        tails = b"".join(_decompress(runs["tails"]))
        strings = front_decode(np.frombuffer(tails, np.uint8), lcps, self.sampler.width)
        order, merged_lcps = merge_runs(strings, lcps, run_offsets)

        ids = from_binary_array(runs["ids"], np.int64)[0]
        extents = np.empty((len(order), 2), np.uint8)
        extents[order] = self.sampler.repeated_extents(
            strings[order], merged_lcps, ids[order]
        )
        positions, position_offsets = from_binary_array(runs["places"], np.int32)
        suffixes = Suffixes(
            positions,
            *np.repeat(
                extents, from_binary_array(runs["n_places"], np.int32)[0], axis=0
            ).T,
        )
        duplicate_spans = to_binary_array(
            _suffix_spans(suffixes.take(suffixes.after > 0)),
            sizes_to_offsets(suffixes.after > 0)[position_offsets],
        )
        span_tables = (
            pa.table([runs["shard"], runs["bucket"], spans], schema=_REPEATS_SCHEMA)
            for spans in (duplicate_spans, runs["repeats"])
        )
        return pa.concat_tables(span_tables)

    def _anchors(self, shard: _Shard) -> tuple[Suffixes, np.ndarray]:
        """Return the shard's suffixes and their keys: bucket in the high 32 bits, anchor fingerprint in the low 32."""
        suffixes, hashes = self.sampler.find(shard.text, shard.offsets)
        return suffixes, ((hashes >> 32) % self.n_buckets) << 32 | (hashes & 0xFFFFFFFF)

    def _runs(
        self, shard: _Shard, suffixes: Suffixes, buckets: np.ndarray | None = None
    ) -> pa.Table:
        """Build one sorted run per bucket. If ``buckets`` is omitted, partition by a hash of each suffix's bytes.

        Identical suffixes are emitted once, with their positions in the shard's first document that contains them.
        Occurrences in later documents are marked as duplicates locally.
        """
        strings = self.sampler.spell(shard.text, suffixes)
        if buckets is None:
            buckets = _hash_rows(strings) % self.n_buckets
        order = np.argsort(sort_keys(strings))
        order = order[np.argsort(buckets[order], kind="stable")]
        strings = strings[order]
        suffixes = suffixes.take(order)
        buckets = buckets[order]
        lcps = np.where(run_start_mask(buckets), 0, compute_lcp_array(strings))

        is_group_start = lcps < self.sampler.width
        groups = np.cumsum(is_group_start) - 1
        ids = shard.ids_at(suffixes.places)
        first_ids = np.minimum.reduceat(ids, np.flatnonzero(is_group_start))
        in_first_doc = ids == first_ids[groups]
        n_positions = np.bincount(groups[in_first_doc]).astype(np.int32)
        duplicate_spans = _merge_spans(
            shard, _suffix_spans(suffixes.take(~in_first_doc))
        )

        lcps = lcps[is_group_start]
        buckets, offsets = _find_run_boundaries(buckets[is_group_start])
        tails = to_binary_array(
            front_code(strings[is_group_start], lcps),
            sizes_to_offsets(self.sampler.width - lcps)[offsets],
        )
        return _build_message_table(
            _RUNS_SCHEMA,
            shard.number,
            buckets,
            list(map(zstandard.ZstdCompressor().compress, tails.to_pylist())),
            *(
                to_binary_array(array, offsets)
                for array in (lcps, first_ids, n_positions)
            ),
            to_binary_array(
                suffixes.places[in_first_doc], sizes_to_offsets(n_positions)[offsets]
            ),
            to_binary_array(
                duplicate_spans,
                np.linspace(0, len(duplicate_spans), len(offsets), dtype=np.int64),
            ),
        )


def _remove_duplicate_spans(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Remove the duplicate spans reported by the buckets in ``answers`` from a shard's documents."""
    shard = _Shard(rows)
    spans = _merge_spans(shard, from_binary_array(answers["repeats"], _REPEAT_DTYPE)[0])
    doc_indices = shard.documents_at(spans["start"])
    span_offsets = np.searchsorted(doc_indices, np.arange(len(shard.offsets)))
    relative_bounds = [
        spans[field] - shard.offsets[doc_indices] for field in _REPEAT_DTYPE.names
    ]
    removed_spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(relative_bounds, fields=_SPAN_TYPE)
    )

    segment_lengths = np.diff(spans.view("<i4"), prepend=0, append=len(shard.text))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    deduped_texts = to_binary_array(
        shard.text[keep_mask],
        shard.offsets - sizes_to_offsets(segment_lengths[1::2])[span_offsets],
    )
    return pa.table(
        [shard.doc_ids, np.diff(shard.offsets), removed_spans, deduped_texts],
        schema=_RESULT_SCHEMA,
    )


def _compress(texts: list[bytes]) -> tuple:
    """Compress texts with Zstandard, which makes prose a third smaller than Spark's default shuffle codec does."""
    return np.arange(len(texts)), list(
        map(zstandard.ZstdCompressor(level=1).compress, texts)
    )


def _decompress(column: pa.ChunkedArray) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))


def _suffix_spans(suffixes: Suffixes) -> np.ndarray:
    return _spans(suffixes.places - suffixes.before, suffixes.places + suffixes.after)


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.column_stack((starts, ends)).astype("<i4").ravel().view(_REPEAT_DTYPE)


def _merge_spans(shard: _Shard, spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent byte spans within each document and return them sorted."""
    starts = np.sort(spans["start"])
    ends = np.sort(spans["end"])
    is_span_start = run_start_mask(shard.documents_at(starts))
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return _spans(starts[is_span_start], ends[np.roll(is_span_start, -1)])


def _find_run_boundaries(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the offsets that delimit each value's run."""
    starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[starts], np.append(starts, len(sorted_values))


def _build_message_table(
    schema: pa.Schema, shard: int, buckets: np.ndarray, *arrays
) -> pa.Table:
    return pa.table(
        [np.full(len(buckets), shard, np.int32), buckets.astype(np.int32), *arrays],
        schema=schema,
    )


def _hash_rows(strings: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(strings), np.uint64)
    for words in np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8))).view("<u8").T:
        hashes = mix64(hashes * GOLDEN_GAMMA + words)
    return hashes
