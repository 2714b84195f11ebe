"""Cross-document line deduplication, backed by an index that supports incremental inserts and deletes.

Exact tables store the lines in each document and the document count of each line. Lines whose count reaches the
threshold are also stored in sharded cuckoo filters. Lookups probe the filters first, so only a few candidates need
to be verified against the exact table. When deletes bring a count back below the threshold, the line is removed from
its filter and is no longer dropped from documents cleaned afterwards.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from visitcast.core import storage
from visitcast.core.frames import create_local_df
from visitcast.core.storage import materialize
from visitcast.llm.algorithms.arrays import from_binary_array
from visitcast.llm.algorithms.cuckoo import CuckooFilter
from visitcast.llm.joins import salted_join
from visitcast.llm.tasks import (
    arrow_schema,
    flat_map_texts,
    id_nulls_last,
    ship_library,
    to_utf8_bytes,
)

MIN_DOCUMENTS = 10

# Approximate upper bound on frequent lines per shard for the initial corpus.
KEYS_PER_SHARD = 500_000
MIN_SHARDS = 32

# Shards with more lookups than this are salted into sub-partitions (the "lane" column) to handle skew, e.g. from a
# line that appears in a third of all documents.
PROBES_PER_LANE = 1_000_000

_KEY_BYTES = 16
_FILTERS_SCHEMA = "shard int, filter binary"
_CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"
_TABLES = ("references", "counts", "frequent", "filters")
_SETTINGS_FILE = "index.json"


def hash_lines(text: bytes) -> list[bytes | None]:
    """Return a 128-bit hash per line, ignoring ASCII case and surrounding ASCII whitespace; None for blank lines."""
    lines = map(bytes.strip, text.lower().split(b"\n"))
    return [
        blake2b(line, digest_size=_KEY_BYTES).digest() if line else None
        for line in lines
    ]


@dataclass(frozen=True)
class LineIndex:
    """Index of lines that appear in at least ``min_documents`` documents. Rows sharing a doc_id are one document.

    The index is immutable: ``insert`` and ``delete`` return a new index that materializes only the deltas to the
    references and counts. ``save`` compacts these deltas.
    """

    min_documents: int
    n_shards: int
    references: DataFrame  # id, key: one row per distinct line in each document
    counts: DataFrame  # key, n_docs: deltas that sum to each key's reference count
    frequent: DataFrame  # key: keys whose count has reached the threshold
    filters: DataFrame  # shard, filter: cuckoo filters over the frequent keys

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_documents: int = MIN_DOCUMENTS,
        n_shards: int | None = None,
    ) -> Self:
        """Build an index from a corpus. Set ``n_shards`` if the corpus is expected to grow to many times its size."""
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        references = materialize(
            _extract_line_references(docs).distinct(), "line-references"
        )
        n_shards = n_shards or max(
            MIN_SHARDS, math.ceil(references.count() / min_documents / KEYS_PER_SHARD)
        )
        empty_tables = (
            create_local_df(docs.sparkSession, [], ddl)
            for ddl in ("key binary, n_docs long", "key binary", _FILTERS_SCHEMA)
        )
        return cls(min_documents, n_shards, references, *empty_tables)._recounted(
            references, +1
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by ``save``."""
        settings = storage.read_text(spark, storage.join_path(folder, _SETTINGS_FILE))
        if settings is None:
            raise FileNotFoundError(f"{folder} holds no complete line index")
        ship_library(spark)
        tables = {
            name: spark.read.parquet(storage.join_path(folder, name))
            for name in _TABLES
        }
        return cls(**json.loads(settings), **tables)

    def save(self, folder: str) -> None:
        """Write the index to a new folder, leaving earlier versions unchanged."""
        compacted = replace(
            self, counts=_sum_doc_counts(self.counts).filter("n_docs > 0")
        )
        for name in _TABLES:
            getattr(compacted, name).write.parquet(storage.join_path(folder, name))
        settings = {"min_documents": self.min_documents, "n_shards": self.n_shards}
        storage.write_json(
            self.counts.sparkSession,
            storage.join_path(folder, _SETTINGS_FILE),
            settings,
        )

    def insert(self, docs: DataFrame) -> Self:
        """Add documents. Inserts are idempotent; to update a document's text, delete it first."""
        new_refs = (
            _extract_line_references(docs)
            .distinct()
            .join(self.references, ["id", "key"], "left_anti")
        )
        new_refs = materialize(new_refs, "line-references")
        return replace(
            self, references=self.references.unionByName(new_refs)
        )._recounted(new_refs, +1)

    def delete(self, docs: DataFrame) -> Self:
        """Delete documents by doc_id. The text column is not required, and unknown ids are ignored."""
        ids = materialize(
            docs.select(id_nulls_last().alias("id")).distinct(), "deleted-ids"
        )
        deleted_refs = self.references.join(ids, "id", "left_semi")
        return replace(
            self, references=self.references.join(ids, "id", "left_anti")
        )._recounted(deleted_refs, -1)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove this index's frequent lines from any documents, returning the ``deduplicate_lines`` schema."""
        return _build_report(
            self._cleaned(
                docs, materialize(_extract_line_references(docs), "line-references")
            )
        )

    def _cleaned(self, docs: DataFrame, references: DataFrame) -> DataFrame:
        """Return each input row as a ``doc`` struct, with its line removal result in a ``cleaned`` struct."""
        candidates = materialize(self._probe(references), "line-candidates")
        confirmed = salted_join(candidates, self.frequent, "key", "id", "left_semi")
        keys_to_drop = confirmed.groupBy("id").agg(collect_set("key").alias("keys"))
        joined = docs.select(
            id_nulls_last().alias("id"), struct("*").alias("doc")
        ).join(keys_to_drop, "id", "left")
        return joined.select(
            "doc",
            _remove_lines(to_utf8_bytes("doc.text"), col("keys")).alias("cleaned"),
        )

    def _probe(self, references: DataFrame) -> DataFrame:
        """Return the references whose key may be in its shard's cuckoo filter."""
        probes = references.withColumn("shard", self._shard())
        # Safe to broadcast: one row per shard, compared with millions of references per shard.
        salt_counts = broadcast(
            probes.groupBy("shard").agg(
                ceil(count("*") / PROBES_PER_LANE).alias("lanes")
            )
        )
        probes = probes.join(salt_counts, "shard").selectExpr(
            "shard", "pmod(xxhash64(id), lanes) AS lane", "id", "key"
        )
        filters = self.filters.join(salt_counts, "shard").selectExpr(
            "shard", "explode(sequence(0, lanes - 1)) AS lane", "filter"
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            filters.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_probe_filters, "id long, key binary")

    def _recounted(self, references: DataFrame, sign: int) -> Self:
        """Return an index with these references' counts added or subtracted, updating keys that cross the threshold."""
        deltas = materialize(
            references.groupBy("key").agg((sign * count("*")).alias("n_docs")),
            "line-counts",
        )
        old_counts = _sum_doc_counts(self.counts.join(deltas, "key", "left_semi")).toDF(
            "key", "n_before"
        )
        n_before = coalesce("n_before", lit(0))
        crosses = (n_before >= self.min_documents) != (
            n_before + col("n_docs") >= self.min_documents
        )
        changed_keys = materialize(
            deltas.join(old_counts, "key", "left").filter(crosses).select("key"),
            "line-changes",
        )

        retained_keys = self.frequent.join(changed_keys, "key", "left_anti")
        key_ops = retained_keys.withColumn("move", lit(0)).unionByName(
            changed_keys.withColumn("move", lit(sign))
        )
        shards = self.filters.groupBy("shard").cogroup(
            key_ops.withColumn("shard", self._shard()).groupBy("shard")
        )
        return replace(
            self,
            counts=self.counts.unionByName(deltas),
            frequent=(
                self.frequent.unionByName(changed_keys) if sign > 0 else retained_keys
            ),
            filters=materialize(
                shards.applyInArrow(_update_filter, _FILTERS_SCHEMA), "line-filters"
            ),
        )

    def _shard(self) -> Column:
        return pmod(xxhash64("key"), lit(self.n_shards)).cast("int")


def deduplicate_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove every occurrence of lines that appear in at least ``min_documents`` documents.

    Returns doc_id, text (the remaining lines, unchanged), n_lines (before removal) and n_dropped for each row. Lines
    are split on line feeds and compared using ``hash_lines``. Blank lines are kept, and an empty text counts as one
    blank line.
    """
    index = LineIndex.build(docs, min_documents)
    return _build_report(index._cleaned(docs, index.references))


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Clean the text as in ``deduplicate_lines``, preserving all rows and columns. Null text stays null."""
    index = LineIndex.build(docs, min_documents)
    cleaned_doc = col("doc").withField("text", coalesce("cleaned.text", "doc.text"))
    return (
        index._cleaned(docs, index.references)
        .select(cleaned_doc.alias("doc"))
        .select("doc.*")
    )


def _build_report(cleaned: DataFrame) -> DataFrame:
    text_expr = "coalesce(cleaned.text, doc.text, '') AS text"
    return cleaned.selectExpr(
        "doc.doc_id", text_expr, "cleaned.n_lines", "cleaned.n_dropped"
    )


def _extract_line_references(docs: DataFrame) -> DataFrame:
    def get_distinct_keys(texts: list[bytes]) -> tuple:
        keys = [sorted(set(hash_lines(text)) - {None}) for text in texts]
        return np.repeat(np.arange(len(texts)), list(map(len, keys))), [
            key for doc_keys in keys for key in doc_keys
        ]

    return flat_map_texts(
        docs.select(id_nulls_last().alias("id"), "text"),
        get_distinct_keys,
        "key binary",
        ["id"],
    )


def _sum_doc_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("n_docs").alias("n_docs"))


def _to_filter_keys(table: pa.Table) -> np.ndarray:
    return (from_binary_array(table["key"], "<u8")[0][:: _KEY_BYTES // 8] >> 1).astype(
        np.int64
    )


def _probe_filters(probes: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = CuckooFilter(*filters["filter"].to_pylist()).may_contain(
        _to_filter_keys(probes)
    )
    return probes.select(["id", "key"]).filter(is_candidate)


def _update_filter(shard: tuple, stored: pa.Table, keys: pa.Table) -> pa.Table:
    """Apply deletes and inserts to a shard's filter, rebuilding it from the exact keys on overflow."""
    cuckoo = CuckooFilter(*stored["filter"].to_pylist())
    filter_keys = _to_filter_keys(keys)
    ops = keys["move"].to_numpy()
    for key in filter_keys[ops < 0].tolist():
        cuckoo.delete(key)
    if not all(map(cuckoo.insert, sorted(filter_keys[ops > 0].tolist()))):
        cuckoo = CuckooFilter.of(sorted(filter_keys[ops >= 0].tolist()))
    return pa.table(
        {"shard": pa.array(shard, pa.int32()), "filter": [cuckoo.to_bytes()]}
    )


def _remove_lines(text: Column, keys: Column) -> Column:
    """Remove lines whose hash is in ``keys``. Return the remaining text (null if there are no keys) and line counts."""
    result_type = pa.struct(arrow_schema(_CLEANED_SCHEMA))

    def clean_text(content: bytes, keys_to_drop: list[bytes] | None) -> tuple:
        if not keys_to_drop:
            return None, content.count(b"\n") + 1, 0
        lines, keys_to_drop = content.split(b"\n"), set(keys_to_drop)
        kept_lines = [
            line
            for line, key in zip(lines, hash_lines(content))
            if key not in keys_to_drop
        ]
        return (
            b"\n".join(kept_lines).decode(errors="replace"),
            len(lines),
            len(lines) - len(kept_lines),
        )

    def clean_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, key_lists in batches:
            yield pa.array(
                [
                    clean_text(doc.as_py(), doc_keys.as_py())
                    for doc, doc_keys in zip(texts, key_lists)
                ],
                result_type,
            )

    return arrow_udf(clean_batches, _CLEANED_SCHEMA)(text, keys)
