"""Helpers for running Python on executors: size-bounded Arrow batches and distribution of this library."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitcast.core import storage
from visitcast.llm.algorithms.arrays import run_start_mask

# Approximate text size per batch, kept small because intermediate arrays are many times larger than the text.
BATCH_BYTES = 2 << 20

_MAX_TASKS_PER_PARTITION = 16
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors once per application, so they do not need it installed."""
    with _shipping_lock:
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not _PACKAGE_DIR.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = storage.join_path(
            storage.new_scratch_path(spark, "library"),
            f"visitcast-{uuid.uuid4().hex}.zip",
        )
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def task_count(spark: SparkSession, n_groups: int) -> int:
    """Return the task count: one per evenly sized group, capped at a multiple of the shuffle partition count."""
    return min(
        n_groups,
        _MAX_TASKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(col(column).cast("string").cast("binary"), lit(b""))


def id_nulls_last(column: str = "doc_id") -> Column:
    """Cast an id column to long, replacing nulls with the int64 maximum so they sort last."""
    return coalesce(col(column).cast("long"), lit(np.iinfo(np.int64).max))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``BATCH_BYTES`` in a binary column, excluding its first row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch.column(column)).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(cumulative_bytes // BATCH_BYTES)),
                len(batch),
            ]
        ):
            yield batch.slice(start, end - start)


def flat_map_texts(
    df: DataFrame,
    func: Callable[[list[bytes]], tuple],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Map each text to zero or more rows containing the ``keep`` columns followed by the ``schema`` columns.

    ``func`` takes a batch of UTF-8 texts. It returns the batch index of each output row's source text, followed
    by one array per ``schema`` column.
    """
    ship_library(df.sparkSession)
    added_schema = arrow_schema(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, len(keep)):
            source_indices, *columns = func(batch.column(len(keep)).to_pylist())
            passthrough = [
                column.take(pa.array(source_indices, pa.int64()))
                for column in batch.columns[:-1]
            ]
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, added_schema, strict=True)
            ]
            yield pa.record_batch(
                [*passthrough, *arrays], names=[*keep, *added_schema.names]
            )

    output_schema = StructType([*df.select(*keep).schema, *StructType.fromDDL(schema)])
    return df.select(*keep, to_utf8_bytes(text_column).alias(text_column)).mapInArrow(
        flat_map_batches, output_schema
    )


def map_texts(
    df: DataFrame,
    func: Callable[[bytes], tuple],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Map each UTF-8 text to one row containing the ``keep`` columns followed by the values ``func`` returns."""
    return flat_map_texts(
        df,
        lambda texts: (np.arange(len(texts)), *zip(*map(func, texts))),
        schema,
        keep,
        text_column,
    )
