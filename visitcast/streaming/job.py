"""Shared sources, state store configuration, sinks and startup logic for streaming jobs."""

import threading
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitcast.core.session import temporary_settings, get_unset_defaults
from visitcast.core.storage import join_path
from visitcast.functions import sql
from visitcast.sources.keyed_table import KeyedTable

FILES_PER_BATCH = 1000

# Effectively unlimited: a copied file may keep an old modification time and must not be skipped because of it.
MAX_FILE_AGE_DAYS = 36_500

# State is never evicted, so store it on disk in RocksDB and checkpoint only the changes.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# ``aggregate_cumulatively`` re-emits updated groups, so Spark rejects a downstream aggregation
# unless this check is disabled.
CHAINED_AGGREGATION_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

# A query copies the session configuration at startup, so only one query may start at a time.
_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    max_file_age_days: int = MAX_FILE_AGE_DAYS,
) -> DataFrame:
    """Read files under ``folder`` recursively as a streaming DataFrame.

    Spark tracks every processed file name in memory. Lowering ``max_file_age_days`` limits that memory use, but
    files more than that many days older than the newest file are never read.
    """
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("maxFileAge", f"{max_file_age_days}d")
    )
    return reader.load(
        folder, recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )


def inspect_backlog(
    stream: DataFrame, inspect_fn: Callable[[DataFrame], Any], folder: str
) -> Any:
    """Apply ``inspect_fn`` to all currently available rows and return its result, or None if no data has arrived.

    Uses a separate checkpoint under ``folder``, so a job reading the same stream still receives every row.
    """
    results = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: results.append(inspect_fn(batch_df))
    )
    checkpoint_dir = join_path(folder, f"backlog-{uuid.uuid4().hex}")
    writer.trigger(once=True).option(
        "checkpointLocation", checkpoint_dir
    ).start().awaitTermination()
    return next(iter(results), None)


def aggregate_cumulatively(
    stream: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Compute running aggregates per group, emitting a row in every micro-batch that updates the group.

    ``is_new`` is true only the first time a group is emitted, so downstream steps can count each group once.
    Partial aggregation before the shuffle prevents skew from hot keys.
    """
    # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across retries.
    timestamped_df = stream.selectExpr("*", "current_timestamp() AS _batch")
    return timestamped_df.groupBy(*keys).agg(
        *sql.columns(*agg_exprs, "min(_batch) = max(_batch) AS is_new")
    )


class StreamJob:
    """Base class for streaming jobs that store their checkpoint and output in ``folder``.

    If ``every`` is a trigger interval such as "1 minute", the job runs until stopped. Otherwise it
    processes all available data and terminates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, every: str | None = None
    ) -> None:
        self.spark, self.every = spark, every
        self.checkpoint_dir = join_path(folder, "checkpoint")
        self.output_dir = join_path(folder, "table")

    def _settings(self) -> dict[str, str]:
        return (
            get_unset_defaults(self.spark, STREAM_DEFAULTS) | CHAINED_AGGREGATION_CONF
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _start_lock, temporary_settings(self.spark, self._settings()):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint_dir)
                .start()
            )

    def _on_change(
        self, aggregated_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's updated groups to ``write_batch``. A batch may be replayed after a failure."""
        return self._start(
            aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)
        )


class UpsertJob(StreamJob):
    """Base class for streaming jobs that upsert into a table with schema ``SCHEMA`` and one current row per ``KEY``."""

    KEY: str
    SCHEMA: str

    @property
    def table(self) -> KeyedTable:
        """The output table."""
        return KeyedTable(self.spark, self.output_dir, self.KEY, self.SCHEMA)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.table.read()

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. This is idempotent because rows hold totals rather than increments."""
        self.table.upsert(updates, f"batch{batch_id}")
