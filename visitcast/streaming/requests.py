"""Streaming jobs that score and monitor JSON requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from visitcast.core.frames import create_local_df
from visitcast.core.storage import join_path, exists, write_table
from visitcast.model.release import Release
from visitcast.operators.requests import (
    RESPONSE_COLUMNS,
    build_responses,
    hourly_profile,
)
from visitcast.streaming.job import StreamJob, UpsertJob, aggregate_cumulatively


class RequestScoring(StreamJob):
    """Appends one response per distinct request. Requests with an invalid body are marked as rejected."""

    SCHEMA = (
        "request_id string, received_at timestamp_ntz, status string, "
        "proba double, y_hat int, threshold_used double, threshold_mode string"
    )

    def start(self, requests: DataFrame, release: Release) -> StreamingQuery:
        """Start scoring a stream of requests."""
        return self._on_change(_score_and_deduplicate(requests, release), self._append)

    def read(self) -> DataFrame:
        """Return all responses written so far."""
        if not exists(self.spark, self.output_dir):
            return create_local_df(self.spark, [], self.SCHEMA)
        return (
            self.spark.read.schema(self.SCHEMA).parquet(self.output_dir).drop("batch")
        )

    def _append(self, responses: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition, so a retry overwrites only that batch's output."""
        write_table(responses, join_path(self.output_dir, f"batch={batch_id}"))


class RequestMonitor(UpsertJob):
    """Maintains request counts, rejection counts and score statistics per clock hour."""

    KEY = "hour_start"
    SCHEMA = (
        "hour_start timestamp_ntz, n_requests bigint, n_rejected bigint, n_flagged bigint, "
        "proba_min double, proba_mean double, proba_max double"
    )

    def start(self, requests: DataFrame, release: Release) -> StreamingQuery:
        """Start computing hourly metrics for a stream of requests."""
        return self._on_change(
            hourly_profile(_score_and_deduplicate(requests, release)), self._upsert
        )


def _score_and_deduplicate(requests: DataFrame, release: Release) -> DataFrame:
    """Score requests and emit one response per ``request_id``, in the micro-batch where it first appears.

    Scoring runs before deduplication, so only the compact responses are shuffled and kept in state.
    """
    agg_exprs = (
        f"first({name}) AS {name}"
        for name in ("received_at", "status", *RESPONSE_COLUMNS)
    )
    return (
        aggregate_cumulatively(
            build_responses(requests, release), ["request_id"], *agg_exprs
        )
        .filter("is_new")
        .drop("is_new")
    )
