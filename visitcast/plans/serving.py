"""Batch scoring jobs for uploads and requests, with audit logging."""

from pyspark.sql import DataFrame

from visitcast.core.session import run_concurrently
from visitcast.core.storage import join_path, materialize, write_table
from visitcast.model.release import Release
from visitcast.operators import requests, uploads
from visitcast.sources import audit
from visitcast.sources.uploads import write_scored_files


def serve_uploads(
    uploads_df: DataFrame,
    lines: DataFrame,
    release: Release,
    output_dir: str,
    log_dir: str,
) -> DataFrame:
    """Score uploaded files and return their valid lines with ``proba`` and ``y_hat``.

    Writes the scored files to ``<output_dir>/scored``, rejected lines to ``<output_dir>/quarantine``
    and one audit log record per upload.
    """
    scored = materialize(uploads.score(uploads_df, lines, release), "scored-lines")
    rejected = scored.filter("reason IS NOT NULL").select(
        "upload_id", "row_no", "line_text", "reason"
    )
    run_concurrently(
        scored.sparkSession,
        lambda: write_scored_files(uploads_df, scored, join_path(output_dir, "scored")),
        lambda: write_table(rejected, join_path(output_dir, "quarantine")),
        lambda: audit.write_upload_log(
            uploads.audit_records(uploads_df, scored, release), release, log_dir
        ),
    )
    return scored.filter("reason IS NULL").select(
        "upload_id", "row_no", "line_text", "proba", "y_hat"
    )


def audit_uploads(
    uploads_df: DataFrame, lines: DataFrame, release: Release, log_dir: str
) -> DataFrame:
    """Score uploaded files only to append their audit records to the log, and return the new records."""
    records = uploads.audit_records(
        uploads_df, uploads.score(uploads_df, lines, release), release
    )
    records = materialize(records, "upload-records")
    audit.write_upload_log(records, release, log_dir)
    return records


def serve_requests(requests_df: DataFrame, release: Release, log_dir: str) -> DataFrame:
    """Build a response for each distinct request, and append the requests and responses to the audit logs."""
    responses = materialize(
        requests.build_responses(requests.distinct(requests_df), release), "answers"
    )
    run_concurrently(
        responses.sparkSession,
        lambda: audit.write_request_log(responses, log_dir),
        lambda: audit.write_response_log(responses, release, log_dir),
    )
    return responses.select("request_id", "status", *requests.RESPONSE_COLUMNS)
