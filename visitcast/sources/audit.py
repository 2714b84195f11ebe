"""Append-only JSON Lines audit logs for requests, responses and uploads."""

from pyspark.sql import DataFrame

from visitcast.core.storage import join_path
from visitcast.functions import sql
from visitcast.model.release import Release
from visitcast.operators.requests import RESPONSE_COLUMNS

REQUEST_LOG = "requests"
RESPONSE_LOG = "responses"
UPLOAD_LOG = "uploads"

# API endpoints for single-record requests and batch file uploads.
RECORD_ENDPOINT = "/predict"
UPLOAD_ENDPOINT = "/predict_batch"


def write_request_log(requests_df: DataFrame, log_dir: str) -> None:
    """Append one record per request, including the unmodified request body."""
    log_df = requests_df.selectExpr(
        "request_id", "received_at", "url_mode", "body_json AS payload"
    )
    _append(log_df, join_path(log_dir, REQUEST_LOG), RECORD_ENDPOINT)


def write_response_log(responses_df: DataFrame, release: Release, log_dir: str) -> None:
    """Append one record per response, including model metadata and the result or error."""
    log_df = responses_df.selectExpr(
        "request_id",
        "status",
        f"{sql.string(release.version)} AS model_version",
        f"'{release.content_hash}' AS model_hash",
        f"{sql.strings(release.member_names)} AS active_models",
        "threshold_mode",
        "threshold_used",
        f"IF(error IS NULL, struct({', '.join(RESPONSE_COLUMNS)}), NULL) AS payload",
        "error",
    )
    _append(log_df, join_path(log_dir, RESPONSE_LOG), RECORD_ENDPOINT)


def write_upload_log(audit_df: DataFrame, release: Release, log_dir: str) -> None:
    """Append audit records for scored uploads, with a content hash to distinguish releases that share a version."""
    log_df = audit_df.selectExpr("*", f"'{release.content_hash}' AS model_hash")
    _append(log_df, join_path(log_dir, UPLOAD_LOG), UPLOAD_ENDPOINT)


def _append(df: DataFrame, path: str, endpoint: str) -> None:
    timestamped_df = df.selectExpr(
        "current_timestamp() AS ts", f"{sql.string(endpoint)} AS endpoint", "*"
    )
    timestamped_df.write.mode("append").json(path, ignoreNullFields=False)
