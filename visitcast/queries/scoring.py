"""Score ingested sessions and store their predictions."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitcast import schemas
from visitcast.core.frames import create_local_df, union_all
from visitcast.core.session import run_concurrently
from visitcast.core.storage import join_path, new_shared_path
from visitcast.functions import sql
from visitcast.model.release import ReleaseError
from visitcast.operators import attribution, encoding, scoring
from visitcast.plans import batch, incremental
from visitcast.queries.features import build_feature_table
from visitcast.queries.inputs import load_features_and_model
from visitcast.sources.native import releases_from_table
from visitcast.sources.predictions import read_archive
from visitcast.sources.tables import Tables

logger = logging.getLogger(__name__)

# (run ID, release version): an initial run, a second that is rerun with a newer release, and one that fails to score.
EXAMPLE_RUNS = (
    ("run_a", "v3"),
    ("run_b", "v3"),
    ("run_b", "v4"),
    ("run_c", "unreleased"),
)


def encode_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's label and feature vector, encoded with the live release."""
    features_df, encoder = load_features_and_model(spark, data_dir, Tables.encoder)
    vector_expr = f"{encoding.feature_vector_expr(encoder)} AS features"
    return encoding.encode(features_df, encoder).selectExpr(
        "session_id", "target", vector_expr
    )


def score_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table, score it with the live release and return the saved predictions."""
    output_dir = output_dir or new_shared_path(spark, "scoring")
    features_path = join_path(output_dir, "features")
    release, _ = run_concurrently(
        spark,
        Tables(spark, data_dir).release,
        lambda: build_feature_table(spark, data_dir, features_path),
    )
    return batch.predict(
        spark, features_path, release, join_path(output_dir, "predictions")
    )


def score_model_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all sessions with each model folder that contains a usable ensemble member."""
    features_df, releases = load_features_and_model(
        spark, data_dir, lambda tables: releases_from_table(tables["model_files"])
    )
    scored_dfs = [
        create_local_df(
            spark,
            [],
            f"folder string, model_version string, members string, {schemas.PREDICTIONS}",
        )
    ]
    for folder, release in releases.items():
        metadata = {
            "folder": folder,
            "model_version": release.version,
            "members": "+".join(release.member_names),
        }
        metadata_columns = sql.to_named_columns(
            {column: sql.string(value) for column, value in metadata.items()}
        )
        scored_dfs.append(
            scoring.predict_sessions(features_df, release).withColumns(metadata_columns)
        )
    return union_all(scored_dfs)


def feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's log-odds contribution per session and live member, relative to an all-missing baseline."""
    return attribution.compute_attributions(
        *load_features_and_model(spark, data_dir), "session_id"
    )


def archive_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[tuple[str, str]] = EXAMPLE_RUNS,
) -> DataFrame:
    """Score the feature table and archive the predictions for each (run ID, version), then return the full archive.

    If a run's release cannot be loaded, the error is logged and nothing is archived for that run.
    """
    tables, output_dir = Tables(spark, data_dir), output_dir or new_shared_path(
        spark, "runs"
    )
    features_path, predictions_path, archive_dir = (
        join_path(output_dir, name) for name in ("features", "predictions", "archive")
    )
    build_feature_table(spark, data_dir, features_path)
    for run_id, version in runs:
        try:
            batch.predict(
                spark, features_path, tables.release(version), predictions_path
            )
            batch.write_run_marker(
                spark, predictions_path, run_id, model_version=version
            )
        except ReleaseError as error:
            logger.warning("run %s has no predictions: %s", run_id, error)
        batch.archive(spark, predictions_path, archive_dir, run_id)
    return read_archive(spark, archive_dir)


def backfill_monthly_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and archive each month of visits as a separate batch, and return the archive."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "backfill")
    incremental.backfill(
        tables["web_sessions"], tables["web_hits"], tables.release(), output_dir
    )
    return read_archive(spark, output_dir)


def upsert_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ingested sessions into a stored table, one load month at a time, and return the table."""
    store = incremental.SessionStore(
        spark, output_dir or new_shared_path(spark, "session-store")
    )
    for load_name, batch_df in incremental.split_monthly_loads(
        Tables(spark, data_dir)["web_sessions"]
    ).items():
        store.merge(load_name, batch_df)
    return store.read()


def refresh_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(2021, 12, 1),
) -> DataFrame:
    """Score the data loaded before ``since``, then rescore only the sessions affected by later loads."""
    tables = Tables(spark, data_dir)
    store = incremental.PredictionStore(
        spark,
        output_dir or new_shared_path(spark, "prediction-store"),
        tables.release(),
    )
    for load_name, comparison in ((f"before-{since}", "<"), (f"since-{since}", ">=")):
        load_filter = f"loaded_at {comparison} TIMESTAMP_NTZ '{since}'"
        store.merge(
            load_name,
            tables["web_sessions"].filter(load_filter),
            tables["web_hits"].filter(load_filter),
        )
    return store.read()
