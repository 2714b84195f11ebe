"""Shared input loaders for the queries."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from visitcast.core.session import run_concurrently
from visitcast.operators.features import build_model_features
from visitcast.sources.tables import Tables


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model features and label for each ingested session."""
    tables = Tables(spark, data_dir)
    return build_model_features(tables["web_sessions"], tables["web_hits"])


def load_features_and_model(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[Tables], Any] = Tables.release,
) -> tuple[DataFrame, Any]:
    """Run ``session_features`` and ``load_model`` concurrently. Loads the live release by default."""
    tables = Tables(spark, data_dir)
    features_df, model = run_concurrently(
        spark, lambda: session_features(spark, data_dir), lambda: load_model(tables)
    )
    return features_df, model
