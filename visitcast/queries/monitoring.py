"""Site analytics and model monitoring reports."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.operators import monitoring
from visitcast.queries.inputs import load_features_and_model, session_features
from visitcast.sources.releases import explode_category_maps
from visitcast.sources.tables import LIVE_VERSION, Tables


def conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate and lift by channel, device, location, car and visit time."""
    return monitoring.conversion_by_segment(session_features(spark, data_dir))


def daily_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten sessions by conversion probability, with their channel and car."""
    return monitoring.daily_top_sessions(*load_features_and_model(spark, data_dir))


def daily_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual conversions per day and traffic group."""
    return monitoring.daily_scores(*load_features_and_model(spark, data_dir))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in category distributions relative to the live release's frequency maps."""
    return monitoring.category_drift(
        *load_features_and_model(spark, data_dir, Tables.encoder)
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the live encoder imputes or clips each numeric feature, per month."""
    return monitoring.numeric_drift(
        *load_features_and_model(spark, data_dir, Tables.encoder)
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the live release's scores relative to the training period."""
    return monitoring.score_drift(*load_features_and_model(spark, data_dir))


def compare_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction differences between each release and the live release, per traffic group."""
    return monitoring.compare_releases(
        *load_features_and_model(spark, data_dir, Tables.releases), LIVE_VERSION
    )


def member_dropout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how live predictions change when members fail to load and the remaining weights are renormalised."""
    return monitoring.member_dropout_impact(*load_features_and_model(spark, data_dir))


def top_categories(
    spark: SparkSession, data_dir: str, size: int = 10, feature: str | None = None
) -> DataFrame:
    """Return the most frequent known categories in each release's frequency maps, optionally for one feature."""
    frequencies_df = explode_category_maps(
        Tables(spark, data_dir)["model_releases"], "freq_maps", "model_version"
    )
    return monitoring.top_categories(
        frequencies_df, size, feature, per=["model_version"]
    )
