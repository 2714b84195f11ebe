"""Data quality checks for source data before feature engineering and for predictions after scoring."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.core.frames import union_all
from visitcast.operators import exports, quality, sketches
from visitcast.operators.counts import COUNT_COLUMNS
from visitcast.queries.features import sessions_with_activity
from visitcast.queries.scoring import score_feature_table
from visitcast.schemas import HIT_EXPORT, SESSION_EXPORT
from visitcast.sources.tables import Tables


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped, rejected (by reason), padded and complete lines per raw export file."""
    tables = Tables(spark, data_dir)
    return union_all(
        exports.file_report(tables[source], schema).selectExpr(
            f"'{source}' AS source", "*"
        )
        for source, schema in (("session_csv", SESSION_EXPORT), ("hit_csv", HIT_EXPORT))
    )


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and the most frequent value of each export column in both landing tables."""
    tables = Tables(spark, data_dir)
    return union_all(
        quality.column_profile(tables[table], list(schema)).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, schema in (
            ("web_sessions", SESSION_EXPORT),
            ("web_hits", HIT_EXPORT),
        )
    )


def duplicate_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate session IDs. An empty result means the key is unique."""
    return quality.find_duplicate_sessions(Tables(spark, data_dir)["web_sessions"])


def session_hit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions, hits and conversions retained or dropped when joining sessions to hits."""
    tables = Tables(spark, data_dir)
    return quality.reconcile(tables["web_sessions"], tables["web_hits"])


def prediction_sanity_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the sessions and profile the output CSV: row count, score range and class balance."""
    return quality.prediction_profile(score_feature_table(spark, data_dir, output_dir))


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and clipping bounds for the count features."""
    return sketches.quantiles(
        sessions_with_activity(spark, data_dir),
        [*COUNT_COLUMNS, "n_brands", "n_models"],
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct session, page and action counts in the hit log, per day and overall."""
    return sketches.distinct_counts(Tables(spark, data_dir)["web_hits"])


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations, pages and crawler sessions that account for about 1% or more of their column."""
    tables = Tables(spark, data_dir)
    columns_by_table = {
        "web_sessions": ("geo_country", "geo_city"),
        "web_hits": ("session_id", "hit_page_path"),
    }
    return union_all(
        sketches.frequent_values(tables[table], columns)
        for table, columns in columns_by_table.items()
    )
