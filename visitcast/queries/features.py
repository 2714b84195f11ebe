"""Build the feature table from raw sessions and hits, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.core.storage import materialize, new_shared_path
from visitcast.operators import activity, counts, hits, pooling, sessions
from visitcast.plans import batch
from visitcast.sources.exports import Landing
from visitcast.sources.tables import Tables


def ingest_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw session export into a landing table, preserving line numbers, and return the table."""
    landing = Landing.of_sessions(
        spark, output_dir or new_shared_path(spark, "sessions")
    )
    landing.replace(Tables(spark, data_dir)["session_csv"])
    return landing.rows().drop("file_name")


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide feature table, one row per session, and return it."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "features")
    return batch.prepare_features(
        spark, tables.path("web_sessions"), tables.path("web_hits"), output_dir
    )


def dedup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sessions, keeping the last exported row for each."""
    return sessions.deduplicate(Tables(spark, data_dir)["web_sessions"])


def session_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the timestamp, hour, weekday, weekend flag and cyclic encodings for each session row."""
    features_df = sessions.with_time_features(
        sessions.with_visit_datetime(Tables(spark, data_dir)["web_sessions"])
    )
    return features_df.select(
        "line_no",
        "session_id",
        "visit_datetime",
        *sessions.TIME_FEATURES,
        *sessions.CYCLIC_FEATURES
    )


def hit_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the timestamp, hour, weekday and weekend flag for each hit."""
    return hits.hit_time_features(Tables(spark, data_dir)["web_hits"])


def session_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hit log into a conversion label and event counts per session."""
    return activity.aggregate_behaviour(Tables(spark, data_dir)["web_hits"])


def page_path_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the car brand and model from each visited page path."""
    return hits.cars_by_page(Tables(spark, data_dir)["web_hits"])


def session_car_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed brand and model, with brand and model counts, for each session in the hit log."""
    return activity.aggregate_car_interest(Tables(spark, data_dir)["web_hits"])


def sessions_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to its label, event counts and car interest, keeping sessions with no hits."""
    tables = Tables(spark, data_dir)
    deduped_df = sessions.deduplicate(
        tables["web_sessions"].select(
            "session_id", "line_no", "visit_date", "visit_number"
        )
    )
    return activity.with_activity(
        deduped_df.drop("line_no"),
        activity.summarise_sessions(activity.count_session_values(tables["web_hits"])),
    )


def traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the traffic group, channel flags and normalised medium for each session row."""
    return sessions.with_traffic_features(
        Tables(spark, data_dir)["web_sessions"]
    ).select(
        "line_no",
        "utm_medium",
        "traffic_group",
        "is_organic",
        "is_paid",
        *sessions.CHANNEL_FLAGS,
        "utm_medium_norm"
    )


def collapse_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's country, city and big-city flag, collapsing values outside the ten most frequent."""
    sessions_df = Tables(spark, data_dir)["web_sessions"].select(
        "session_id", "line_no", "geo_country", "geo_city"
    )
    geo_df = materialize(sessions.deduplicate(sessions_df), "places")
    return pooling.collapse_rare_categories(
        geo_df, pooling.fit_frequent_categories(geo_df)
    ).select("session_id", *pooling.GEO_FEATURES)


def collapse_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's car brand, model and related flags, collapsing rare categories."""
    cars_df = materialize(
        sessions_with_activity(spark, data_dir).select(
            "session_id", "car_brand", "car_model"
        ),
        "cars",
    )
    return pooling.collapse_rare_categories(
        cars_df, pooling.fit_frequent_categories(cars_df)
    ).select("session_id", *pooling.CAR_FEATURES)


def clip_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's visit and event counts, log-transformed and capped at the 99th percentile."""
    tables = Tables(spark, data_dir)
    deduped_df = sessions.deduplicate(
        tables["web_sessions"].select("session_id", "line_no", "visit_number")
    )
    counts_df = materialize(
        activity.with_activity(
            deduped_df, activity.aggregate_behaviour(tables["web_hits"])
        ),
        "counts",
    )
    return counts.with_count_features(counts_df, counts.fit_caps(counts_df)).select(
        "session_id", *counts.COUNT_FEATURES
    )
