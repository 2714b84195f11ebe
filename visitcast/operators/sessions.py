"""Session deduplication and session-level time and traffic channel features."""

from pyspark.sql import DataFrame

from visitcast.core.frames import deduplicate_keep_last
from visitcast.functions import calendar, sql, traffic

TIME_FEATURES = ("visit_hour", "visit_dow", "is_weekend")
CYCLIC_FEATURES = ("hour_sin", "hour_cos", "dow_sin", "dow_cos")
CHANNEL_FLAGS = ("is_social", "is_email", "is_push", "is_sms", "is_perf")


def deduplicate(sessions: DataFrame) -> DataFrame:
    """Keep the last exported row (highest ``line_no``) per session. Null ids are treated as a single session."""
    return require_unique(
        deduplicate_keep_last(sessions, ["session_id"], "line_no"), "session_id"
    )


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Add a lazy uniqueness check: rows are unchanged, but any job that reads them fails on a duplicate key.

    Intended for data that was just grouped by ``key``, where the check needs no extra shuffle or scan.
    """
    message_expr = f"concat('{key} is not unique: ', coalesce(string({key}), 'null'))"
    with_counts = df.selectExpr("*", f"count(*) OVER (PARTITION BY {key}) AS _copies")
    return with_counts.filter(f"assert_true(_copies = 1, {message_expr}) IS NULL").drop(
        "_copies"
    )


def with_visit_datetime(sessions: DataFrame) -> DataFrame:
    """Add ``visit_datetime``. A missing or invalid date gives null; a missing or invalid time defaults to midnight."""
    timestamp = calendar.timestamp_from_day_seconds(
        calendar.parse_iso_date("visit_date"), calendar.seconds_of_day("visit_time")
    )
    return sessions.withColumns(sql.to_named_columns({"visit_datetime": timestamp}))


def with_time_features(visits: DataFrame) -> DataFrame:
    """Add the hour, weekday (Monday is 0), weekend flag and cyclic encodings of ``visit_datetime``."""
    hour_expr = "hour(visit_datetime)"
    weekday_expr = "weekday(visit_datetime)"
    feature_exprs = {
        "visit_hour": hour_expr,
        "visit_dow": weekday_expr,
        "is_weekend": calendar.weekend_flag("visit_datetime"),
        **calendar.encode_cyclic("hour", hour_expr, 24),
        **calendar.encode_cyclic("dow", weekday_expr, 7),
    }
    return visits.withColumns(sql.to_named_columns(feature_exprs))


def with_traffic_features(sessions: DataFrame) -> DataFrame:
    """Add the traffic group of ``utm_medium``, a flag per channel and the normalised medium."""
    with_group = sessions.withColumns(
        sql.to_named_columns({"traffic_group": traffic.traffic_group("utm_medium")})
    )
    feature_exprs = {
        **{
            name: sql.flag(f"traffic_group = '{group}'")
            for name, group in traffic.GROUP_FLAGS.items()
        },
        "is_paid": sql.flag("traffic_group != 'organic'"),
        "utm_medium_norm": traffic.normalise_medium("utm_medium", "traffic_group"),
    }
    return with_group.withColumns(sql.to_named_columns(feature_exprs))
