"""Aggregate the hit log to one row per session: conversion label, event counts and car interest.

Aggregation runs in two stages. Hits are first counted per session and value, which mitigates skew by
spreading a crawler's session across tasks by value. The counts are then aggregated using only sums, minima and
maxima. Both stages use partial aggregation before the shuffle, and neither holds a session's values in memory.
"""

from pyspark.sql import DataFrame

from visitcast.functions import sql
from visitcast.operators.hits import with_car, with_page_path

# The event actions that count as a conversion.
TARGET_ACTIONS = (
    "sub_car_claim_click",
    "sub_car_claim_submit_click",
    "sub_open_dialog_click",
    "sub_custom_question_submit_click",
    "sub_call_number_click",
    "sub_callback_submit_click",
    "sub_submit_success",
    "sub_car_request_submit_click",
)

BEHAVIOUR_COLUMNS = ("target", "events_in_session", "unique_event_types")
CAR_INTEREST_COLUMNS = (
    "car_brand",
    "car_model",
    "n_brands",
    "n_models",
    "any_car_detail",
)

# Columns whose values are counted per session. ``kind`` is the column's index in COUNTED_COLUMNS.
COUNTED_COLUMNS = ("event_action", "car_brand", "car_model")
ACTION, BRAND, MODEL = (
    f"kind = {kind} AND value IS NOT NULL" for kind in range(len(COUNTED_COLUMNS))
)
VALUE_COUNTS_KEY = ("session_id", "kind", "value")
VALUE_COUNTS_SCHEMA = "session_id string, kind int, value string, n bigint"


def unpivot_hits(
    hits_df: DataFrame, columns: tuple[str, ...] = COUNTED_COLUMNS
) -> DataFrame:
    """Unpivot ``columns`` into one (``kind``, ``value``) row per hit and non-null value.

    Nulls in the first column are kept so that every session with a hit appears in the output.
    """
    valid_df = hits_df.filter("session_id IS NOT NULL").withColumns(
        sql.to_named_columns({"session_id": "string(session_id)"})
    )
    enriched_df = with_car(with_page_path(valid_df))
    unpivot_expr = f"posexplode(array({', '.join(columns)})) AS (kind, value)"
    return enriched_df.selectExpr("*", unpivot_expr).filter(
        "kind = 0 OR value IS NOT NULL"
    )


def count_session_values(
    hits_df: DataFrame, columns: tuple[str, ...] = COUNTED_COLUMNS
) -> DataFrame:
    """Count the occurrences (``n``) of each action, brand and model per session."""
    return (
        unpivot_hits(hits_df, columns)
        .groupBy(*VALUE_COUNTS_KEY)
        .agg(*sql.columns("count(*) AS n"))
    )


def summary_aggregates(is_new: str = "true") -> dict[str, str]:
    """Return SQL aggregates over a session's value counts. ``is_new`` is true for a value's first count row."""

    def most_frequent_expr(condition: str) -> str:
        return f"min(IF({condition}, struct(-n AS rarity, value), NULL)).value"

    return {
        "target": f"max({sql.flag(ACTION + ' AND ' + sql.is_in('value', TARGET_ACTIONS))})",
        "events_in_session": f"sum(IF({ACTION}, n, 0))",
        "unique_event_types": f"count_if({ACTION} AND {is_new})",
        "car_brand": most_frequent_expr(BRAND),
        "car_model": most_frequent_expr(MODEL),
        "n_brands": f"count_if({BRAND} AND {is_new})",
        "n_models": f"count_if({MODEL} AND {is_new})",
        "any_car_detail": f"max({sql.flag(MODEL)})",
    }


def summarise_sessions(value_counts_df: DataFrame) -> DataFrame:
    """Compute ``BEHAVIOUR_COLUMNS`` and ``CAR_INTEREST_COLUMNS`` per session.

    Ties for the most viewed brand or model are broken by name, ascending.
    """
    agg_exprs = (f"{expr} AS {name}" for name, expr in summary_aggregates().items())
    return value_counts_df.groupBy("session_id").agg(*sql.columns(*agg_exprs))


def aggregate_behaviour(hits_df: DataFrame) -> DataFrame:
    """Compute each session's conversion label, event count and event type count without reading page paths."""
    return summarise_sessions(count_session_values(hits_df, ("event_action",))).select(
        "session_id", *BEHAVIOUR_COLUMNS
    )


def converted_sessions(hits_df: DataFrame) -> DataFrame:
    """Return sessions with ``target`` 1. Use when only the label is needed: other hits are filtered at the scan."""
    conversions_df = hits_df.filter(sql.is_in("event_action", TARGET_ACTIONS))
    return conversions_df.selectExpr("session_id", "1 AS target").distinct()


def aggregate_car_interest(hits_df: DataFrame) -> DataFrame:
    """Compute each session's most viewed brand and model, chosen independently, and the distinct count of each."""
    return summarise_sessions(
        count_session_values(hits_df, ("NULL", "car_brand", "car_model"))
    ).select("session_id", *CAR_INTEREST_COLUMNS)


def with_activity(
    sessions_df: DataFrame, activity_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join activity to deduplicated sessions. Sessions without hits get 0 for behaviour and null for car interest."""
    return sessions_df.join(activity_df, "session_id", how).withColumns(
        sql.to_named_columns(
            {
                name: f"coalesce({name}, 0)"
                for name in BEHAVIOUR_COLUMNS
                if name in activity_df.columns
            }
        )
    )
