"""Data quality checks for landing tables and prediction output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from visitcast.core.frames import labels, union_all
from visitcast.core.joins import SALTED_KEYS
from visitcast.core.storage import materialize
from visitcast.functions import sql
from visitcast.operators.activity import TARGET_ACTIONS
from visitcast.operators.scoring import SCORE_PROFILE_AGGREGATES
from visitcast.schemas import HIT_EXPORT, SESSION_EXPORT

JOIN_STATUSES = ("matched", "no_hits", "no_session", "null_id")

# A join shuffles all copies of a hit to one task. Hits with more copies than this bypass the join to avoid skew.
MAX_JOINED_COPIES = 10_000


def find_duplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Report duplicate session ids, their distinct row counts and whether a superseded row was loaded last."""
    variants = sessions.groupBy(*SESSION_EXPORT).agg(
        *sql.columns(
            "count(*) AS n",
            "min(line_no) AS first_line",
            "max(line_no) AS last_line",
            "max_by(loaded_at, line_no) AS last_line_loaded_at",
            "max(loaded_at) AS latest_loaded_at",
        )
    )
    report = variants.groupBy("session_id").agg(
        *sql.columns(
            "sum(n) AS n_rows",
            "min(first_line) AS first_line_no",
            "max(last_line) AS last_line_no",
            "count(*) AS n_variants",
            "max(latest_loaded_at) > max_by(last_line_loaded_at, last_line) AS late_replaced",
        )
    )
    return report.filter("n_rows > 1")


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null, empty-string and distinct counts and the most frequent value per column, in one scan."""
    counts = (
        df.selectExpr(
            sql.unpivot(
                {name: f"string({name})" for name in columns}, "column_name", "value"
            )
        )
        .groupBy("column_name", "value")
        .agg(*sql.columns("count(*) AS n"))
    )
    zero_counts = labels(df.sparkSession, "column_name", columns).selectExpr(
        "*", "0L AS n"
    )
    return (
        union_all([counts, zero_counts])
        .groupBy("column_name")
        .agg(
            *sql.columns(
                "sum(n) AS n_rows",
                "sum(IF(value IS NULL, n, 0)) AS n_null",
                "sum(IF(value = '', n, 0)) AS n_empty",
                "count(value) AS n_distinct",
                "min(IF(value IS NULL, NULL, struct(-n AS rarity, value))).value AS top_value",
                "max(IF(value IS NULL, 0, n)) AS top_count",
            )
        )
    )


def reconcile(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Count ids, rows, duplicate hits and conversions for each of ``JOIN_STATUSES``.

    Uses a union and aggregation instead of a join, so skewed keys such as crawler sessions are aggregated map-side.
    """
    hit_rows = hits.selectExpr(
        "session_id",
        "1L AS hits",
        f"{sql.is_in('event_action', TARGET_ACTIONS)} AS converts",
    )
    duplicate_counts = (
        _find_duplicate_candidates(hits.select(*HIT_EXPORT))
        .groupBy(*HIT_EXPORT)
        .agg(*sql.columns("count(*) - 1 AS repeats"))
        .select("session_id", "repeats")
    )
    status_expr = """CASE
        WHEN session_id IS NULL THEN 'null_id'
        WHEN hits IS NULL THEN 'no_hits'
        WHEN session_rows IS NULL THEN 'no_session'
        ELSE 'matched'
    END"""
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("session_rows", "hits", "repeats")
    )
    session_totals = (
        union_all(
            [
                hit_rows,
                duplicate_counts,
                sessions.selectExpr("session_id", "1L AS session_rows"),
            ]
        )
        .groupBy("session_id")
        .agg(*sql.columns(*sum_exprs, "bool_or(converts) AS converts"))
        .selectExpr("*", f"{status_expr} AS status")
    )
    return (
        union_all(
            [session_totals, labels(sessions.sparkSession, "status", JOIN_STATUSES)]
        )
        .groupBy("status")
        .agg(
            *sql.columns(
                "count(session_id) AS n_ids",
                "coalesce(sum(session_rows), 0) AS n_session_rows",
                "coalesce(sum(hits), 0) AS n_hits",
                "coalesce(sum(repeats), 0) AS n_repeated_hits",
                "count_if(converts AND session_id IS NOT NULL) AS n_converted",
            )
        )
    )


def prediction_profile(predictions: DataFrame) -> DataFrame:
    """Summarise predictions in one row: row count, distinct sessions, score range and class balance."""
    return predictions.selectExpr(
        "count(*) AS n_rows",
        "count(DISTINCT session_id) AS n_sessions",
        *SCORE_PROFILE_AGGREGATES,
        "count_if(y_hat = 0) AS n_class_0",
        "count_if(y_hat = 1) AS n_class_1",
    )


def _find_duplicate_candidates(hits: DataFrame) -> DataFrame:
    """Return the hits with a non-unique row hash: all true duplicates, plus any hash collisions.

    Grouping by every column would hold nearly the whole log in memory. Instead, tasks hold only hashes, and the hits
    are the streamed side of a shuffle hash join. The duplicate hashes grow with the log, so they are not broadcast,
    and a sort-merge join would have to buffer the hits to sort them.
    """
    row_hash = xxhash64(*hits.columns)
    hash_counts = hits.groupBy(row_hash.alias("row_hash")).agg(
        *sql.columns("count(*) AS n")
    )
    dup_hashes = materialize(hash_counts.filter("n > 1"), "shared-hashes")
    hot_keys = (
        dup_hashes.filter(f"n > {MAX_JOINED_COPIES}")
        .orderBy(desc("n"))
        .limit(SALTED_KEYS)
        .collect()
    )
    is_hot = row_hash.isin([row.row_hash for row in hot_keys])
    matched = hits.filter(~is_hot).join(
        dup_hashes.hint("shuffle_hash"), row_hash == dup_hashes.row_hash, "left_semi"
    )
    return matched.unionByName(hits.filter(is_hot))
