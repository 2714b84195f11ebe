"""Build the wide feature table, with one row per session."""

from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from visitcast.core.session import run_concurrently
from visitcast.core.storage import materialize
from visitcast.functions import sql
from visitcast.model.categories import CategoryMap
from visitcast.operators import activity, counts, pooling, sessions
from visitcast.schemas import SESSION_EXPORT

# Session columns carried into the feature table, and those used only for ordering and timestamps.
SESSION_ATTRIBUTES = (
    "visit_number",
    "utm_medium",
    "device_category",
    "geo_country",
    "geo_city",
)
SESSION_ORDER = ("line_no", "visit_date", "visit_time")

# Metadata columns added to exports during ingestion.
METADATA_COLUMNS = (
    "line_no",
    "loaded_at",
    "file_name",
    "line_text",
    "reason",
    "status",
)

FEATURE_TABLE_COLUMNS = (
    "session_id",
    *SESSION_ATTRIBUTES,
    "visit_datetime",
    *sessions.TIME_FEATURES,
    *activity.BEHAVIOUR_COLUMNS,
    *activity.CAR_INTEREST_COLUMNS,
    "is_organic",
    "is_paid",
    "traffic_group",
    *sessions.CHANNEL_FLAGS,
    "is_big_city",
    "brand_model",
    "is_top_brand",
    "has_model",
    "utm_medium_norm",
    *counts.COUNT_FEATURES,
    *sessions.CYCLIC_FEATURES,
)


@dataclass(frozen=True)
class BatchStatistics:
    """Frequent categories and count caps: the only cross-session statistics that features depend on."""

    kept: CategoryMap
    caps: dict[str, float]


@dataclass(frozen=True)
class Holdout:
    """The inclusive date range held out for testing. Earlier dates are used for training."""

    first_day: date = date(2021, 11, 1)
    last_day: date = date(2021, 12, 31)

    @classmethod
    def of_month(cls, month: str) -> "Holdout":
        """Create a holdout period covering one yyyy-MM month."""
        first_day = date.fromisoformat(f"{month}-01")
        return cls(
            first_day,
            first_day.replace(day=monthrange(first_day.year, first_day.month)[1]),
        )

    def label(self, visits_df: DataFrame) -> DataFrame:
        """Add ``visit_day`` and ``split_name``: train, holdout, or unused for later and null dates."""
        return visits_df.selectExpr(
            "*",
            "date(visit_datetime) AS visit_day",
            f"CASE WHEN {self._before} THEN 'train' WHEN {self._within} THEN 'holdout' ELSE 'unused' END"
            " AS split_name",
        )

    def training_rows(self, visits_df: DataFrame) -> DataFrame:
        """Return the visits before the holdout period."""
        return visits_df.filter(self._before)

    def holdout_rows(self, visits_df: DataFrame) -> DataFrame:
        """Return the visits in the holdout period."""
        return visits_df.filter(self._within)

    @property
    def _before(self) -> str:
        return f"date(visit_datetime) < DATE '{self.first_day}'"

    @property
    def _within(self) -> str:
        return f"NOT {self._before} AND date(visit_datetime) <= DATE '{self.last_day}'"


def extra_columns(sessions_df: DataFrame) -> tuple[str, ...]:
    """Return the names of custom session columns, which pass through to the feature table unchanged."""
    known_cols = {*SESSION_EXPORT, *METADATA_COLUMNS, *FEATURE_TABLE_COLUMNS}
    return tuple(column for column in sessions_df.columns if column not in known_cols)


def get_latest_sessions(
    sessions_df: DataFrame, attributes: tuple[str, ...] = SESSION_ATTRIBUTES
) -> DataFrame:
    """Return the latest row per session with its ``visit_datetime``, pruning columns before the shuffle."""
    projected_df = sessions_df.selectExpr(
        "string(session_id) AS session_id", *SESSION_ORDER, *map(sql.column, attributes)
    )
    return sessions.with_visit_datetime(sessions.deduplicate(projected_df))


def materialize_visits(
    sessions_df: DataFrame, hits_df: DataFrame, extra_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Materialize one narrow row per session with its activity, so the hit log is scanned only once."""
    latest_df = get_latest_sessions(sessions_df, SESSION_ATTRIBUTES + extra_cols)
    visits_df = activity.with_activity(
        latest_df, activity.summarise_sessions(activity.count_session_values(hits_df))
    )
    return materialize(visits_df.drop(*SESSION_ORDER), "visits")


def fit_statistics(visits_df: DataFrame) -> BatchStatistics:
    """Fit the frequent categories and count caps on the given visits."""
    frequent_categories, caps = run_concurrently(
        visits_df.sparkSession,
        lambda: pooling.fit_frequent_categories(visits_df),
        lambda: counts.fit_caps(visits_df),
    )
    return BatchStatistics(frequent_categories, caps)


def with_model_features(
    visits_df: DataFrame, frequent_categories: CategoryMap, per: str | None = None
) -> DataFrame:
    """Add all model input features using row-level transformations. Also supports streaming DataFrames."""
    return pooling.collapse_rare_categories(
        sessions.with_traffic_features(sessions.with_time_features(visits_df)),
        frequent_categories,
        per,
    )


def build_model_features(
    sessions_df: DataFrame,
    hits_df: DataFrame,
    build_variants: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the feature table without the log and clipped count columns, which the model does not use.

    ``build_variants`` optionally expands the output of ``materialize_visits`` into a union of variants, identified
    by a ``variant`` column. Rare categories are then collapsed separately for each variant.
    """
    visits_df = materialize_visits(sessions_df, hits_df)
    group_col = None
    if build_variants:
        visits_df = build_variants(visits_df)
        group_col = "variant"
    return with_model_features(
        visits_df, pooling.fit_frequent_categories(visits_df, per=group_col), group_col
    )


def feature_table(
    visits_df: DataFrame, statistics: BatchStatistics, extra_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Build the full feature table from ``materialize_visits`` output, using this or an earlier batch's statistics."""
    features_df = counts.with_count_features(
        with_model_features(visits_df, statistics.kept), statistics.caps
    )
    return features_df.selectExpr(*FEATURE_TABLE_COLUMNS, *map(sql.column, extra_cols))
