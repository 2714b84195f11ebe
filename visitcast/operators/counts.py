"""Log transforms and upper clipping for heavy-tailed count columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from visitcast.core.cumulative import compute_exact_quantiles
from visitcast.functions import sql

COUNT_COLUMNS = ("visit_number", "events_in_session", "unique_event_types")
COUNT_FEATURES = tuple(
    name for count in COUNT_COLUMNS for name in (f"log1p_{count}", f"{count}_clip")
)


def fit_caps(visits_df: DataFrame, quantile: float = 0.99) -> dict[str, float]:
    """Compute the exact quantile of each count column, skipping columns with no values."""
    return {
        column: result.values[0]
        for column, result in compute_exact_quantiles(
            visits_df, COUNT_COLUMNS, [quantile]
        ).items()
    }


def with_count_features(visits_df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Add ``log1p_<count>``, computed before clipping, and ``<count>_clip``. Null counts stay null."""
    feature_exprs = {}
    for column in COUNT_COLUMNS:
        cap = sql.double(caps.get(column, float("inf")))
        feature_exprs[f"log1p_{column}"] = f"IF({column} >= 0, log1p({column}), NULL)"
        feature_exprs[f"{column}_clip"] = (
            f"IF({column} > {cap}, {cap}, double({column}))"
        )
    return visits_df.withColumns(sql.to_named_columns(feature_exprs))
