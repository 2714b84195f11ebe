"""Running totals and exact quantiles over groups of any size."""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from visitcast.core.storage import materialize
from visitcast.functions import sql

# Count features have low cardinality. Histograms up to this size are collected to the driver; larger ones
# are ranked on the cluster.
MAX_FETCHED_VALUES = 20_000


class Quantiles(NamedTuple):
    """A feature's value count and its quantiles at the requested levels."""

    n_values: int
    values: tuple[float, ...]


def add_running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    order: str,
    measures: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``<measure>_running`` and ``<measure>_total`` columns. Rows must be unique on ``keys`` and ``order``.

    A window partitioned by the keys would send each group to a single task. Instead, the rows are
    range-partitioned evenly, summed within each partition, and offset by the preceding partitions' totals.
    """
    group_expr = f"struct({', '.join(keys)})" if keys else "0"
    partitioned_df = counts.repartitionByRange(
        *keys, desc(order) if descending else asc(order)
    )
    # Range boundaries are sampled, so materialize the rows to give both reads the same partitioning.
    partitioned_df = materialize(
        partitioned_df.selectExpr(
            "*", f"{group_expr} AS _group", "spark_partition_id() AS _range"
        ),
        "ranges",
    )

    offset_window = "PARTITION BY _group ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*sql.columns(*(f"sum({measure}) AS {measure}" for measure in measures)))
        .selectExpr(
            "_group",
            "_range",
            *(
                f"coalesce(sum({measure}) OVER ({offset_window}), 0) AS _{measure}_before"
                for measure in measures
            ),
            *(
                f"sum({measure}) OVER (PARTITION BY _group) AS {measure}_total"
                for measure in measures
            ),
        )
    )
    direction = "DESC" if descending else "ASC"
    running_window = f"PARTITION BY _group, _range ORDER BY {order} {direction} ROWS UNBOUNDED PRECEDING"
    return partitioned_df.join(offsets_df, ["_group", "_range"]).selectExpr(
        *counts.columns,
        *(
            f"_{measure}_before + sum({measure}) OVER ({running_window}) AS {measure}_running"
            for measure in measures
        ),
        *(f"{measure}_total" for measure in measures),
    )


def compute_exact_quantiles(
    df: DataFrame, features: Sequence[str], levels: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles for each feature, omitting features that are entirely null or NaN.

    Quantile q is linearly interpolated at position q * (n - 1) of the sorted non-null values. Only
    the counts of distinct values are shuffled.
    """
    histogram_df = (
        df.selectExpr(
            sql.unpivot(
                {name: f"double({name})" for name in features}, "feature", "value"
            )
        )
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("feature", "value")
        .agg(*sql.columns("count(*) AS n"))
    )
    bins = histogram_df.limit(MAX_FETCHED_VALUES + 1).collect()
    is_complete = len(bins) <= MAX_FETCHED_VALUES
    if not is_complete:
        bins = _find_bracketing_bins(histogram_df, levels).collect()
    quantiles = {}
    for feature, feature_bins in groupby(sorted(bins), key=lambda row: row.feature):
        _, values, counts = zip(*feature_bins)
        quantiles[feature] = _interpolate(
            np.array(values), np.cumsum(counts) if is_complete else counts, levels
        )
    return quantiles


def _find_bracketing_bins(
    histogram_df: DataFrame, levels: Sequence[float]
) -> DataFrame:
    """Return the bins on either side of each quantile, plus the last bin, with their running counts."""
    condition = " OR ".join(
        f"{sql.double(level)} * (n_total - 1) BETWEEN n_running - n - 1 AND n_running"
        for level in (*levels, 1)
    )
    return (
        add_running_totals(histogram_df, ["feature"], "value", ["n"])
        .filter(condition)
        .select("feature", "value", "n_running")
    )


def _interpolate(
    values: np.ndarray, running_counts: Sequence[int], levels: Sequence[float]
) -> Quantiles:
    n_values = int(running_counts[-1])
    positions = np.array(levels) * (n_values - 1)
    lower, upper = (
        values[np.searchsorted(running_counts, round_fn(positions), "right")]
        for round_fn in (np.floor, np.ceil)
    )
    return Quantiles(
        n_values, tuple((lower + positions % 1 * (upper - lower)).tolist())
    )
