"""Approximate data profiling. Tasks shuffle fixed-size sketches instead of distinct values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from visitcast.core.frames import labels, union_all
from visitcast.core.joins import join_lookup
from visitcast.core.storage import materialize
from visitcast.functions import calendar, models, sql
from visitcast.operators.evaluation import RANKING_MEASURES

QUANTILE_LEVELS = {"lo": 0.01, "median": 0.5, "hi": 0.99}

# 2^14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# Per-task frequency sketches are large, so they are pre-aggregated into this many buckets before the final merge.
MERGE_BUCKETS = 256


def quantiles(
    df: DataFrame,
    features: Sequence[str],
    levels: Mapping[str, float] = QUANTILE_LEVELS,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate each feature's quantiles at the named ``levels``, with a rank error of at most ``rank_error``."""
    accuracy = round(1 / rank_error)
    feature_structs = ", ".join(
        f"named_struct('feature', {sql.string(name)}, 'n_values', count({name}), "
        f"'estimates', percentile_approx(double({name}), {sql.double_array_literal(levels.values())}, {accuracy}))"
        for name in features
    )
    return (
        df.selectExpr(f"array({feature_structs}) AS sketched")
        .selectExpr("inline(sketched)")
        .selectExpr("*", f"posexplode({sql.strings(levels)}) AS (number, statistic)")
        .selectExpr("feature", "statistic", "n_values", "estimates[number] AS estimate")
    )


def distinct_counts(hits: DataFrame) -> DataFrame:
    """Estimate distinct sessions, paths and actions per day, for 'undated' hits and for the whole log ('all').

    The log is scanned once: the overall counts come from merging the daily HyperLogLog sketches.
    """
    source_cols = {
        "n_sessions": "session_id",
        "n_paths": "hit_page_path",
        "n_actions": "event_action",
    }
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    sketch_exprs = (
        f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {HLL_PRECISION}) AS {name}"
        for name, column in source_cols.items()
    )
    daily_sketches = hits.groupBy(
        *sql.columns(f"{calendar.parse_iso_date('hit_date')} AS day")
    ).agg(*sql.columns("count(*) AS n_hits", *sketch_exprs))
    periods = daily_sketches.selectExpr(
        "*", "explode(array(coalesce(string(day), 'undated'), 'all')) AS period"
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name}, true)) AS {name}"
        for name in source_cols
    )
    return (
        union_all([periods, labels(hits.sparkSession, "period", ["all"])])
        .groupBy("period")
        .agg(*sql.columns("coalesce(sum(n_hits), 0) AS n_hits", *estimate_exprs))
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's heavy hitters: all values with a share of at least ``min_share``, and none below half that."""
    cutoff = 0.75 * min_share
    # The count error is at most n / max_tracked * 3.5, well within the margin of a quarter of min_share.
    top_k = round(2 / cutoff)
    max_tracked = round(100 / min_share)
    return (
        df.selectExpr(
            sql.unpivot({name: name for name in columns}, "column_name", "value")
        )
        .filter("value IS NOT NULL")
        .selectExpr("*", f"spark_partition_id() % {MERGE_BUCKETS} AS lane")
        .groupBy("column_name", "lane")
        .agg(
            *sql.columns(
                "count(*) AS n_values",
                f"approx_top_k_accumulate(value, {max_tracked}) AS sketch",
            )
        )
        .groupBy("column_name")
        .agg(
            *sql.columns(
                "sum(n_values) AS n_values",
                f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
            )
        )
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (frequent_value, estimated_count)",
        )
        .filter(f"estimated_count >= {sql.double(cutoff)} * n_values")
        .select("column_name", "frequent_value", "n_values", "estimated_count")
    )


def ranking_metrics(
    df: DataFrame, key: str, score: str, n_quantiles: int = 2000
) -> DataFrame:
    """Estimate ROC-AUC, average precision and the best-F1 threshold for each group that contains both classes.

    Scores are binned at quantiles of the converted rows' scores. Each bin edge gets its own bin, which keeps
    heavily tied scores exact, and a bin between two edges holds about 1 / ``n_quantiles`` of the conversions.
    The ROC-AUC error is bounded by that fraction, and the F1 error by twice that fraction.
    """
    levels = sql.double_array_literal(i / n_quantiles for i in range(n_quantiles + 1))
    bin_edges = (
        df.filter("converted = 1")
        .groupBy(key)
        .agg(
            *sql.columns(
                f"array_distinct(percentile_approx({score}, {levels}, {10 * n_quantiles})) AS cuts"
            )
        )
    )
    bin_counts = (
        join_lookup(df, materialize(bin_edges, "score-cuts"), key)
        .selectExpr("*", f"{models.floor_index('cuts', score, n_quantiles + 1)} AS cut")
        .selectExpr(
            key,
            "converted",
            f"{score} AS score",
            f"2 * cut + IF({score} = get(cuts, cut), 0, 1) AS bin",
        )
        .groupBy(key, "bin")
        .agg(
            *sql.columns(
                "sum(converted) AS pos",
                "sum(1 - converted) AS neg",
                "min(score) AS lowest",
            )
        )
    )
    # A group has at most 2 * n_quantiles + 3 bins, so these window partitions are small.
    window = f"OVER (PARTITION BY {key} ORDER BY bin DESC)"
    cumulative_counts = bin_counts.selectExpr(
        "*",
        f"sum(pos) {window} AS tp",
        f"sum(neg) {window} AS fp",
        f"sum(pos) OVER (PARTITION BY {key}) AS pos_total",
    )
    metrics = cumulative_counts.groupBy(key).agg(
        *sql.columns(
            *RANKING_MEASURES,
            "max_by(lowest, struct(tp / (tp + fp + pos_total), bin)) AS threshold",
        )
    )
    return metrics.filter("n_converted < n_rows")
