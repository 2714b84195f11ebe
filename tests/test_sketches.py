"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np
import pytest

from tests.support import collect_by_key, create_hits_df, roc_auc
from visitcast.core.frames import create_local_df
from visitcast.operators import sketches
from visitcast.queries import evaluation, quality
from visitcast.queries.definitions import build_relation_sql


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, database):
    rows = quality.approx_clip_bounds(spark, data_dir).collect()
    assert len(rows) == 15
    reference = database.sql(build_relation_sql("sessions_with_activity"))
    values_by_column = dict(zip(reference.columns, zip(*reference.fetchall())))
    for row in rows:
        values = np.array(
            [value for value in values_by_column[row.feature] if value is not None]
        )
        quantile_level = sketches.QUANTILE_LEVELS[row.statistic]
        assert row.n_values == len(values)
        assert (values < row.estimate).sum() <= (quantile_level + 0.001) * len(
            values
        ) + 1
        assert (values <= row.estimate).sum() >= (quantile_level - 0.001) * len(
            values
        ) - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir, database):
    exact_rows = database.sql("""
        SELECT period, count(*), count(DISTINCT session_id), count(DISTINCT hit_page_path), count(DISTINCT event_action)
        FROM (
            SELECT *, unnest(['all', CASE WHEN try_cast(hit_date AS DATE)::VARCHAR = hit_date
                THEN hit_date ELSE 'undated' END]) AS period
            FROM web_hits
        )
        GROUP BY period
    """).fetchall()
    estimates = collect_by_key(
        quality.approx_distinct_counts(spark, data_dir), "period"
    )
    assert len(estimates) == len(exact_rows)
    for period, n_hits, *distinct_counts in exact_rows:
        assert estimates[period].n_hits == n_hits
        assert list(estimates[period][2:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=3
        )


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    counts_df = sketches.distinct_counts(create_hits_df(spark, [{"session_id": ""}]))
    assert sorted(counts_df.collect()) == [("all", 1, 1, 0, 0), ("undated", 1, 1, 0, 0)]
    assert sketches.distinct_counts(create_hits_df(spark, [])).collect() == [
        ("all", 0, 0, 0, 0)
    ]


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir, database
):
    rows = quality.approx_frequent_values(spark, data_dir).collect()
    table_by_column = dict.fromkeys(["geo_country", "geo_city"], "web_sessions")
    table_by_column |= dict.fromkeys(["session_id", "hit_page_path"], "web_hits")
    for column, table in table_by_column.items():
        exact_counts = dict(
            database.sql(
                f"SELECT {column}, count({column}) FROM {table} GROUP BY 1"
            ).fetchall()
        )
        total, estimates = sum(exact_counts.values()), {
            row.frequent_value: row for row in rows if row.column_name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        } <= set(estimates)
        for value, row in estimates.items():
            assert row.n_values == total and exact_counts[value] >= 0.005 * total
            assert abs(row.estimated_count - exact_counts[value]) <= 0.005 * total


def assert_close_to_exact(metrics, scores, labels):
    def f1(threshold):
        return (
            2
            * labels[scores >= threshold].sum()
            / ((scores >= threshold).sum() + labels.sum())
        )

    positive_scores = scores[labels == 1]
    assert (metrics.n_rows, metrics.n_converted) == (len(labels), labels.sum())
    assert metrics.roc_auc == pytest.approx(roc_auc(labels, scores), abs=0.002)
    precisions = [labels[scores >= score].mean() for score in positive_scores]
    assert metrics.average_precision == pytest.approx(np.mean(precisions), abs=0.01)
    assert f1(metrics.threshold) >= max(map(f1, positive_scores)) - 0.01


def test_approx_ranking_metrics_on_validation_scores(spark, data_dir, database):
    score_rows = database.sql(
        f"SELECT member_name, raw_score, converted FROM ({build_relation_sql('usable_scores')})"
    ).fetchall()
    metrics_by_member = collect_by_key(
        evaluation.approx_ranking_metrics(spark, data_dir), "member_name"
    )
    assert set(metrics_by_member) == {row[0] for row in score_rows}
    for name, metrics in metrics_by_member.items():
        assert_close_to_exact(
            metrics,
            *map(np.array, zip(*(row[1:] for row in score_rows if row[0] == name))),
        )


def test_approx_ranking_metrics_with_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(4)
    propensity = np.where(rng.random(20_000) < 0.33, 0.5, rng.random(20_000))
    scores = 0.5 + propensity * 1e-7
    labels = (rng.random(20_000) < propensity**2).astype(int)
    records = [
        ("both", score, label) for score, label in zip(scores.tolist(), labels.tolist())
    ]
    records += [("one label", 0.1, 1), ("other label", 0.1, 0)]
    scores_df = create_local_df(
        spark, records, "name string, score double, converted int"
    )
    (metrics,) = sketches.ranking_metrics(scores_df, "name", "score").collect()
    assert_close_to_exact(metrics, scores, labels)
