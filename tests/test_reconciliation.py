"""Tests for session and hit reconciliation on synthetic data."""

import pytest

from tests.support import (
    collect_by_key,
    create_hits_df,
    get_physical_plan,
    recorded_stages,
    create_sessions_df,
)
from visitcast.core.session import temporary_settings
from visitcast.operators import quality
from visitcast.schemas import HIT_EXPORT

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_hits(spark, n_rows, n_partitions, **column_exprs):
    select_exprs = (
        f"string({column_exprs.get(name, 'NULL')}) AS {name}" for name in HIT_EXPORT
    )
    return spark.range(0, n_rows, numPartitions=n_partitions).selectExpr(*select_exprs)


def test_task_memory_does_not_scale_with_row_width_of_unique_hits(spark):
    def measure_peak_memory(width):
        path_expr = f"rpad(string(id % 99000), {width}, '/')"
        hits_df = generate_hits(
            spark, 100_000, 1, session_id="id % 1000", hit_page_path=path_expr
        )
        with temporary_settings(spark, NO_COALESCE_CONF), recorded_stages(
            spark
        ) as stages:
            report_df = quality.reconcile(create_sessions_df(spark, []), hits_df)
            assert collect_by_key(report_df, "status")["no_session"][1:] == (
                1000,
                0,
                100_000,
                1000,
                0,
            )
        assert "Broadcast" not in get_physical_plan(report_df)
        return sum(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(2000) - measure_peak_memory(10) < 20e6


def test_heavily_duplicated_hit_does_not_cause_partition_skew(spark):
    hits_df = generate_hits(
        spark, 100_000, 5, session_id="'crawler'", hit_number="IF(id % 5 = 0, 0, id)"
    )
    with temporary_settings(spark, NO_COALESCE_CONF):
        partition_counts_df = (
            quality._find_duplicate_candidates(hits_df)
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert [n_rows for _, n_rows in partition_counts_df.collect()] == [4000] * 5
    rows_by_status = collect_by_key(
        quality.reconcile(
            create_sessions_df(spark, [{"session_id": "crawler"}]), hits_df
        ),
        "status",
    )
    assert rows_by_status["matched"][1:] == (1, 1, 100_000, 19_999, 0)


@pytest.mark.parametrize("copies", [2, 12_000])
def test_duplicate_detection_uses_null_safe_equality_on_all_columns(spark, copies):
    # Spark's hash skips nulls, so hits with a single "x" collide regardless of which column contains it.
    hit_rows = [
        *[{"session_id": "a", "event_label": "x"}] * copies,
        {"session_id": "a", "event_value": "x"},
        {"session_id": "a", "event_label": "x", "event_value": ""},
        {"hit_date": "a", "event_label": "x"},
        *[{"session_id": "", "event_action": "sub_submit_success"}] * 2,
        {"event_action": "sub_submit_success"},
        *[{}] * 3,
    ]
    sessions_df = create_sessions_df(
        spark, [{"session_id": session_id} for session_id in ("a", "a", "A", None)]
    )
    assert sorted(
        quality.reconcile(sessions_df, create_hits_df(spark, hit_rows)).collect()
    ) == [
        ("matched", 1, 2, copies + 2, copies - 1, 0),
        ("no_hits", 1, 1, 0, 0, 0),
        ("no_session", 1, 0, 2, 1, 1),
        ("null_id", 0, 1, 5, 2, 0),
    ]


def test_empty_tables_produce_zero_counts_for_every_status(spark):
    report_df = quality.reconcile(
        create_sessions_df(spark, []), create_hits_df(spark, [])
    )
    assert sorted(report_df.collect()) == [
        (status, 0, 0, 0, 0, 0) for status in quality.JOIN_STATUSES
    ]
