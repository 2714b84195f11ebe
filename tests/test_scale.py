"""Physical plan tests for scalability: column pruning, shuffle counts and skew handling."""

import re
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, get_physical_plan
from visitcast.core import joins, storage
from visitcast.core.session import temporary_settings
from visitcast.operators import activity, requests
from visitcast.queries import evaluation, features, monitoring, serving
from visitcast.sources.exports import Landing
from visitcast.sources.tables import Tables


@pytest.fixture
def tables(spark, small_data_dir):
    return Tables(spark, small_data_dir)


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def test_hit_aggregation_uses_single_pruned_scan_and_partial_aggregates(tables):
    plan = get_physical_plan(
        activity.summarise_sessions(activity.count_session_values(tables["web_hits"]))
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<session_id:string,hit_page_path:string,event_action:string>"
    ]
    assert (
        count_shuffles(plan)
        == len(re.findall(r"Exchange .*\n.*functions=\[partial_", plan))
        == 2
    )
    assert "ObjectHashAggregate" not in plan


def test_high_cardinality_session_is_evenly_partitioned_and_counted_exactly(spark):
    hits_df = spark.range(0, 90_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 'crawler', string(id DIV 9)) AS session_id",
        "string(id) AS event_action",
        "concat('/cars/kia/m', IF(id < 6, 'odel', string(id))) AS hit_page_path",
    )
    value_counts_df = activity.count_session_values(hits_df)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            value_counts_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    partition_sizes = [size for _, size in partition_counts]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.1 * min(
        partition_sizes
    )
    crawler_row = (
        activity.summarise_sessions(value_counts_df)
        .filter("session_id = 'crawler'")
        .first()
    )
    assert crawler_row == ("crawler", 0, 30_000, 30_000, "kia", "model", 1, 29_999, 1)


def test_join_and_uniqueness_check_reuse_existing_partitioning(spark, small_data_dir):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffles(
                get_physical_plan(
                    features.sessions_with_activity(spark, small_data_dir)
                )
            )
            == 3
        )


@pytest.mark.parametrize(
    "query",
    [serving.member_raw_scores, serving.score_form_entries, serving.form_diagnostics],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, small_data_dir, query):
    plan = get_physical_plan(query(spark, small_data_dir))
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_calibration_knots_are_constant_folded(spark, small_data_dir):
    plan = get_physical_plan(evaluation.calibrate_scores(spark, small_data_dir))
    assert "aggregate(" in plan and "split(" not in plan


def test_only_text_tables_within_size_range_are_repartitioned(tables, monkeypatch):
    for size_range, expected in (
        (range(1, 1 << 30), 1),
        (range(1, 2), 0),
        (range(1 << 29, 1 << 30), 0),
    ):
        monkeypatch.setattr("visitcast.sources.tables.SPREAD_SIZES", size_range)
        assert [
            count_shuffles(get_physical_plan(tables[name]))
            for name in ("upload_lines", "web_hits")
        ] == [expected, 0]


def test_csv_lines_and_request_bodies_are_parsed_once(spark, tables, live_release):
    ingest_plan = get_physical_plan(
        Landing.of_hits(spark, "unused").parse(tables["hit_csv"])
    )
    assert (count_shuffles(ingest_plan), ingest_plan.count("RLIKE")) == (0, 1)
    assert (
        get_physical_plan(
            requests.get_valid_requests(tables["api_requests"], live_release.encoder)
        ).count("from_json")
        == 2
    )


@pytest.mark.parametrize(
    "query", [serving.preview_scored_uploads, monitoring.daily_top_sessions]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_data_dir, query):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_physical_plan(query(spark, small_data_dir)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_salts_hot_key_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch, how
):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 != 1 THEN id % 500 END AS key"
    skewed_df = spark.range(0, 9000, numPartitions=16).selectExpr("id", key_expr)
    lookup_df = spark.range(400).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")
    broadcast_join_df = joins.join_lookup(skewed_df, lookup_df, "key", how)
    assert count_shuffles(get_physical_plan(broadcast_join_df)) == 0

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "SALTED_KEYS", 5)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        salted_join_df = joins.join_lookup(skewed_df, lookup_df, "key", how)
        assert "Broadcast" not in get_physical_plan(salted_join_df)
        salted_rows = salted_join_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).collect()
    assert_same_rows((row[:-1] for row in salted_rows), broadcast_join_df.collect())
    assert len({row.task for row in salted_rows if row.key == 7}) >= 5


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    (path,) = storage.materialize(spark.range(3).coalesce(1), "probe").inputFiles()
    assert storage.get_shared_folder(spark).removeprefix("file:") in path


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
