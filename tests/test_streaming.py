"""Tests that streaming results match batch results across micro-batches and restarts. All inputs are synthetic."""

import os
import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    TOY_RELEASE,
    assert_same_rows,
    frame,
    create_hits_df,
    create_sessions_df,
)
from visitcast import schemas
from visitcast.core import joins
from visitcast.core.session import temporary_settings
from visitcast.model.categories import TableMap
from visitcast.model.members import Leaf, EnsembleMember, Split
from visitcast.operators import activity, features, requests, scoring
from visitcast.sources.keyed_table import KeyedTable
from visitcast.streaming.ingest import HitIngest
from visitcast.streaming.job import (
    CHAINED_AGGREGATION_CONF,
    STREAM_DEFAULTS,
    read_stream,
)
from visitcast.streaming.requests import RequestMonitor, RequestScoring
from visitcast.streaming.sessions import SessionActivity, SessionScores


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def generate_random_hits(spark, seed):
    rng = random.Random(seed)
    paths = [None, "/", "/cars/kia", "/cars/kia/rio", "/cars/vw/polo", "/cars/vw/t5"]
    records = (
        {
            "session_id": rng.choice(["crawler"] * 8 + [None, *"abcdefghijklmno"]),
            "event_action": rng.choice(
                [None, "", "view", "scroll", "sub_submit_success"]
            ),
            "hit_page_path": rng.choice(paths),
            "loaded_at": datetime(2021, 6, 1) + timedelta(days=rng.randrange(300)),
        }
        for _ in range(50)
    )
    return create_hits_df(spark, records)


def append_to_inbox(df, inbox):
    df.write.mode("append").parquet(str(inbox))


def test_each_hit_file_is_ingested_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = HitIngest(spark, str(tmp_path / "job"))
    partition_dir = inbox / "file_name=b%3A 1.csv"
    partition_dir.mkdir(parents=True)
    (inbox / "a.csv").write_text(",".join(schemas.HIT_EXPORT) + '\nx\nx\ny,"cut')
    job.start(str(inbox)).awaitTermination()
    (partition_dir / "part-0").write_text("x")
    os.utime(partition_dir / "part-0", (1e9, 1e9))
    for _ in range(2):
        job.start(str(inbox)).awaitTermination()
    ingested_df = job.landing.rows().select("file_name", "session_id")
    assert sorted(ingested_df.collect()) == [
        ("a.csv", "x"),
        ("a.csv", "x"),
        ("b: 1.csv", "x"),
    ]
    assert job.landing.quarantined().collect() == [("a.csv", 'y,"cut', "bad_quoting")]


def test_ingest_skips_only_files_older_than_max_file_age(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = HitIngest(spark, str(tmp_path / "job"))
    inbox.mkdir()
    for name, day in (("newest", 100), ("late", 95), ("too late", 80)):
        (inbox / name).write_text(name)
        os.utime(inbox / name, (day * 86_400, day * 86_400))
        job.start(str(inbox), remember_days=10).awaitTermination()
    assert sorted(row.session_id for row in job.landing.rows().collect()) == [
        "late",
        "newest",
    ]


def test_stream_lookup_salts_hot_category_when_map_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SALTED_KEYS", 1)
    frequencies_df = spark.range(50).selectExpr(
        "'city' AS feature", "string(id) AS category", "1 / (1 + abs(id - 7)) AS value"
    )
    visits_df = spark.range(0, 900, numPartitions=8).selectExpr(
        "id", "string(IF(id % 3 = 0, 7, id % 60)) AS city"
    )
    append_to_inbox(visits_df, tmp_path / "inbox")

    def encode_city(df):
        df, value_exprs = TableMap(frequencies_df).look_up(df, {"city": "city"})
        return df.selectExpr(
            "id", "city", value_exprs["city"], "spark_partition_id() AS task"
        )

    partition_conf = dict.fromkeys(
        ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"), "8"
    )
    with temporary_settings(
        spark,
        partition_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        writer = encode_city(
            read_stream(spark, str(tmp_path / "inbox"), "id long, city string")
        ).writeStream
        writer = writer.trigger(availableNow=True).option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        writer.start(str(tmp_path / "encoded")).awaitTermination()
    streamed_rows = spark.read.parquet(str(tmp_path / "encoded")).collect()
    assert_same_rows(
        (row[:-1] for row in streamed_rows),
        (row[:-1] for row in encode_city(visits_df).collect()),
    )
    assert len({row.task for row in streamed_rows if row.city == "7"}) >= 3


def test_activity_is_exact_when_batch_is_replayed_after_crash(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    job = SessionActivity(spark, str(tmp_path / "job"))
    append_to_inbox(generate_random_hits(spark, 1), inbox)
    hits_stream = read_stream(spark, str(inbox), schemas.HITS, files_per_batch=2)
    job.start(hits_stream).awaitTermination()

    append_to_inbox(generate_random_hits(spark, 2), inbox)
    original_upsert = KeyedTable.upsert

    def upsert_then_crash(table, changes, label):
        original_upsert(table, changes, label)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        job.start(hits_stream).awaitTermination()
    job.start(hits_stream).awaitTermination()

    hits_df = spark.read.parquet(str(inbox))
    last_loaded_df = hits_df.groupBy("session_id").agg({"loaded_at": "max"})
    expected_df = activity.summarise_sessions(
        activity.count_session_values(hits_df)
    ).join(last_loaded_df, "session_id")
    assert_same_rows(job.read().collect(), expected_df.collect())
    assert all(
        spark.conf.get(key, None) is None
        for key in STREAM_DEFAULTS | CHAINED_AGGREGATION_CONF
    )


def test_all_actions_are_counted_and_only_rare_actions_add_state_rows(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = SessionActivity(spark, str(tmp_path / "job"))
    state_rows_updated = []
    # The most frequent actions differ between the two batches.
    for action_ids in ([*range(64), *range(70)], [*range(60, 80)] * 5):
        records = (
            {"session_id": key, "event_action": f"it's {action_id}"}
            for key in "ab"
            for action_id in action_ids
        )
        append_to_inbox(create_hits_df(spark, records), inbox)
        query = job.start(read_stream(spark, str(inbox), schemas.HITS))
        query.awaitTermination()
        state_rows_updated.append(
            sum(
                operator.numRowsUpdated
                for operator in query.lastProgress.stateOperators
            )
        )
    counts_df = job.read().select(
        "session_id", "events_in_session", "unique_event_types"
    )
    assert sorted(counts_df.collect()) == [("a", 234, 80), ("b", 234, 80)]
    assert state_rows_updated == [2 * (1 + 6), 2 * (1 + 16)]


@pytest.mark.parametrize(("hits_per_partition", "partitions"), [(12, 5), (1000, 2)])
def test_state_partition_count_is_derived_from_hit_count(
    spark, tmp_path, monkeypatch, hits_per_partition, partitions
):
    monkeypatch.setattr(
        "visitcast.streaming.sessions.HITS_PER_PARTITION", hits_per_partition
    )
    inbox = tmp_path / "inbox"
    job = SessionActivity(spark, str(tmp_path / "job"))
    for seed in range(2):
        append_to_inbox(generate_random_hits(spark, seed), inbox)
        query = job.start(read_stream(spark, str(inbox), schemas.HITS))
        query.awaitTermination()
        assert [
            operator.numShufflePartitions
            for operator in query.lastProgress.stateOperators
        ] == [partitions] * 2
    expected_df = activity.summarise_sessions(
        activity.count_session_values(spark.read.parquet(str(inbox)))
    )
    assert_same_rows(job.read().drop("last_loaded_at").collect(), expected_df.collect())
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_score_stream_started_without_hits_counts_later_hits(spark, tmp_path):
    session_inbox = tmp_path / "sessions"
    hit_inbox = tmp_path / "hits"
    job = SessionScores(spark, str(tmp_path / "job"))
    hit_inbox.mkdir()
    append_to_inbox(create_sessions_df(spark, [{"session_id": "a"}]), session_inbox)
    for expected_events in (0, 2):
        sessions_stream = read_stream(spark, str(session_inbox), schemas.SESSIONS)
        job.start(
            sessions_stream,
            read_stream(spark, str(hit_inbox), schemas.HITS),
            TOY_RELEASE,
        ).awaitTermination()
        assert job.read().first().events_in_session == expected_events
        append_to_inbox(
            create_hits_df(spark, [{"session_id": "a", "event_action": "view"}] * 2),
            hit_inbox,
        )


def test_score_stream_can_restart_with_different_release(spark, tmp_path):
    session_inbox = tmp_path / "sessions"
    hit_inbox = tmp_path / "hits"
    job = SessionScores(spark, str(tmp_path / "job"))
    constant_release = replace(
        TOY_RELEASE, members=(EnsembleMember("cat", (Leaf(0.0),)),)
    )
    brand_count_release = replace(
        TOY_RELEASE,
        members=(EnsembleMember("cat", (Split(13, 2.0, Leaf(-99.0), Leaf(99.0)),)),),
    )
    append_to_inbox(create_sessions_df(spark, [{"session_id": "a"}]), session_inbox)
    for brand, release, expected_proba in (
        ("kia", constant_release, 0.5),
        ("vw", brand_count_release, 1.0),
    ):
        append_to_inbox(
            create_hits_df(
                spark, [{"session_id": "a", "hit_page_path": f"/cars/{brand}"}]
            ),
            hit_inbox,
        )
        sessions_stream = read_stream(spark, str(session_inbox), schemas.SESSIONS)
        job.start(
            sessions_stream, read_stream(spark, str(hit_inbox), schemas.HITS), release
        ).awaitTermination()
        assert job.read().first().proba == expected_proba


def test_scores_update_on_late_hits_and_session_corrections(spark, tmp_path):
    session_inbox = tmp_path / "sessions"
    hit_inbox = tmp_path / "hits"
    job = SessionScores(spark, str(tmp_path / "job"))
    session_batches = [
        {"a": 9, "b": 1, "quiet": 3},
        {"a": 2, "b": 4, "crawler": 5, None: 6},
        {},
    ]
    for seed, line_numbers in enumerate(session_batches):
        records = (
            {"session_id": key, "line_no": n, "visit_number": n}
            for key, n in line_numbers.items()
        )
        append_to_inbox(create_sessions_df(spark, records), session_inbox)
        append_to_inbox(generate_random_hits(spark, seed), hit_inbox)
        sessions_stream = read_stream(spark, str(session_inbox), schemas.SESSIONS)
        job.start(
            sessions_stream,
            read_stream(spark, str(hit_inbox), schemas.HITS),
            TOY_RELEASE,
        ).awaitTermination()

    latest_sessions_df = features.get_latest_sessions(
        spark.read.parquet(str(session_inbox))
    )
    visits_df = activity.with_activity(
        latest_sessions_df,
        activity.summarise_sessions(
            activity.count_session_values(spark.read.parquet(str(hit_inbox)))
        ),
    )
    expected_df = scoring.score(
        features.with_model_features(visits_df, TOY_RELEASE.encoder.shares), TOY_RELEASE
    )
    result_df = job.read()
    assert_same_rows(
        result_df.collect(),
        expected_df.filter("session_id IS NOT NULL")
        .select(result_df.columns)
        .collect(),
    )


@pytest.mark.parametrize(
    ("job_type", "in_batch"),
    [
        (RequestScoring, lambda responses_df: responses_df),
        (RequestMonitor, requests.hourly_profile),
    ],
)
def test_late_and_redelivered_requests_are_counted_once(
    spark, tmp_path, job_type, in_batch
):
    def create_request(
        request_id,
        day_offset,
        body='{"features": {"visit_number": 9}, "mode": "hi_recall"}',
    ):
        return {
            "request_id": request_id,
            "received_at": datetime(2022, 1, 1, 8, 30) + timedelta(days=day_offset),
            "body_json": body,
        }

    inbox = tmp_path / "inbox"
    job = job_type(spark, str(tmp_path / "job"))
    for batch in (
        [
            create_request("a", 0),
            create_request("a", 0),
            create_request("far ahead", 400, "{cut"),
        ],
        [create_request("a", 0), create_request("late", 0, '{"features": {}}')],
    ):
        append_to_inbox(frame(spark, schemas.REQUESTS, batch), inbox)
        job.start(
            read_stream(spark, str(inbox), schemas.REQUESTS), TOY_RELEASE
        ).awaitTermination()
    result_df = job.read()
    expected_df = in_batch(
        requests.build_responses(
            requests.distinct(spark.read.parquet(str(inbox))), TOY_RELEASE
        )
    )
    assert_same_rows(
        result_df.collect(), expected_df.select(result_df.columns).collect()
    )
