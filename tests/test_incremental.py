"""Tests for upserts, incremental prediction updates and backfills."""

import random

import pytest

from tests.support import (
    TOY_RELEASE,
    assert_same_rows,
    collect_by_key,
    get_file_mtimes,
    frame,
    create_hits_df,
    get_physical_plan,
    create_sessions_df,
)
from visitcast.core import storage
from visitcast.operators import features, scoring
from visitcast.plans import incremental
from visitcast.sources import keyed_table
from visitcast.sources.predictions import read_archive

KEY_VALUE_SCHEMA = "key string, value int"


def create_key_value_df(spark, values):
    return frame(
        spark,
        KEY_VALUE_SCHEMA,
        ({"key": key, "value": value} for key, value in values.items()),
    )


def test_keyed_table_upserts_match_dict_updates_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGE_EVERY", 2)
    table = keyed_table.KeyedTable(spark, str(tmp_path), "key", KEY_VALUE_SCHEMA)
    expected = {}
    rng = random.Random(1)
    assert table.read().count() == 0
    for load_no in range(7):
        changes = dict.fromkeys(rng.sample([None, "", *"abcdef"], load_no % 4), load_no)
        table.upsert(create_key_value_df(spark, changes), f"load/{load_no}-x")
        expected |= changes
        assert_same_rows(table.read().collect(), expected.items())
    assert [table.has_label(f"load/{load_no}-x") for load_no in range(8)] == [
        True
    ] * 7 + [False]
    assert table.last_label() == "load/6-x"
    assert len(table.superseded_folders()) == 4
    expected_subset = dict(list(expected.items())[:2])
    assert_same_rows(
        table.read(
            keys=create_key_value_df(spark, expected_subset | {"absent": 0})
        ).collect(),
        expected_subset.items(),
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = keyed_table.KeyedTable(spark, str(tmp_path), "key", KEY_VALUE_SCHEMA)
    table.upsert(create_key_value_df(spark, {"a": 1}), "first")
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            create_key_value_df(spark, {"a": 2, "b": 3}).filter(
                "assert_true(value < 3, 'stopped') IS NULL"
            ),
            "second",
        )
    assert table.read().collect() == [("a", 1)]
    table.upsert(create_key_value_df(spark, {"a": 2}), "second")
    assert table.read().collect() == [("a", 2)]


def test_commit_requires_complete_manifest(spark, tmp_path):
    table = keyed_table.KeyedTable(spark, str(tmp_path), "key", KEY_VALUE_SCHEMA)
    for load_no in (1, 2):
        table.upsert(create_key_value_df(spark, {"a": load_no}), f"load {load_no}")
    (tmp_path / keyed_table.LATEST_FILE).write_text("")
    assert table.read().collect() == [("a", 2)]
    manifest = max((tmp_path / keyed_table.MANIFESTS).iterdir())
    manifest.write_text(manifest.read_text()[:9])
    assert (table.read().collect(), table.has_label("load 2")) == ([("a", 1)], False)


def test_upsert_metadata_reads_do_not_grow_with_commit_count(
    spark, tmp_path, monkeypatch
):
    def count_metadata_reads(n_commits):
        table_dir = tmp_path / str(n_commits)
        (table_dir / keyed_table.MANIFESTS).mkdir(parents=True)
        for version in range(1, n_commits + 1):
            (table_dir / keyed_table.MANIFESTS / f"{version:010d}.json").write_text(
                f'[[{version}, 1, "made up"]]\n'
            )
        (table_dir / keyed_table.LATEST_FILE).write_text(f"{n_commits}\n")
        read_calls = []
        monkeypatch.setattr(
            keyed_table,
            "read_text",
            lambda *args: read_calls.append(args) or storage.read_text(*args),
        )
        monkeypatch.setattr(keyed_table, "list_names", None)
        keyed_table.KeyedTable(spark, str(table_dir), "key", KEY_VALUE_SCHEMA).upsert(
            create_key_value_df(spark, {"a": 1}), "next"
        )
        return len(read_calls)

    assert count_metadata_reads(10_000) == count_metadata_reads(10) < 10


@pytest.mark.parametrize("pushed_keys", [0, 10])
def test_key_lookup_prunes_directories_without_matching_keys(
    spark, tmp_path, monkeypatch, pushed_keys
):
    monkeypatch.setattr(keyed_table, "MAX_PUSHED_KEYS", pushed_keys)
    table = keyed_table.KeyedTable(spark, str(tmp_path), "key", KEY_VALUE_SCHEMA)
    for label, changes in (
        ("related", {"a": 1, None: 1}),
        ("other", {"b": 2}),
        ("related", {"a": 3}),
    ):
        table.upsert(create_key_value_df(spark, changes), label)
    matched_df = table.read(keys=create_key_value_df(spark, {"a": 0, None: 0}))
    assert_same_rows(matched_df.collect(), [("a", 3), (None, 1)])
    assert all("-related/" in path for path in matched_df.inputFiles())
    assert ("PushedFilters: [In(_hash" in get_physical_plan(matched_df)) == bool(
        pushed_keys
    )


def test_small_merge_reads_only_latest_load_for_affected_sessions(spark, tmp_path):
    def make_load(session_id, *hit_only_ids):
        hits = (
            {"session_id": key, "event_action": "view"}
            for key in (session_id, *hit_only_ids)
        )
        return create_sessions_df(spark, [{"session_id": session_id}]), create_hits_df(
            spark, hits
        )

    store = incremental.PredictionStore(spark, str(tmp_path), TOY_RELEASE)
    store.merge("june", *make_load("old", "early"))
    store.merge("july", *make_load("recent", "early"))
    for part_file in tmp_path.glob("tallies/load=june/*.parquet"):
        part_file.write_text("spoilt on purpose")
    store.merge(
        "august",
        create_sessions_df(spark, [{"session_id": "early"}]),
        make_load("recent")[1],
    )
    rows = collect_by_key(store.read(), "session_id")
    assert [rows[key].outcome for key in ("old", "recent", "early")] == [
        "untouched",
        "updated",
        "inserted",
    ]
    assert rows["old"].proba < rows["recent"].proba == rows["early"].proba


def test_session_merge_ignores_stale_rows_and_is_idempotent(spark, tmp_path):
    loads = {
        "june": {"a": 5, None: 1},
        "july": {"a": 3, None: 7, "b": 8},
        "august": {None: 9},
    }
    store = incremental.SessionStore(spark, str(tmp_path))
    for name in [*loads, "july"]:
        store.merge(
            name,
            create_sessions_df(
                spark, ({"session_id": k, "line_no": n} for k, n in loads[name].items())
            ),
        )
    assert_same_rows(
        store.read()
        .select("session_id", "line_no", "first_load", "last_load", "n_updates")
        .collect(),
        [
            ("a", 5, "june", "june", 0),
            ("b", 8, "july", "july", 0),
            (None, 9, "june", "august", 2),
        ],
    )


def test_only_changed_sessions_are_rescored(spark, tmp_path):
    def make_sessions(**line_numbers):
        rows = (
            {"session_id": key, "line_no": n, "visit_number": n}
            for key, n in line_numbers.items()
        )
        return create_sessions_df(spark, rows)

    def make_hits(*keys):
        return create_hits_df(
            spark, ({"session_id": key, "event_action": "view"} for key in keys)
        )

    first_load = make_sessions(calm=1, corrected=2, active=3, outdated=9), make_hits(
        "calm", "active", "early", "early"
    )
    second_load = make_sessions(corrected=4, outdated=5, early=6), make_hits(
        "active", "stray", None
    )
    store = incremental.PredictionStore(spark, str(tmp_path), TOY_RELEASE)
    store.merge("first", *first_load)
    store.merge("second", *second_load)
    mtimes_before = get_file_mtimes(tmp_path)
    store.merge("second", *second_load)
    assert get_file_mtimes(tmp_path) == mtimes_before

    outcomes = {
        key: row.outcome
        for key, row in collect_by_key(store.read(), "session_id").items()
    }
    assert outcomes == {
        "calm": "untouched",
        "outdated": "untouched",
        "corrected": "updated",
        "active": "updated",
        "early": "inserted",
    }
    assert (
        spark.read.parquet(str(next(tmp_path.glob("predictions/0*-second"))))
        .filter("proba IS NOT NULL")
        .count()
        == 3
    )
    all_features_df = features.build_model_features(
        first_load[0].union(second_load[0]), first_load[1].union(second_load[1])
    )
    assert_same_rows(
        store.read().drop("outcome").collect(),
        scoring.predict_sessions(all_features_df, TOY_RELEASE).collect(),
    )


def test_backfill_overwrites_only_requested_month(spark, tmp_path):
    visit_dates = {"a": "2021-06-30", "b": "2021-07-01", "c": "unknown"}
    sessions_df = create_sessions_df(
        spark,
        ({"session_id": key, "visit_date": day} for key, day in visit_dates.items()),
    )
    incremental.backfill(
        sessions_df, create_hits_df(spark, []), TOY_RELEASE, str(tmp_path)
    )
    mtimes_before = {
        run_dir.name: get_file_mtimes(run_dir) for run_dir in tmp_path.glob("run_id=*")
    }
    incremental.backfill(
        sessions_df,
        create_hits_df(spark, []),
        TOY_RELEASE,
        str(tmp_path),
        months=["2021-07"],
    )
    assert [
        name
        for name in mtimes_before
        if get_file_mtimes(tmp_path / name) != mtimes_before[name]
    ] == ["run_id=2021-07"]
    archived_df = read_archive(spark, str(tmp_path)).select("run_id", "session_id")
    assert sorted(archived_df.collect()) == [
        ("2021-06", "a"),
        ("2021-07", "b"),
        ("undated", "c"),
    ]
