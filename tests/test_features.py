"""Tests for session features on small edge-case inputs."""

import math
from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    frame,
    create_hits_df,
    create_sessions_df,
)
from visitcast.model import categories
from visitcast.operators import activity, counts, features, hits, pooling, sessions
from visitcast.plans import batch
from visitcast.sources.statistics import read_statistics, write_statistics

VISITS_SCHEMA = "id int, month string, geo_country string, geo_city string, car_brand string, car_model string"


def create_visits_df(spark, records):
    return frame(
        spark,
        VISITS_SCHEMA,
        ({"id": index, **record} for index, record in enumerate(records)),
    )


def test_deduplicate_keeps_last_exported_row_intact(spark):
    sessions_df = create_sessions_df(
        spark,
        [
            {"session_id": "a", "line_no": 9, "geo_city": None, "utm_medium": "cpc"},
            {
                "session_id": "a",
                "line_no": 2,
                "geo_city": "Kazan",
                "loaded_at": datetime(2022, 1, 1),
            },
            {"session_id": "A", "line_no": 3},
            {"session_id": "a ", "line_no": 4},
            {"session_id": None, "line_no": 7},
            {"session_id": None, "line_no": 5},
        ],
    )
    deduplicated_df = sessions.deduplicate(sessions_df)
    assert {
        key: (row.line_no, row.geo_city)
        for key, row in collect_by_key(deduplicated_df, "session_id").items()
    } == {
        "a": (9, None),
        "A": (3, None),
        "a ": (4, None),
        None: (7, None),
    }
    assert_same_rows(
        sessions.deduplicate(deduplicated_df).collect(), deduplicated_df.collect()
    )


@pytest.mark.parametrize("key", ["a", None])
def test_require_unique_raises_on_duplicate_key(spark, key):
    sessions_df = create_sessions_df(
        spark, [{"session_id": key}, {"session_id": "b"}, {"session_id": key}]
    )
    with pytest.raises(Exception, match="session_id is not unique"):
        sessions.require_unique(sessions_df, "session_id").count()


def test_hit_times_round_half_to_even_and_cross_midnight(spark):
    times = {
        "1": "-5",
        "2.5": "86400.5",
        "3": "1.5",
        "3.5": "12d",
        "5": "1000000001",
        "6": "1e3",
    }
    rows = [
        {"hit_date": "2021-06-07", "hit_number": number, "hit_time": time}
        for number, time in times.items()
    ]
    rows.append({"hit_date": "2021-02-30", "hit_number": "first", "hit_time": "7"})
    result = collect_by_key(
        hits.hit_time_features(create_hits_df(spark, rows)), "hit_number"
    )
    assert {number: tuple(row[2:]) for number, row in result.items()} == {
        1: (-5, -1, 86395, datetime(2021, 6, 6, 23, 59, 55), 23, 6, 1),
        2: (86400, 1, 0, datetime(2021, 6, 8), 0, 1, 0),
        3: (2, 0, 2, datetime(2021, 6, 7, 0, 0, 2), 0, 0, 0),
        4: (None, None, None, datetime(2021, 6, 7), 0, 0, 0),
        5: (None, None, None, datetime(2021, 6, 7), 0, 0, 0),
        6: (1000, 0, 1000, datetime(2021, 6, 7, 0, 16, 40), 0, 0, 0),
        None: (7, 0, 7, None, None, None, 0),
    }


def test_parses_car_brand_and_model_from_page_path(spark):
    cases = {
        "/cars/all/skoda/rapid/abc123?x=1": ("skoda", "rapid"),
        "site.example/cars/kia/rio#photos": ("kia", "rio"),
        "/CARS/KIA/": ("kia", None),
        "/cars/all/toyota": ("all", "toyota"),
        "/cars/all": ("all", None),
        "/cars/--land---rover-/-": ("land-rover", None),
        "/cars/-/rio": (None, "rio"),
        "/cars/kia_x/rio": (None, None),
        "/home?next=/cars/kia/rio": (None, None),
        "/x" * 20_000 + "/cars/kia/rio": ("kia", "rio"),
        "": (None, None),
        None: (None, None),
    }
    parsed_df = hits.with_car(
        hits.with_page_path(
            create_hits_df(spark, ({"hit_page_path": path} for path in cases))
        )
    )
    assert {
        path: (row.car_brand, row.car_model)
        for path, row in collect_by_key(parsed_df, "hit_page_path").items()
    } == cases


def test_activity_handles_ties_nulls_and_unmatched_join_keys(spark):
    hit_rows = [
        ("tie", "sub_submit_success", "/cars/toyota/rav4"),
        ("tie", "", "/cars/toyota/yaris"),
        ("tie", "view", "/cars/vw/golf"),
        ("tie", "view", "/cars/vw/golf"),
        ("silent", None, None),
        ("near", "Sub_Submit_Success", "/cars/kia"),
        (None, "sub_submit_success", "/cars/kia/rio"),
        ("unknown", "view", "/"),
    ]
    hits_df = create_hits_df(
        spark,
        (
            dict(zip(("session_id", "event_action", "hit_page_path"), hit))
            for hit in hit_rows
        ),
    )
    sessions_df = create_sessions_df(
        spark,
        ({"session_id": key} for key in ("tie", "silent", "near", "no hits", None)),
    )
    joined_df = activity.with_activity(
        sessions_df.select("session_id"),
        activity.summarise_sessions(activity.count_session_values(hits_df)),
    )
    assert {
        key: tuple(row[1:])
        for key, row in collect_by_key(joined_df, "session_id").items()
    } == {
        "tie": (1, 4, 3, "toyota", "golf", 2, 3, 1),
        "silent": (0, 0, 0, None, None, 0, 0, 0),
        "near": (0, 1, 1, "kia", None, 1, 0, 0),
        "no hits": (0, 0, 0, None, None, None, None, None),
        None: (0, 0, 0, None, None, None, None, None),
    }


def test_traffic_group_and_normalised_medium_intentionally_differ(spark):
    cases = {
        "cpm": ("performance", "cpm", 1),
        "CPM": ("other", "cpm", 1),
        "smartbanner": ("other", "banner", 1),
        "(none)": ("organic", "organic", 0),
        " cpc": ("other", "other", 1),
        None: ("other", "other", 1),
    }
    result_df = sessions.with_traffic_features(
        create_sessions_df(spark, ({"utm_medium": medium} for medium in cases))
    )
    assert {
        row.utm_medium: (row.traffic_group, row.utm_medium_norm, row.is_paid)
        for row in result_df.collect()
    } == cases


@pytest.mark.parametrize("inline_limit", [2000, 1], ids=["inline", "table"])
def test_collapses_rare_categories(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(categories, "MAX_INLINE_CATEGORIES", inline_limit)
    cities = [None] * 3 + ["(not set)"] * 2 + ["Kazan", "Moscow"]
    cars = [("x5", "rio")] * 3 + [("kia", "rav4")] * 3 + [(None, "rare")]
    visits_df = create_visits_df(
        spark,
        (
            {"geo_city": city, "car_brand": brand, "car_model": model}
            for city, (brand, model) in zip(cities, cars)
        ),
    )
    collapsed_df = pooling.collapse_rare_categories(
        visits_df,
        pooling.fit_frequent_categories(visits_df, top=2, min_model_sessions=3),
    )
    assert set(collapsed_df.columns) == {
        "id",
        "month",
        *pooling.GEO_FEATURES,
        *pooling.CAR_FEATURES,
    }
    rows = sorted(collapsed_df.collect())
    assert {row.geo_country for row in rows} == {"other_country"}
    assert [(row.geo_city, row.is_big_city) for row in rows[4:]] == [
        ("other_city", 0),
        ("Kazan", 1),
        ("other_city", 0),
    ]
    assert [
        (row.brand_model, row.is_top_brand, row.has_model) for row in rows[::3]
    ] == [
        ("other_brand_rio", 0, 1),
        ("kia_other_model", 1, 0),
        ("other_brand_other_model", 0, 0),
    ]


def test_collapses_rare_categories_independently_per_batch(spark):
    records = [("june", "A"), ("june", "A"), ("june", "B"), ("july", "B")]
    visits_df = create_visits_df(
        spark, ({"month": month, "geo_country": country} for month, country in records)
    )
    collapsed_df = pooling.collapse_rare_categories(
        visits_df,
        pooling.fit_frequent_categories(visits_df, top=1, per="month"),
        per="month",
    )
    assert [row.geo_country for row in sorted(collapsed_df.collect())] == [
        "A",
        "A",
        "other_country",
        "B",
    ]


def test_counts_are_capped_at_an_interpolated_quantile(spark):
    schema = "visit_number int, events_in_session bigint, unique_event_types bigint"
    visits_df = frame(
        spark,
        schema,
        (
            {"visit_number": number, "events_in_session": 0}
            for number in (-1, 1, 101, None)
        ),
    )
    caps = counts.fit_caps(visits_df)
    assert caps == {"visit_number": pytest.approx(99.0), "events_in_session": 0.0}
    result_df = counts.with_count_features(visits_df, caps).select(
        "visit_number", "log1p_visit_number", "visit_number_clip"
    )
    assert_same_rows(
        result_df.collect(),
        [
            (-1, None, -1.0),
            (1, math.log(2), 1.0),
            (101, math.log(102), 99.0),
            (None, None, None),
        ],
    )


def test_statistics_round_trip_through_storage(spark, tmp_path):
    sessions_df = create_sessions_df(
        spark, [{"session_id": "a", "geo_city": "Пермь", "visit_number": 3}]
    )
    statistics = features.fit_statistics(
        features.materialize_visits(sessions_df, create_hits_df(spark, []))
    )
    write_statistics(spark, str(tmp_path), statistics)
    assert read_statistics(spark, str(tmp_path)) == statistics


def test_split_boundaries_are_inclusive(spark):
    expected_splits = {
        "2021-10-31": "train",
        "2021-11-01": "holdout",
        "2021-12-31": "holdout",
    }
    expected_splits |= {"2022-01-01": "unused", "": "unused"}
    sessions_df = create_sessions_df(
        spark,
        (
            {"session_id": day, "visit_date": day, "visit_time": "23:59:59"}
            for day in expected_splits
        ),
    )
    labelled_rows = collect_by_key(
        features.Holdout().label(features.get_latest_sessions(sessions_df)),
        "session_id",
    )
    assert {
        day: row.split_name for day, row in labelled_rows.items()
    } == expected_splits


def test_empty_input_produces_empty_feature_table(spark, tmp_path):
    features_df = batch.write_feature_table(
        create_sessions_df(spark, []),
        create_hits_df(spark, []),
        str(tmp_path / "features"),
    )
    assert (tuple(features_df.columns), features_df.count()) == (
        features.FEATURE_TABLE_COLUMNS,
        0,
    )


def test_parquet_sessions_without_line_numbers_deduplicate_by_file_order_and_keep_extra_columns(
    spark, tmp_path
):
    paths = [str(tmp_path / name) for name in ("sessions", "hits", "features")]
    sessions_df = create_sessions_df(
        spark, ({"session_id": "a", "visit_number": number} for number in (5, 9, 2))
    )
    sorted_df = sessions_df.coalesce(1).sortWithinPartitions("line_no")
    sorted_df.selectExpr("* EXCEPT (line_no)", "'b' AS `test.arm`").write.parquet(
        paths[0]
    )
    create_hits_df(spark, [{"session_id": "a"}]).write.parquet(paths[1])
    (row,) = batch.prepare_features(spark, *paths).collect()
    assert (row.visit_number, row["test.arm"]) == (2, "b")
