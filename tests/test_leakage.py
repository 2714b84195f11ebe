"""Tests for the label leakage report on synthetic sessions and hits."""

from dataclasses import replace

from tests.support import (
    TOY_ENCODER,
    TOY_RELEASE,
    assert_same_rows,
    create_hits_df,
    recorded_stages,
    create_sessions_df,
)
from visitcast.core import joins
from visitcast.core.storage import materialize
from visitcast.model.categories import InlineMap
from visitcast.model.members import Leaf, EnsembleMember, Split
from visitcast.operators.features import materialize_visits
from visitcast.plans.leakage import leakage_report
from visitcast.schemas import FEATURES

CONVERSION_ACTION = "sub_submit_success"


def visit(session_id, day="2021-11-05"):
    return {"session_id": session_id, "visit_date": day}


def make_hit(session_id, hit_number, action="view", path=None):
    return {
        "session_id": session_id,
        "hit_number": hit_number,
        "event_action": action,
        "hit_page_path": path,
    }


def test_non_converting_sessions_are_shuffled_once_for_both_variants(spark):
    sessions_df = materialize(
        create_sessions_df(spark, [visit(f"s{n}") for n in range(400)]), "sessions"
    )
    hit_rows = [
        make_hit(f"s{n}", str(step), f"step{step}")
        for n in range(400)
        for step in range(10)
    ]
    hit_rows += [make_hit(f"s{n}", "5", CONVERSION_ACTION) for n in range(20)]
    hits_df = materialize(create_hits_df(spark, hit_rows), "hits")
    with recorded_stages(spark) as baseline_stages:
        materialize_visits(sessions_df, hits_df)
    with recorded_stages(spark) as report_stages:
        report_rows = leakage_report(sessions_df, hits_df, TOY_RELEASE).collect()
    assert [row[:4] for row in report_rows] == [
        ("all", 400, 20, 4020),
        ("before_conversion", 400, 20, 3900),
    ]
    baseline_shuffle_records, report_shuffle_records = (
        sum(stage.shuffleWriteRecords() for stage in stages)
        for stages in (baseline_stages, report_stages)
    )
    assert (
        baseline_shuffle_records
        < report_shuffle_records
        < 1.25 * baseline_shuffle_records
    )


def test_null_and_duplicate_rows_produce_same_report_with_and_without_broadcast(
    spark, monkeypatch
):
    session_rows = [
        visit("a", "2021-06-05"),
        *map(visit, ["a", "unnumbered", "at_once", "browses", "idle", None, None]),
    ]
    hit_rows = [
        *(make_hit("a", hit_number) for hit_number in ("1", "1", None, "x", "2", "3")),
        make_hit("a", "1", None),
        *(
            make_hit(session_id, "2", CONVERSION_ACTION)
            for session_id in ("a", "a", "at_once", "stray", None)
        ),
        make_hit("unnumbered", None, CONVERSION_ACTION),
        make_hit("unnumbered", "7"),
        *(make_hit(session_id, "1") for session_id in ("browses", "browses", None)),
    ]
    # Sessions with at least two events score higher: "a" and "browses" in both variants, "unnumbered" only in "all".
    expected = [
        ("all", 6, 3, 13, 0, 0, 6 / 9, 11 / 18),
        ("before_conversion", 6, 3, 7, 0, 0, 0.5, 0.5),
    ]
    for broadcast_threshold in (joins.MAX_BROADCAST_BYTES, 0):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_threshold)
        report_df = leakage_report(
            create_sessions_df(spark, session_rows),
            create_hits_df(spark, hit_rows),
            TOY_RELEASE,
        )
        assert_same_rows(report_df.collect(), expected)


def test_frequent_categories_are_fitted_per_variant_on_all_sessions(spark):
    car_model_member = EnsembleMember(
        "cat", (Split(FEATURES.index("car_model"), 0.5, Leaf(-5.0), Leaf(5.0)),)
    )
    encoder = replace(TOY_ENCODER, shares=InlineMap({"car_model": {"rio": 1.0}}))
    release = replace(TOY_RELEASE, encoder=encoder, members=(car_model_member,))
    # The car model reaches the 100-session minimum only if the June session's post-conversion view is counted.
    sessions_df = create_sessions_df(
        spark, [visit("s0", "2021-06-05"), *(visit(f"s{n}") for n in range(1, 100))]
    )
    views = [make_hit(f"s{n}", "2", path="/cars/kia/rio") for n in range(100)]
    report_df = leakage_report(
        sessions_df,
        create_hits_df(spark, [make_hit("s0", "1", CONVERSION_ACTION), *views]),
        release,
    )
    assert [(row.n_sessions, row.n_flagged) for row in report_df.collect()] == [
        (99, 99),
        (99, 0),
    ]
