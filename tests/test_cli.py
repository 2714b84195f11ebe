"""End-to-end tests for the command-line interface."""

import json

import pytest

from tests.support import TOY_RELEASE, assert_same_rows
from visitcast.cli import main
from visitcast.schemas import SESSION_EXPORT
from visitcast.sources import releases
from visitcast.sources.predictions import read_archive, read_predictions


@pytest.fixture
def release_options(spark, tmp_path):
    releases.write_release(spark, str(tmp_path / "release"), TOY_RELEASE)
    return ["--release", tmp_path / "release"]


def run_cli(*args):
    main([str(arg) for arg in args])


def test_full_run_matches_running_stages_individually(
    spark, raw_exports, release_options, tmp_path
):
    run_cli(
        "run", raw_exports, tmp_path / "out", "--run-id", "monday", *release_options
    )
    for export in ("sessions", "hits"):
        run_cli(
            "ingest",
            export,
            raw_exports / f"{export}.csv",
            tmp_path / export,
            "--fixed-layout",
        )
    run_cli("features", tmp_path / "sessions", tmp_path / "hits", tmp_path / "features")
    run_cli("score", tmp_path / "features", tmp_path / "scores", *release_options)
    archived_df = read_archive(spark, str(tmp_path / "out" / "archive")).drop("run_id")
    assert_same_rows(
        archived_df.collect(),
        read_predictions(spark, str(tmp_path / "scores")).collect(),
    )


@pytest.mark.parametrize("layout", [[], ["--fixed-layout"]])
def test_rejected_lines_are_excluded_from_features(
    spark, small_data_dir, tmp_path, layout
):
    (tmp_path / "sessions.csv").write_text(",".join(SESSION_EXPORT) + '\na\n"broken')
    run_cli(
        "ingest", "sessions", tmp_path / "sessions.csv", tmp_path / "sessions", *layout
    )
    run_cli(
        "features",
        tmp_path / "sessions",
        f"{small_data_dir}/web_hits.parquet",
        tmp_path / "features",
    )
    assert spark.read.parquet(str(tmp_path / "features")).select(
        "session_id"
    ).collect() == [("a",)]


def test_score_files_appends_scores_to_csvs_with_different_layouts(
    release_options, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "visit_number,note\n9,x\n1,y\n", encoding="utf-8-sig"
    )
    (tmp_path / "in" / "b.csv").write_text("note,visit_number\nz,9\n")
    run_cli(
        "score-files",
        tmp_path / "in",
        tmp_path / "out",
        "--mode",
        "hi_recall",
        *release_options,
    )
    first, second = (
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("out/scored/*/*/part-*"))
    )
    assert (first[0], len(first), second[0]) == (
        "visit_number,note,proba,y_hat",
        3,
        "note,visit_number,proba,y_hat",
    )
    assert first[1].removeprefix("9,x") == second[1].removeprefix("z,9")


def test_score_requests_writes_response_and_explanations(
    spark, release_options, tmp_path
):
    (tmp_path / "body.json").write_text(
        json.dumps({"features": {"visit_number": 9}}, indent=2), encoding="utf-8-sig"
    )
    run_cli(
        "score-requests",
        tmp_path / "body.json",
        tmp_path / "out",
        "--explain",
        *release_options,
    )
    (response,) = spark.read.json(str(tmp_path / "out" / "answers")).collect()
    explanations = spark.read.json(str(tmp_path / "out" / "explanations")).collect()
    assert response.status == "ok" and response.proba == pytest.approx(
        sum(row.weighted for row in explanations)
    )


def test_stream_deduplicates_json_requests_and_matches_batch_score(
    spark, release_options, tmp_path
):
    request = {
        "request_id": "r",
        "received_at": "2022-01-10T08:30:00",
        "body_json": '{"features": {}}',
    }
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "log.json").write_text(f"{json.dumps(request)}\n" * 2)
    run_cli(
        "stream",
        "requests",
        tmp_path / "inbox",
        tmp_path / "out",
        "--format",
        "json",
        *release_options,
    )
    run_cli(
        "score-requests",
        tmp_path / "inbox",
        tmp_path / "bulk",
        "--log",
        *release_options,
    )
    (streamed,) = spark.read.parquet(str(tmp_path / "out" / "table")).collect()
    assert (
        streamed.proba
        == spark.read.json(str(tmp_path / "bulk" / "answers")).first().proba
    )


def test_newly_trained_release_can_backfill_a_month(spark, small_data_dir, tmp_path):
    tables = [
        f"{small_data_dir}/web_sessions.parquet",
        f"{small_data_dir}/web_hits.parquet",
    ]
    run_cli(
        "train",
        *tables,
        tmp_path / "v9",
        "--version",
        "v9",
        "--holdout",
        "2021-12-01",
        "2021-12-31",
    )
    run_cli(
        "backfill",
        *tables,
        tmp_path / "archive",
        "--release",
        tmp_path / "v9",
        "--months",
        "2021-12",
    )
    model_card = json.loads((tmp_path / "v9" / releases.MODEL_CARD_FILE).read_text())
    archived_df = read_archive(spark, str(tmp_path / "archive"))
    assert (model_card["version"], model_card["metrics"]["n_sessions"]) == (
        "v9",
        archived_df.count(),
    )
