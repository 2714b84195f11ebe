"""Tests for ingestion, archiving and resumable runs, using synthetic exports with deliberately malformed lines."""

import gzip
from dataclasses import replace

import pytest

from tests.support import TOY_RELEASE, assert_same_rows, get_file_mtimes, frame
from visitcast import schemas
from visitcast.core.session import temporary_settings
from visitcast.core.storage import write_table
from visitcast.functions.parsing import BYTE_ORDER_MARK
from visitcast.operators.exports import ExportError
from visitcast.plans import batch
from visitcast.sources import exports, predictions

ALL_STAGES = [stage for step in batch.STEPS for stage in step]


@pytest.fixture
def run(spark, raw_exports, tmp_path):
    return batch.BatchRun(
        spark,
        str(raw_exports),
        str(tmp_path / "out"),
        TOY_RELEASE,
        "manual__2022-01-31T10:00+03:00",
    )


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {number}" * (number % 7) for number in range(900)]
    (tmp_path / "a b+%.csv").write_text("\r\n".join(lines[:400]) + "\r\n")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(lines[400:500]).encode())
    )
    (tmp_path / "c.csv").write_text("\n".join(lines[500:]) + "\n")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "10",
    }
    with temporary_settings(spark, small_split_conf):
        rows = sorted(exports.read_numbered_lines(spark, str(tmp_path)).collect())
    assert [(row.line_no, row.line_text) for row in rows] == list(enumerate(lines, 1))
    assert [row.row_no for row in rows] == [
        *range(1, 401),
        *range(1, 101),
        *range(1, 401),
    ]
    assert {row.file_name for row in rows} == {"a b+%.csv", "b.csv.gz", "c.csv"}


def test_ingest_overwrites_table_and_quarantines_malformed_lines(spark, tmp_path):
    header = ",".join(schemas.SESSION_EXPORT)
    lines = [
        BYTE_ORDER_MARK + header,
        '007, x\\,NA,"a,""b""",+3',
        "",
        header,
        'a,"b',
        "," * 18,
        ",,,,2.0",
    ]
    (tmp_path / "old.csv").write_text("old")
    (tmp_path / "new.csv").write_text("\n".join(lines))
    batch.ingest_sessions(
        spark, str(tmp_path / "old.csv"), str(tmp_path / "landing"), by_header=False
    )
    landing = batch.ingest_sessions(
        spark, str(tmp_path / "new.csv"), str(tmp_path / "landing"), by_header=False
    )
    assert sorted(landing.rows().collect()) == [
        (2, "new.csv", "007", " x\\", None, 'a,"b"', 3, *[None] * 13),
        (7, "new.csv", *[None] * 18),
    ]
    assert sorted(landing.quarantined().collect()) == [
        (5, "new.csv", 'a,"b', "bad_quoting"),
        (6, "new.csv", "," * 18, "too_many_fields"),
    ]


def test_csv_round_trip_preserves_session_ids(spark, tmp_path):
    ids = [
        None,
        "",
        " ",
        " a ",
        "007",
        "NA",
        "null",
        "#1",
        'a"b',
        '"',
        '""',
        "a,b",
        "a\\",
        "a\nb",
        "a\r\nb",
        "Я",
    ]
    records = [
        {"session_id": key, "proba": 0.1 + 1e-17 * n + n / 97, "y_hat": 0}
        for n, key in enumerate(ids)
    ]
    expected_df = frame(spark, schemas.PREDICTIONS, records)
    predictions.write_predictions(expected_df, str(tmp_path))
    assert set(predictions.read_predictions(spark, str(tmp_path)).collect()) == set(
        expected_df.collect()
    )
    assert all(
        path.read_text().startswith("session_id,proba,y_hat\n")
        for path in tmp_path.glob("*.csv")
    )


def test_stopped_run_resumes_and_archiving_is_idempotent(run, tmp_path):
    run.start(stop_after="prepare_features")
    mtimes_before = get_file_mtimes(tmp_path / "out")
    run.start(resume=True)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path / "out").items()
    assert_same_rows(
        run.stage_report().collect(),
        [
            ("ingest_sessions", 1, 4, None),
            ("ingest_hits", 1, 3, None),
            ("prepare_features", 1, 3, None),
            ("predict", 2, 3, 1),
            ("archive", 2, 3, 1),
        ],
    )
    archived_rows = run.archived_predictions().collect()
    assert {row.run_id for row in archived_rows} == {run.run_id}
    run.start()
    assert run.finished_stages() == dict.fromkeys(ALL_STAGES, 3)
    assert_same_rows(run.archived_predictions().collect(), archived_rows)


def test_partial_overwritten_and_stale_outputs_are_not_reused(
    spark, run, raw_exports, tmp_path
):
    run.start()
    for changed_release in (
        replace(TOY_RELEASE, version="new"),
        TOY_RELEASE.only(["cat"]),
    ):
        rerun = batch.BatchRun(
            spark, run.input_dir, str(tmp_path / "out"), changed_release, run.run_id
        )
        assert list(rerun.finished_stages()) == ALL_STAGES[:3]

    with pytest.raises(Exception, match="executor lost"):
        spark.range(4).filter(
            "assert_true(id < 3, 'executor lost') IS NULL"
        ).write.mode("overwrite").parquet(run.outputs["prepare_features"])
    assert list(run.finished_stages()) == ALL_STAGES[:2]

    batch.ingest_hits(
        spark, str(raw_exports / batch.HITS_EXPORT), run.outputs["ingest_hits"]
    )
    run.start(resume=True)
    assert run.finished_stages() == dict.fromkeys(ALL_STAGES, 2) | {
        "ingest_sessions": 1
    }


def test_archive_skips_predictions_from_another_run(spark, tmp_path):
    latest_dir = str(tmp_path / "latest")
    archive_dir = str(tmp_path / "archive")
    assert not batch.archive(spark, latest_dir, archive_dir, "first")
    predictions.write_predictions(
        frame(spark, schemas.PREDICTIONS, [{"session_id": "a"}]), latest_dir
    )
    batch.write_run_marker(spark, latest_dir, "001")
    assert not batch.archive(spark, latest_dir, archive_dir, "002")
    assert predictions.read_archive(spark, archive_dir).count() == 0
    assert batch.archive(spark, latest_dir, archive_dir, "001")
    assert predictions.read_archive(spark, archive_dir).collect() == [
        ("001", "a", None, None)
    ]


def test_ingest_does_not_overwrite_non_table_directory(spark, raw_exports):
    mtimes_before = get_file_mtimes(raw_exports)
    with pytest.raises(FileExistsError, match="hits.csv"):
        batch.ingest_hits(spark, str(raw_exports / batch.HITS_EXPORT), str(raw_exports))
    assert get_file_mtimes(raw_exports) == mtimes_before


def test_write_table_detects_unexpected_file_among_part_files(spark, tmp_path):
    for name in [*(f"part-{number:05d}" for number in range(300)), "notes, 100%.txt"]:
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match="notes, 100%.txt"):
        write_table(spark.range(1), str(tmp_path))


@pytest.mark.parametrize("by_header", [True, False])
def test_fully_rejected_export_preserves_existing_table(
    spark, raw_exports, tmp_path, by_header
):
    export_path = raw_exports / batch.HITS_EXPORT
    output_dir = tmp_path / "out"
    batch.ingest_hits(spark, str(export_path), str(output_dir / "hits"), by_header)
    mtimes_before = get_file_mtimes(output_dir)
    export_path.write_text(",".join(schemas.HIT_EXPORT) + "\n" + "," * 20)
    with pytest.raises(ExportError, match="too_many_fields"):
        batch.ingest_hits(spark, str(export_path), str(output_dir / "hits"), by_header)
    assert get_file_mtimes(output_dir) == mtimes_before
