"""Tests for scoring uploads, API requests and forms. All inputs are synthetic, and many are deliberately malformed."""

import json
from datetime import datetime

import pytest

from tests.support import (
    TOY_ENCODER,
    TOY_RELEASE,
    reference_blended_probability,
    collect_by_key,
    frame,
)
from visitcast import schemas
from visitcast.core.storage import write_table, write_text_partitions
from visitcast.functions.parsing import BYTE_ORDER_MARK
from visitcast.operators import forms, requests, uploads
from visitcast.plans import serving
from visitcast.sources.uploads import write_scored_files


def expected_probability(**encoded_features):
    vector = [
        encoded_features.get(name, TOY_ENCODER.when_missing(name))
        for name in schemas.FEATURES
    ]
    return pytest.approx(reference_blended_probability(TOY_RELEASE, vector), abs=1e-12)


def read_json_lines(folder):
    return [
        json.loads(line)
        for path in folder.glob("*.json")
        for line in path.read_text().splitlines()
    ]


@pytest.fixture
def uploaded(spark):
    headers = {
        1: f'{BYTE_ORDER_MARK}"a, b",visit_number,Utm_Medium,visit_number',
        2: 'x"',
        3: None,
        4: "note",
    }
    upload_records = (
        {"upload_id": key, "header_line": text, "threshold_mode": "hi-recall"}
        for key, text in headers.items()
    )
    raw_lines = [
        (1, '"x, ""y""",5,cpc,1'),
        (1, ""),
        (1, "only"),
        (1, "1,2,3,4,5"),
        (1, '"open'),
        (2, "1"),
        (9, "1"),
    ]
    line_records = (
        {"upload_id": key, "row_no": 10 * n, "line_text": text}
        for n, (key, text) in enumerate(raw_lines)
    )
    return frame(spark, schemas.UPLOADS, upload_records), frame(
        spark, schemas.UPLOAD_LINES, line_records
    )


def test_uploads_are_scored_written_back_quarantined_and_logged(
    spark, uploaded, tmp_path
):
    for _ in range(2):
        scored_rows = collect_by_key(
            serving.serve_uploads(
                *uploaded, TOY_RELEASE, str(tmp_path), str(tmp_path / "logs")
            ),
            "row_no",
        )
    assert {key: row.proba for key, row in scored_rows.items()} == {
        0: expected_probability(visit_number=5),
        20: expected_probability(),
    }

    output_lines = {
        path.parts[-3]: path.read_text().splitlines()
        for path in tmp_path.glob("scored/*/*/part-*")
    }
    assert output_lines == {
        "upload_id=1": [
            '"a, b",visit_number,Utm_Medium,visit_number,proba,y_hat',
            f'"x, ""y""",5,cpc,1,{scored_rows[0].proba},1',
            f"only,,,,{scored_rows[20].proba},1",
        ],
        "upload_id=4": ["note,proba,y_hat"],
    }
    reasons = {
        row.row_no: row.reason
        for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    }
    assert reasons == {30: "too_many_fields", 40: "bad_quoting", 50: "bad_header"}
    log_records = read_json_lines(tmp_path / "logs" / "uploads")
    assert sorted(
        (record["upload_id"], record["status"], record["n_rows"])
        for record in log_records
    ) == sorted([(1, "ok", 2), (2, "error", 0), (3, "error", 0), (4, "ok", 0)] * 2)
    assert all(
        record["ts"] and record["endpoint"] == "/predict_batch"
        for record in log_records
    )
    assert {record["model_hash"] for record in log_records} == {
        TOY_RELEASE.content_hash
    }


@pytest.mark.parametrize(("rows_per_part", "lines_per_file"), [(1, [2, 2]), (2, [3])])
def test_uploads_are_split_by_row_count_with_header_in_each_part(
    uploaded, tmp_path, rows_per_part, lines_per_file
):
    write_scored_files(
        uploaded[0], uploads.score(*uploaded, TOY_RELEASE), str(tmp_path), rows_per_part
    )
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("upload_id=1/*/part-*"))
    ]
    assert list(map(len, parts)) == lines_per_file and all(
        lines[0].endswith("proba,y_hat") for lines in parts
    )


def test_scored_upload_writes_one_file_and_overwrites_previous_output(
    uploaded, tmp_path
):
    output_dir = tmp_path / "scored files"
    for rows_per_part in (1, 2):
        write_scored_files(
            uploaded[0],
            uploads.score(*uploaded, TOY_RELEASE),
            str(output_dir),
            rows_per_part,
        )
    files = sorted(
        str(path.relative_to(output_dir))
        for path in output_dir.rglob("*")
        if path.is_file()
    )
    assert files == [
        "_SUCCESS",
        "upload_id=1/part=0/part-00000.txt",
        "upload_id=4/part=0/part-00000.txt",
    ]


def test_text_partitions_are_byte_identical_to_spark_writer_output(spark, tmp_path):
    key_expr = "CASE WHEN id < 25000 THEN -1 WHEN id % 3 > 0 THEN id % 3 END AS key"
    df = spark.range(25_030).selectExpr(
        "id", key_expr, r"concat('é,\r', nullif(id, 7)) AS value"
    )
    lines_df = df.repartition(2, "key").sortWithinPartitions("key", "id").drop("id")
    write_text_partitions(lines_df, str(tmp_path / "tasks"), ["key"])
    write_table(lines_df, str(tmp_path / "spark"), "text", ["key"])
    actual, expected = (
        {
            path.parent.name: path.read_bytes()
            for path in tmp_path.glob(f"{writer}/*/part-*")
        }
        for writer in ("tasks", "spark")
    )
    assert len(actual) == 4 and actual == expected


def test_rejected_and_empty_lines_do_not_count_toward_preview_limit(uploaded):
    preview_df = uploads.preview(*uploaded, TOY_RELEASE, size=2)
    assert sorted(row[:3] for row in preview_df.collect()) == [(1, 0, 1), (1, 20, 2)]


def create_requests_df(spark, bodies, url_mode=None):
    records = (
        {
            "request_id": request_id,
            "received_at": datetime(2022, 1, 1),
            "url_mode": url_mode,
            "body_json": body,
        }
        for request_id, body in bodies
    )
    return frame(spark, schemas.REQUESTS, records)


def test_requests_are_validated_deduplicated_and_logged(spark, tmp_path):
    valid_bodies = {
        "empty": BYTE_ORDER_MARK + '{"features": {}, "mode": ""}',
        "repeats": '{"features": 1, "mode": 3, "features": {"visit_number": 1, "visit_number": " 7 "}, "mode": "odd"}',
        "types": '{"features": {"events_in_session": true, "visit_number": "true", "utm_medium": "c\\u0070c"}}',
        "nested": '{"features": {"visit_number": {"a": 1, "a": 2}, "utm_medium": ["cpc"], "Visit_Number": 9}}',
    }
    invalid_bodies = [
        None,
        "{}",
        '{"features": null}',
        '{"features": "{}"}',
        '[{"features": {}}]',
        "{'features': {}}",
        '{"features": {}} trailing',
        '{"features": {}, "mode": 1}',
        '{"features": {}, "features": []}',
        '{"features": {"visit_number": NaN}}',
    ]
    bodies = [
        *valid_bodies.items(),
        *valid_bodies.items(),
        *((f"bad{n}", body) for n, body in enumerate(invalid_bodies)),
    ]
    responses_df = serving.serve_requests(
        create_requests_df(spark, bodies, "hi-recall"), TOY_RELEASE, str(tmp_path)
    )
    assert {
        key: tuple(row[1:])
        for key, row in collect_by_key(responses_df, "request_id").items()
    } == {
        "empty": ("ok", expected_probability(), 1, 0.1, "hi-recall"),
        "repeats": ("ok", expected_probability(visit_number=7), 0, 0.4, "odd"),
        "types": (
            "ok",
            expected_probability(events_in_session=1, utm_medium=0.6),
            1,
            0.1,
            "hi-recall",
        ),
        "nested": ("ok", expected_probability(), 1, 0.1, "hi-recall"),
        **{
            f"bad{n}": ("rejected", None, None, None, None)
            for n in range(len(invalid_bodies))
        },
    }
    assert {
        record["request_id"]: record["payload"]
        for record in read_json_lines(tmp_path / "requests")
    } == dict(bodies)
    logged_responses = read_json_lines(tmp_path / "responses")
    assert len(logged_responses) == len(dict(bodies))
    for record in logged_responses:
        assert (record["model_version"], record["active_models"]) == (
            "toy",
            ["cat", "xgb"],
        )
        assert (
            (record["status"] == "ok")
            == (record["error"] is None)
            == (record["payload"] is not None)
        )


def test_missing_feature_impact_has_zero_counts_without_valid_requests(spark):
    impact_df = requests.missing_feature_impact(
        create_requests_df(spark, [("bad", "{")]), TOY_RELEASE
    )
    assert sorted(impact_df.collect()) == sorted(
        (name, 0, None, None, 0) for name in schemas.FEATURES
    )


def create_form_df(spark, field_values, extra_json, allow_override=True):
    fields = [{"field_name": name, "typed": value} for name, value in field_values]
    entry = {
        "form_fields": [*fields, None],
        "extra_json": extra_json,
        "form_mode": "bestF1",
    }
    return frame(
        spark,
        schemas.FORM_ENTRIES,
        [{"entry_id": 1, "allow_override": allow_override, **entry}],
    )


def test_extra_json_overrides_form_fields(spark):
    field_values = [
        ("visit_number", "9"),
        ("visit_number", " 1,5 "),
        ("visit_hour", "4"),
        ("visit_hour", "many"),
        ("visit_dow", "2"),
        ("n_brands", "1,2,3"),
        ("geo_city", ""),
        ("utm_medium", " cpc"),
        (None, "x"),
    ]
    extra_json = '{"visit_number": 3, "visit_number": null, "visit_dow": "7", "n_brands": false, "Tags": [], "mode": ""}'
    entries_df = create_form_df(spark, field_values, extra_json)
    assert {
        key: tuple(row[2:])
        for key, row in collect_by_key(
            forms.merged_fields(entries_df), "field_name"
        ).items()
    } == {
        "visit_number": ("form", 1.5, None),
        "visit_dow": ("json", None, "7"),
        "n_brands": ("json", 0.0, None),
        "utm_medium": ("form", None, " cpc"),
        "Tags": ("json", None, None),
        "mode": ("json", None, ""),
    }
    diagnostics = forms.diagnostics(entries_df).first()
    assert (
        diagnostics.n_present,
        len(diagnostics.missing),
        diagnostics.missing[0],
    ) == (6, 24, "visit_hour")
    assert (diagnostics.extra, diagnostics.overridden, diagnostics.non_numeric) == (
        ["Tags", "mode"],
        ["visit_dow"],
        ["visit_dow"],
    )


@pytest.mark.parametrize(
    ("pasted", "allow_override", "mode", "visit_number"),
    [
        (
            '{"features": {"visit_number": "inf"}, "mode": "HI-Recall"}',
            True,
            "hi_recall",
            30,
        ),
        ('{"features": {"visit_number": 5}, "mode": "hi_recall"}', False, "bestF1", 5),
        (
            '{"features": null, "visit_number": 5, "mode": " hi_recall"}',
            True,
            "bestF1",
            1,
        ),
        ('{"visit_number": 5, "mode": "hi_recall"', True, "bestF1", 1),
    ],
)
def test_form_entries_are_scored_with_resolved_threshold_mode(
    spark, pasted, allow_override, mode, visit_number
):
    scored_row = forms.score(
        create_form_df(spark, [("visit_number", "1")], pasted, allow_override),
        TOY_RELEASE,
    ).first()
    assert (scored_row.threshold_mode, scored_row.proba) == (
        mode,
        expected_probability(visit_number=visit_number),
    )
