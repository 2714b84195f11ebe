"""Tests for header-based CSV ingestion, using synthetic exports with intentionally malformed records."""

import csv
import random

import pytest

from tests.support import recorded_stages
from visitcast.core import joins
from visitcast.core.session import temporary_settings
from visitcast.functions.parsing import BYTE_ORDER_MARK
from visitcast.operators.exports import ExportError
from visitcast.sources.headed_exports import HeaderCsvLanding

COLUMN_TYPES = {"session_id": "string", "visit_number": "int", "geo_city": "string"}


def ingest_files(spark, tmp_path, **files):
    (tmp_path / "in").mkdir(exist_ok=True)
    for name, text in files.items():
        (tmp_path / "in" / f"{name}.csv").write_bytes(text.encode())
    landing = HeaderCsvLanding(spark, str(tmp_path / "landing"), COLUMN_TYPES)
    landing.replace(str(tmp_path / "in"))
    return landing


def test_handles_reordered_extra_and_missing_columns(spark, tmp_path):
    ingested_df = ingest_files(
        spark,
        tmp_path,
        a="session_id,visit_number,geo_city\n007,+3, Kazan\\\nshort\nsession_id,visit_number,geo_city\n",
        b='"geo_city",session_id\r\nNA,b\r\n\r\n'.encode("utf-8-sig").decode(),
        c="\nnote.1,session_id,Session_ID,note.1,line_no,\n1,c,2,3,4,5",
        empty="",
    ).rows()
    assert ingested_df.columns[2:] == [
        *COLUMN_TYPES,
        "note.1",
        "Session_ID_2",
        "note.1_2",
        "line_no_2",
        "_2",
    ]
    assert [row[1:] for row in sorted(ingested_df.collect())] == [
        ("a.csv", "007", 3, " Kazan\\", *[None] * 5),
        ("a.csv", "short", *[None] * 7),
        ("b.csv", "b", *[None] * 7),
        ("c.csv", "c", None, None, *"12345"),
    ]


def test_quarantines_malformed_records_and_keeps_valid_records(spark, tmp_path):
    lines = [
        "session_id,geo_city",
        'a,"cut',
        "b,plain",
        'c,"two',
        'lines"',
        "d,1,2",
        'e,stray"',
        'f,"open at the end',
    ]
    landing = ingest_files(spark, tmp_path, a="\n".join(lines), b='no header"\n1')
    assert sorted(landing.rows().select("session_id", "geo_city").collect()) == [
        ("b", "plain"),
        ("c", "two\nlines"),
    ]
    assert [
        (row.line_no, row.reason) for row in sorted(landing.quarantined().collect())
    ] == [
        (2, "bad_quoting"),
        (6, "too_many_fields"),
        (7, "bad_quoting"),
        (8, "bad_quoting"),
        (9, "unknown_header"),
        (10, "unknown_header"),
    ]


def test_valid_csv_round_trips_across_input_splits(spark, tmp_path):
    rng = random.Random(5)
    records = []
    fragments = ['"', ",", "\n", "\n", "\r\n", "%0A", "x"]
    (tmp_path / "in").mkdir()
    for name, quoting in (("minimal", csv.QUOTE_MINIMAL), ("quoted", csv.QUOTE_ALL)):
        fields = [
            "".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(600)
        ]
        records += (file_records := list(zip(fields[::2], fields[1::2])))
        with open(tmp_path / "in" / f"{name}.csv", "w", newline="") as file:
            csv.writer(file, quoting=quoting).writerows(
                [("geo_city", "session_id"), *file_records]
            )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "10",
    }
    with temporary_settings(spark, small_split_conf):
        landing = ingest_files(spark, tmp_path)
    assert [
        (row.geo_city or "", row.session_id or "")
        for row in sorted(landing.rows().collect())
    ] == records
    assert landing.quarantined().collect() == []


def test_header_only_export_produces_empty_table(spark, tmp_path):
    ingested_df = ingest_files(spark, tmp_path, a="session_id,note\n").rows()
    assert (ingested_df.columns[-1], ingested_df.collect()) == ("note", [])


@pytest.mark.parametrize("city, passes", [("Kazan", 5), ('"Kazan,\nold\ntown"', 12)])
def test_header_detection_and_valid_record_check_avoid_extra_full_scans(
    spark, tmp_path, city, passes
):
    text = "session_id,geo_city\n" + "".join(
        f"{session_id},{city}\n" for session_id in range(30_000)
    )
    with recorded_stages(spark) as stages:
        landing = ingest_files(spark, tmp_path, a=text)
    assert landing.rows().groupBy("geo_city").count().collect() == [
        (city.strip('"'), 30_000)
    ]
    assert (
        1
        < sum(stage.inputRecords() for stage in stages) / text.count("\n")
        < passes + 0.5
    )


@pytest.mark.parametrize(
    "header, extra",
    [
        ('"session_id",note\r\n', "note"),
        (BYTE_ORDER_MARK + "\r\n\nsession_id,note\n", "note"),
        ('session_id,"long\n\nnote"\n', "long\n\nnote"),
    ],
)
def test_ingests_null_duplicate_and_multiline_records_with_any_header_format(
    spark, tmp_path, monkeypatch, header, extra
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    landing = ingest_files(
        spark,
        tmp_path,
        a=header + 'a,"x\n\ny"\n' * 2 + ",\n\n",
        b="session_id\nb",
        blank="",
    )
    rows = sorted(landing.rows().collect())
    assert [(row.session_id, row[extra]) for row in rows] == [
        *[("a", "x\n\ny")] * 2,
        (None, None),
        ("b", None),
    ]
    assert landing.quarantined().collect() == []


def test_fully_quarantined_export_raises_with_rejection_reasons(spark, tmp_path):
    landing = ingest_files(spark, tmp_path, a="session_id\nkept")
    with pytest.raises(ExportError, match="'too_many_fields': 2"):
        ingest_files(spark, tmp_path, a="session_id\n1,2\n1,2")
    assert [row.session_id for row in landing.rows().collect()] == ["kept"]
