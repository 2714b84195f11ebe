"""Write copies of the input tables that are either empty or injected with synthetic edge-case values."""

import math
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from visitcast.functions.parsing import BYTE_ORDER_MARK
from visitcast.sources.tables import TABLE_SCHEMAS

MODEL_TABLES = ("model_releases", "tree_nodes", "calibration_knots", "model_files")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "a,b",
    'a"b',
    "it's",
    "a\\",
    "${x}",
    "#1",
    "a\nb",
    "Ж",
    "🚗",
    "ｚ",
    "%2F/+",
]
IDS = [*EDGE_CASE_TEXTS, *["hot"] * 40]
DATES = [
    None,
    "0001-01-01",
    "0999-05-05",
    "1582-10-10",
    "2021-03-14",
    "2022-01-01",
    "2021-6-01",
    "2021-06-01 ",
]
NUMBERS = [
    None,
    "-0",
    "2.5",
    "-2.5",
    "1e9",
    "1e10",
    "1e-400",
    "+.5",
    "inf",
    "0x10",
    "\t1",
]
PATHS = [
    None,
    "",
    "/cars/",
    "/cars/-/-",
    "/CARS/all/",
    "/cars/a--b/c-?/cars/x/y",
    "/cars/a/cars/b",
    "/cars/x5/q7",
]
CSV_LINES = [
    "",
    " ",
    ",",
    '"',
    '""',
    BYTE_ORDER_MARK,
    BYTE_ORDER_MARK + '"hot",1',
    '"a""",\\",x',
    " hot ",
    "#x",
]
CSV_LINES += ["hot"] * 9
REQUEST_BODIES = [
    None,
    "null",
    '{"features": {}} x',
    '\n{"mode": null, "features": {"visit_hour": 1e308, "visit_dow": "-Inf", "geo_city": 5, "is_paid": false}}\t',
    '{"features": {"utm_medium": "\\ud83d\\ude97 \\"x\\" ", "geo_city": "", " visit_number": 9}, "mode": "Hi_Recall"}',
    '{"": 1, "visit_number": {"a": 1}, "mode": "best-F1"}',
]

# Candidate replacement values by table and column. Columns that must be non-null or unique are excluded.
REPLACEMENTS = {
    "web_sessions": {
        "session_id": IDS,
        "visit_date": DATES,
        "visit_time": [None, "2:30:00", "24:00:00", "x123:59:59"],
        "visit_number": [None, -1, -(2**31), 2**31 - 1],
        "utm_medium": EDGE_CASE_TEXTS,
        "device_category": EDGE_CASE_TEXTS,
        "geo_country": [*EDGE_CASE_TEXTS, "other_country"],
        "geo_city": [*EDGE_CASE_TEXTS, "other_city", "Kazan"],
    },
    "web_hits": {
        "session_id": IDS,
        "hit_date": DATES[2:],
        "hit_time": NUMBERS,
        "hit_number": NUMBERS,
        "hit_page_path": PATHS,
        "event_action": EDGE_CASE_TEXTS,
    },
    "session_csv": {"line_text": CSV_LINES, "file_name": ["z.csv", "a.csv"]},
    "hit_csv": {"line_text": CSV_LINES, "file_name": ["", "_a b/%+.csv", "Ж.csv"]},
    "uploads": {
        "header_line": [None, "", BYTE_ORDER_MARK, ",", '"",visit_hour'],
        "threshold_mode": EDGE_CASE_TEXTS,
    },
    "upload_lines": {"line_text": [*CSV_LINES, "inf,-INF,5,1", "1e400,NaN"]},
    "api_requests": {
        "body_json": REQUEST_BODIES,
        "url_mode": EDGE_CASE_TEXTS,
        "received_at": [datetime(2022, 3, 13, 2, 30)],
    },
    "form_entries": {
        "extra_json": REQUEST_BODIES,
        "form_fields": [[], [{"field_name": None, "typed": None}]],
    },
    "validation_scores": {
        "session_id": IDS,
        "member_name": ["forest's", "CAT"],
        "raw_score": [None, math.nan, math.inf, 0.0, 1e-300, 0.1, 0.7, 1.0],
        "converted": [None, 1, 2, -1],
        "visit_date": [None, date(1999, 1, 1)],
        "device_category": EDGE_CASE_TEXTS,
    },
}


def write_awkward(source, target):
    """Copy the tables, replacing about 20% of the values in the ``REPLACEMENTS`` columns with edge cases."""
    for table_name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{table_name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            # Seed from the row's contents so that duplicate rows remain identical.
            rng = random.Random(repr(row))
            for column, choices in REPLACEMENTS.get(table_name, {}).items():
                if rng.random() < 0.2:
                    row[column] = rng.choice(choices)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{table_name}.parquet"
        )


def write_empty(source, target):
    """Copy the model tables unchanged and write all other tables with no rows."""
    for table_name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{table_name}.parquet")
        pq.write_table(
            table if table_name in MODEL_TABLES else table.slice(0, 0),
            target / f"{table_name}.parquet",
        )


WRITERS = {"awkward": write_awkward, "empty": write_empty}
