"""Tests for reports on a synthetic dataset small enough to calculate every expected value by hand."""

import json
import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import TOY_ENCODER, assert_same_rows
from visitcast.functions.parsing import BYTE_ORDER_MARK
from visitcast.queries.catalog import all_queries
from visitcast.schemas import HIT_EXPORT
from visitcast.sources.tables import TABLE_SCHEMAS

EARLY = datetime(2022, 1, 1)
LATE = datetime(2022, 1, 2)
JUNE = date(2021, 6, 5)
NOVEMBER = date(2021, 11, 1)
SHARES = '{"utm_medium": {"cpc": 0.75, "email": 0.25}}'


def make_request_body(**features):
    return json.dumps({"features": features})


# In v4, cat scores 0.2 below 3 visits and 0.8 otherwise, and its calibration curve halves that score; xgb scores 0.2
# below 2 events and 0.8 otherwise; lgb always scores 0.5 but has zero weight. v1 has only an uncalibrated cat member
# and no parseable weights or thresholds.
# The resulting v4 session scores are a=0.15, b=0.3, c=0.45, d=0.3 and 0.15 for the null session_id; only c is flagged.
LOW, HIGH = math.log(1 / 4), math.log(4)
TABLES = {
    "model_releases": (
        "model_version prep_params freq_maps weights_json thresholds_json",
        (
            "v4",
            json.dumps(TOY_ENCODER.params()),
            SHARES,
            '{"cat": 2, "xgb": "2"}',
            '{"bestF1": 0.375, "hi-recall": "0.1"}',
        ),
        ("v1", json.dumps(TOY_ENCODER.params()), SHARES, "{cut", None),
    ),
    "tree_nodes": (
        "model_version member_name tree_no node_no feature_no split_value below_node other_node leaf_value",
        *(
            (*member, 0, *node)
            for *member, feature_no, split_value in (
                ("v4", "cat", 0, 3),
                ("v4", "xgb", 11, 2),
                ("v1", "cat", 0, 3),
            )
            for node in (
                (0, feature_no, split_value, 1, 2, 0),
                (1, -1, 0, -1, -1, LOW),
                (2, -1, 0, -1, -1, HIGH),
            )
        ),
        ("v4", "lgb", 0, 0, -1, 0, -1, -1, 0),
    ),
    "calibration_knots": (
        "model_version member_name raw_score calibrated",
        ("v4", "cat", 0, 0),
        ("v4", "cat", 1, 0.5),
    ),
    "web_sessions": (
        "line_no session_id visit_date visit_number utm_medium loaded_at",
        (1, "a", "2021-06-05", 9, "cpc", LATE),
        (2, "a", "2021-06-05", None, "cpc", EARLY),
        (3, "b", "2021-06-05", 40, "", EARLY),
        (4, "c", "2021-11-01", 1, "cpc", EARLY),
        (5, "d", "2021-11-01", 3, "cpc", EARLY),
        (6, None, "never", 1, None, EARLY),
        (7, None, "never", 1, None, LATE),
    ),
    "web_hits": (
        "session_id hit_number event_action loaded_at",
        ("a", "1", "view", EARLY),
        ("c", None, "view", EARLY),
        ("c", "2.5", "sub_submit_success", EARLY),
        ("c", "2", "view", EARLY),
        ("c", "2", "view", LATE),
        ("stray", "1", "sub_submit_success", EARLY),
        (None, "1", "sub_submit_success", EARLY),
    ),
    "validation_scores": (
        "session_id member_name raw_score converted",
        *(
            ("p", "cat", 0.25, 1),
            ("p", "cat", 0.5, None),
            ("p", "xgb", 0.5, 0),
            ("p", "lgb", 1.0, 1),
        ),
        *(("q", "cat", 0.25, 0), ("q", "xgb", 0.25, 0), ("q", "lgb", 0.0, 0)),
        *(("r", "cat", 1.0, 0), ("r", "xgb", math.nan, 0), ("r", "lgb", 0.5, 0)),
        (None, "cat", 0.25, 0),
    ),
    "session_csv": (
        "line_no file_name line_text",
        (1, "s.csv", "," * 17),
        (2, "s.csv", "," * 18),
    ),
    "hit_csv": (
        "line_no file_name line_text",
        (0, "h.csv", BYTE_ORDER_MARK + ",".join(HIT_EXPORT)),
        *((n, "h.csv", line) for n, line in enumerate(["", 'a"', '"a"b', "a", "a"], 1)),
        (9, "h.csv", '"a,b"' + "," * 10),
    ),
    "uploads": (
        "upload_id header_line",
        (1, "is_paid,is_organic,utm_medium,note"),
        (2, None),
    ),
    "upload_lines": (
        "upload_id row_no line_text",
        *(
            (1, n, line)
            for n, line in enumerate(["1,0,cpc", "1,1,CPC", "yes,0,NA", '"broken'])
        ),
    ),
    "api_requests": (
        "request_id received_at body_json",
        *[("twice", EARLY, make_request_body(utm_medium="", geo_city=5))] * 2,
        ("later", LATE, make_request_body(utm_medium="")),
        ("known", LATE, make_request_body(utm_medium="cpc")),
        ("cut", LATE, make_request_body(utm_medium="other")[:-1]),
    ),
}

# Maps each query name to a filter predicate and the rows expected after filtering.
EXPECTED = {
    "blend_scores": (
        "true",
        [
            ("v4", "p", 3, 0.375),
            ("v4", "q", 3, 0.1875),
            ("v1", "p", 1, 0.5),
            ("v1", "q", 1, 0.25),
            ("v1", "r", 1, 1.0),
        ],
    ),
    "classify_by_mode": (
        "model_version = 'v4' OR threshold_mode = 'hi-recall'",
        [
            *(("v4", mode, 0.375, 2, 1) for mode in ("bestF1", "balanced")),
            *(("v4", mode, 0.1, 2, 2) for mode in ("hi-recall", "HI_RECALL")),
            ("v1", "hi-recall", 0.5, 3, 2),
        ],
    ),
    "f1_by_mode": (
        "true",
        [
            ("v4", "bestF1", 0.375, 1, 0, 0, 1, 1.0, 1.0),
            ("v4", "hi_recall", 0.1, 1, 1, 0, 0, 2 / 3, 1 / 3),
            *(
                ("v1", mode, 0.5, 1, 1, 0, 1, 2 / 3, 2 / 3)
                for mode in ("bestF1", "hi_recall")
            ),
        ],
    ),
    "calibration_reliability": (
        "member_name = 'cat'",
        [
            ("cat", "raw", 2, 3, 0.25, 1 / 3, (0.75**2 + 2 * 0.25**2) / 3),
            ("cat", "raw", 9, 1, 1.0, 0.0, 1.0),
            ("cat", "calibrated", 1, 3, 0.125, 1 / 3, (0.875**2 + 2 * 0.125**2) / 3),
            ("cat", "calibrated", 5, 1, 0.5, 0.0, 0.25),
        ],
    ),
    "category_drift": (
        "feature IN ('utm_medium', 'device_category')",
        [
            ("2021-06", "utm_medium", 2, 1, (0.25 + 0.25 + 0.5) / 2),
            ("2021-11", "utm_medium", 2, 0, 0.25),
        ],
    ),
    "numeric_drift": (
        "feature IN ('visit_number', 'is_returning_user')",
        [
            ("2021-06", "visit_number", 2, 1, 0, 1, 40.0, (2 + 30) / 2),
            ("2021-11", "visit_number", 2, 0, 0, 0, 2.0, 2.0),
            *(
                (month, "is_returning_user", 2, 2, 0, 0, None, 0.0)
                for month in ("2021-06", "2021-11")
            ),
        ],
    ),
    "score_drift": (
        "true",
        [
            ("2021-06", 2, 0.225, 0.0),
            ("2021-11", 2, 0.375, 2 * (1.5 / 6 - 0.5 / 6) * math.log(3)),
        ],
    ),
    "compare_releases": (
        "traffic_group = 'performance'",
        [
            ("v4", "performance", 3, 0.3, 1, 0.0, 0, 0),
            ("v1", "performance", 3, 0.4, 1, (0.05 + 0.25 + 0.5) / 3, 1, 1),
        ],
    ),
    "member_dropout_impact": (
        "members IN ('lgb', 'cat+lgb', 'cat+xgb+lgb')",
        [
            ("lgb", 5, 0.5, 0.25, 5, 4),
            ("cat+lgb", 5, 0.22, (2 * 0.1**2 + 2 * 0.4**2 + 0.9**2) / 5, 2, 3),
            ("cat+xgb+lgb", 5, 0.27, (2 * 0.15**2 + 2 * 0.3**2 + 0.55**2) / 5, 1, 0),
        ],
    ),
    "conversion_by_segment": (
        "dimension = 'utm_medium'",
        [
            ("utm_medium", "cpc", 3, 1, 1 / 3, 5 / 3),
            *(("utm_medium", medium, 1, 0, 0.0, 0.0) for medium in ("", None)),
        ],
    ),
    "daily_score_monitor": (
        "true",
        [
            (JUNE, "performance", 1, 0.15, 0, 0, 0),
            (JUNE, "other", 1, 0.3, 0, 0, 0),
            (NOVEMBER, "performance", 2, 0.75, 1, 1, 1),
            (None, "other", 1, 0.15, 0, 0, 0),
        ],
    ),
    "daily_top_sessions": (
        "true",
        [
            (*top_session, "other_brand_other_model", int(top_session[2] == "c"))
            for top_session in (
                (JUNE, 1, "b", 0.3, "other"),
                (JUNE, 2, "a", 0.15, "performance"),
                (NOVEMBER, 1, "c", 0.45, "performance"),
                (NOVEMBER, 2, "d", 0.3, "performance"),
            )
        ],
    ),
    "duplicate_session_report": (
        "true",
        [("a", 2, 1, 2, 2, True), (None, 2, 6, 7, 1, False)],
    ),
    "landing_column_profile": (
        "column_name IN ('utm_medium', 'geo_city') OR column_name = 'event_action'",
        [
            ("web_sessions", "utm_medium", 7, 2, 1, 2, "cpc", 4),
            ("web_sessions", "geo_city", 7, 7, 0, 0, None, 0),
            ("web_hits", "event_action", 7, 0, 0, 2, "view", 4),
        ],
    ),
    "session_hit_reconciliation": (
        "true",
        [
            ("matched", 2, 3, 5, 1, 1),
            ("no_hits", 2, 2, 0, 0, 0),
            ("no_session", 1, 0, 1, 0, 1),
            ("null_id", 0, 2, 1, 0, 0),
        ],
    ),
    "export_file_report": (
        "true",
        [
            ("session_csv", "s.csv", 2, 0, 0, 1, 0, 1),
            ("hit_csv", "h.csv", 7, 2, 2, 0, 2, 1),
        ],
    ),
    "upload_contract_profile": (
        "column_name IN ('is_paid', 'note') OR upload_id = 1 AND column_name IN ('utm_medium', 'geo_city')",
        [
            (1, "is_paid", "numeric", True, 3, 0, 1),
            (1, "utm_medium", "categorical", True, 3, 1, 1),
            (1, "geo_city", "categorical", False, 3, 3, 0),
            (1, "note", "extra", True, 3, None, None),
            (2, "is_paid", "numeric", False, 0, 0, 0),
        ],
    ),
    "feature_consistency_check": ("true", [(1, "paid_flag", 2, 1)]),
    "unseen_categories": ("true", [("utm_medium", "", 2, EARLY, LATE)]),
    "top_category_usage": (
        "true",
        [
            ("utm_medium", 1, "cpc", 0.75, 1, 1 / 3),
            ("utm_medium", 2, "email", 0.25, 0, 0.0),
        ],
    ),
    # Session c converts at hit 2 (2.5 rounds half to even). Only its unnumbered hit precedes that, so it ranks below d.
    "label_leakage_check": (
        "true",
        [
            ("all", 2, 1, 4, 1, 1, 1.0, 1.0),
            ("before_conversion", 2, 1, 1, 0, 0, 0.0, 0.5),
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    for table, (columns, *rows) in TABLES.items():
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(spark, tiny_dir, name):
    predicate, expected = EXPECTED[name]
    assert_same_rows(
        all_queries()[name](spark, tiny_dir).where(predicate).collect(), expected
    )
