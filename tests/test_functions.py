"""Tests for row-level expressions. All malformed text in this module is synthetic test data."""

import csv
import itertools
import json
import math
import random
import re
from datetime import date, datetime

import numpy as np
import pytest

from tests.support import evaluate
from visitcast.core.session import temporary_settings
from visitcast.functions import calendar, csv_text, json_text, models, parsing, sql
from visitcast.functions.parsing import BYTE_ORDER_MARK


def assert_expression_results(spark, expression, cases, input_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, input_type))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, spark):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_sql_literals_preserve_exact_values(spark):
    strings = [
        "",
        "it's",
        "a\\b\\",
        "${spark.app.name}",
        "line\nbreak\0",
        BYTE_ORDER_MARK,
        "Москва 🚗",
        "%_\\%",
    ]
    numbers = [0.1, -1e-320, 1.7976931348623157e308, math.inf, -math.inf]
    assert tuple(
        spark.range(1)
        .selectExpr(sql.strings(strings), sql.double_array_literal(numbers))
        .first()
    ) == (strings, numbers)


def test_numeric_features_are_parsed_strictly(spark, either_mode):
    cases = {
        "0": 0,
        "1": 1,
        " 4 ": 4,
        "-2.5e1": -25,
        ".5": 0.5,
        "5.": 5,
        "+7": 7,
        "1e999": math.inf,
    }
    cases |= {"INF": math.inf, " -Infinity": -math.inf, "+inf ": math.inf}
    cases |= dict.fromkeys(
        [
            "12d",
            "1f",
            "1_0",
            "1,5",
            "NaN",
            "true",
            "0x1p3",
            "",
            " ",
            ".",
            "1e",
            "4\n",
            "٣",
            None,
        ]
    )
    assert_expression_results(spark, parsing.parse_feature_number("x"), cases)


def test_integer_parsing_accepts_only_int32_values(spark, either_mode):
    cases = {"+007": 7, "-2147483648": -(2**31)} | dict.fromkeys(
        ["2147483648", "1.0", " 1", "1e3", "", None]
    )
    assert_expression_results(spark, parsing.whole_number("x"), cases)


def test_date_parsing_accepts_only_valid_iso_dates(spark, either_mode):
    invalid_dates = [
        "2021-02-29",
        "2021-2-03",
        " 2021-02-03",
        "2021-02-03T1",
        "2021-02-03\n",
        "0000-01-01",
        "2021",
        None,
    ]
    assert_expression_results(
        spark,
        calendar.parse_iso_date("x"),
        {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_seconds_of_day_uses_first_time_pattern_match(spark, either_mode):
    cases = {
        " 7:05:01 pm": 25501,
        "T23:59:59.9Z": 86399,
        "123:00:01": 82801,
        "25:00:00 1:00:00": 0,
    }
    assert_expression_results(
        spark,
        calendar.seconds_of_day("x"),
        cases | dict.fromkeys(["1:60:00", "1:00:60", "10:30", "", None], 0),
    )


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    assert_expression_results(
        spark,
        calendar.truncate_to_hour("x"),
        {datetime(2021, 3, 14, 2, 30): datetime(2021, 3, 14, 2)},
        "timestamp_ntz",
    )


def test_csv_parsing_matches_grammar_for_all_short_lines(spark):
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",]*)'
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a," ', repeat=length)
    ]
    expected = [
        (
            next(csv.reader([line]))
            if re.fullmatch(rf"{field_pattern}(,{field_pattern})*", line)
            else None
        )
        for line in lines
    ]
    assert evaluate(spark, csv_text.parse_line_fields("x"), lines) == expected


def test_long_csv_lines_are_parsed_without_truncation(spark):
    long_field = 'x,"\\' * 200_000
    quoted = '"' + long_field.replace('"', '""') + '"'
    lines = [f"a,{quoted},b", f"a,{quoted[:-1]}", '"a",' * 50_000]
    assert evaluate(spark, csv_text.parse_line_fields("x"), lines) == [
        ["a", long_field, "b"],
        None,
        ["a"] * 50_000 + [""],
    ]


def test_only_exact_null_markers_are_parsed_as_null(spark):
    line = 'NA,"n/a",,"", NA,None,(none),na'
    assert evaluate(spark, csv_text.parse_nullable_fields("x"), [line]) == [
        [None, None, None, None, " NA", "None", "(none)", "na"]
    ]


def parse_strict_json_keys(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            document, object_pairs_hook=tuple, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return [key for key, _ in parsed] if isinstance(parsed, tuple) else None


def test_json_validation_matches_strict_parser_on_fuzzed_documents(spark, either_mode):
    valid_json = (
        '{"a": {"b": [1, -2.5e3, null], "b": "x\\"y\\\\"}, "c": true, "a": "\\u0022 é"}'
    )
    fragments = [
        '"',
        "'",
        "\\",
        ",",
        ":",
        "{",
        "}",
        "[",
        "]",
        " ",
        "\n",
        "0",
        "NaN",
        "//",
        ',{"end":1}]}',
        '],"x":[',
        "",
    ]
    rng = random.Random(7)
    documents = [
        valid_json,
        "",
        "null",
        "[]",
        "{}",
        " {}\n",
        "{}{}",
        "{} x",
        "{},{}",
        '"{}"',
        '{"a":1,}',
        '{"a":Infinity}',
    ]
    documents += [valid_json[:end] for end in range(len(valid_json))] + [
        valid_json + fragment for fragment in fragments
    ]
    for _ in range(3000):
        start = rng.randrange(len(valid_json))
        documents.append(
            valid_json[:start]
            + rng.choice(fragments)
            + valid_json[start + rng.randrange(3) :]
        )
    keys_expr = f"transform({json_text.entries('x')}, entry -> {json_text.as_string('entry.key')})"
    assert list(zip(documents, evaluate(spark, keys_expr, documents))) == [
        (text, parse_strict_json_keys(text)) for text in documents
    ]


def test_json_lookup_preserves_types_and_uses_last_duplicate_key(spark, either_mode):
    cases = {
        "7": (7, None),
        '"7"': (None, "7"),
        "true": (1, None),
        '"true"': (None, "true"),
        "-1e999": (-math.inf, None),
        "0.1234567890123456": (0.1234567890123456, None),
        '"{}"': (None, "{}"),
        '""': (None, ""),
        "[1]": (None, None),
        "{}": (None, None),
        "null": (None, None),
    }
    entries_expr = json_text.entries("""concat('{"k": 5, "K": 6, "k": ', x, '}')""")
    typed_expr = f"struct({json_text.as_number('v')}, {json_text.as_string('v')})"
    assert_expression_results(
        spark,
        sql.let("v", f"{json_text.last_entry(entries_expr, 'k')}.value", typed_expr),
        cases,
    )


@pytest.mark.parametrize("size", [1, 2, 3, 7, 8, 1500])
def test_interpolation_matches_numpy(spark, size):
    rng = np.random.default_rng(size)
    xs, ys = np.sort(rng.random((2, size))).tolist()
    scores = sorted([0.0, 1.0, *xs, *rng.random(200).tolist()])
    interpolated = evaluate(
        spark, models.interpolate(tuple(zip(xs, ys)), "x"), scores, "double"
    )
    assert interpolated == pytest.approx(np.interp(scores, xs, ys), abs=1e-15)
    assert interpolated == sorted(interpolated)
    assert set(ys) <= set(interpolated)
