"""Tests for licence scanning against a naive phrase search, and SPDX expressions against hand-computed results."""

import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_docs_df, generate_text
from tests.support import collect_by_key
from visitcast.llm import licenses, queries

BASE_NOTICES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def assert_base_columns(rows_by_id, texts_by_id):
    assert rows_by_id.keys() == texts_by_id.keys()
    for doc_id, text in texts_by_id.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (i, phrase)
            for phrase in BASE_NOTICES
            for i in range(len(words))
            if (*words[i : i + len(phrase)],) == phrase
        ]
        positions = [position for position, _ in matches]
        labels = {BASE_NOTICES[phrase] for _, phrase in matches}
        position_bounds = min(positions, default=None), max(positions, default=None)
        assert rows_by_id[doc_id][1:6] == (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted(labels)),
        )
        assert (
            labels <= set(rows_by_id[doc_id].labels.split(","))
            and 0 <= rows_by_id[doc_id].score <= 1
        )


def test_query_finds_all_base_phrases(spark, corpus_dir, corpus_texts):
    assert_base_columns(
        collect_by_key(queries.license_report(spark, corpus_dir), "doc_id"),
        corpus_texts,
    )


def test_handles_edge_case_and_long_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc_by\ncc cc by",
        "écc by cc byé cc\u00a0by",
        "ALL RIGHTS RESERVED",
        "Lesser General Public License",
    ]
    texts.append(f"{generate_text(1, 50_000)} general public license")
    create_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_base_columns(
        collect_by_key(queries.license_report(spark, str(tmp_path)), "doc_id"),
        dict(enumerate(texts)),
    )


def test_handles_duplicate_rows_and_empty_input(spark):
    result_df = licenses.scan_licenses(
        create_docs_df(spark, [(None, "an MIT license")] * 2)
    )
    assert (
        result_df.collect()
        == [(None, 3, [(1, "mit license", "mit")], [], ["mit"], 0.1)] * 2
    )
    assert licenses.scan_licenses(create_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("expression", "postfix"),
    [
        ("a or b and c with d", "a b c d with and or"),
        ("(a or b) and c", "a b or c and"),
        ("a and b and c or d", "a b and c and d or"),
        ("((gpl-2.0+)). and so on", "gpl-2.0+"),
        ("a\nor b", "a"),
        ("a) or b", "a"),
        ("a or", None),
        ("(a or b", None),
        ("and", None),
        ("", None),
    ],
)
def test_parses_expressions_to_postfix(expression, postfix):
    assert licenses.parse_expression(expression.encode())[0] == (
        postfix and postfix.split()
    )


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        ("// SPDX-License-Identifier: MIT OR GPL-3.0-only", "gpl mit", 0.1),
        (
            "/* SPDX-License-Identifier: (MIT OR Apache-2.0) AND LGPL-2.1+ */",
            "apache lgpl mit",
            0.5,
        ),
        ("SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0", "gpl", 0.525),
        ("SPDX-License-Identifier: CC-BY-NC-4.0 OR CC0-1.0", "cc-by cc-by-nc cc0", 0.0),
        ("SPDX-License-Identifier: MIT\nAll rights reserved.", "mit reserved", 1.0),
        ("SPDX-License-Identifier: LicenseRef-Mine", "unknown", 0.9),
        ("SPDX-License-Identifier: (MIT OR", "unknown", 0.9),
        ("An SPDX license identifier names a licence", "", 0.0),
        ("GNU Lesser General Public License", "gpl lgpl", 0.5),
    ],
)
def test_labels_and_scores(text, labels, score):
    assert licenses.LicenseScanner().scan(text.encode())[3:] == (
        labels.split(),
        pytest.approx(score),
    )


def test_parses_deeply_nested_parentheses_without_recursion():
    assert licenses.parse_expression(b"(" * 50_000 + b"mit" + b")" * 50_000)[0] == [
        "mit"
    ]
