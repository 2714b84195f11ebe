"""Tests for benchmark decontamination. The questions and their variants are synthetic."""

import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_docs_df, generate_text
from tests.support import assert_same_rows, collect_by_key, frame
from visitcast.core import joins
from visitcast.llm import decontamination, queries
from visitcast.llm.algorithms.templates import (
    NAME,
    NUMBER,
    PRONOUN,
    UNIT,
    WORD,
    tokenize,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school and {1} cycles {3} {4} to work. "
    "If {5} walks another {6} {4} before she rests, how much further has {7} travelled by then?"
).format
ORIGINAL = QUESTION_TEMPLATE("Anna", "Ben", 3, 12, "miles", "Anna", 3, "Ben")

CONTAMINATED_TEXTS = {
    "verbatim": ORIGINAL,
    "shouted": ORIGINAL.upper().replace(" ", "!!\n"),
    "lower case": ORIGINAL.lower(),
    "new slots": QUESTION_TEMPLATE(
        "Zoë", "Raj", "1,250.5", "seven", "km", "Zoë", "1,250.5", "Raj"
    ).replace("she", "he"),
    "first half": " ".join(ORIGINAL.split()[:15]),
    "short item": "name the largest inland sea",
    "ideographs": "小明有三个苹果，他又买了五个，一共有多少个",
}
CLEAN_TEXTS = {
    "one name becomes two": QUESTION_TEMPLATE(
        "Zoë", "Raj", 5, 9, "km", "Eve", 5, "Raj"
    ),
    "two names become one": QUESTION_TEMPLATE(
        "Zoë", "Zoë", 5, 9, "km", "Zoë", 5, "Zoë"
    ),
    "a repeated number differs": QUESTION_TEMPLATE(
        "Zoë", "Raj", 5, 9, "km", "Zoë", 6, "Raj"
    ),
    "a phrase": " ".join(ORIGINAL.split()[:10]),
    "only slots": " ".join(map(str, range(100, 120))),
    "too short an item": "yes",
}
BENCHMARK_ITEMS = [
    ORIGINAL,
    ORIGINAL,
    "Name the largest inland sea.",
    CONTAMINATED_TEXTS["ideographs"],
    " ".join(map(str, range(20))),
    "Yes",
    "",
    None,
]


def create_benchmark_df(spark, texts):
    return frame(
        spark,
        "item_id long, text string, item int, hash int",
        ({"text": text} for text in texts),
    )


def test_tokenize_assigns_slot_types():
    tokens = tokenize(["The 2.5 miles, Tom said; two days for her 7", "miles"])
    assert tokens.kinds.tolist() == [
        WORD,
        NUMBER,
        UNIT,
        NAME,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        PRONOUN,
        NUMBER,
        WORD,
    ]
    assert (
        tokens.offsets.tolist() == [0, 10, 11]
        and tokens.literal[2] == tokens.literal[10]
    )


def test_flags_only_consistent_variants_as_leaks(spark):
    cases = list({**CONTAMINATED_TEXTS, **CLEAN_TEXTS}.items())
    docs = create_docs_df(
        spark,
        [
            f"{generate_text(seed, 30)} {text} {generate_text(-1, 30)}"
            for seed, (_, text) in enumerate(cases)
        ],
    )
    leaks = collect_by_key(
        decontamination.find_leaks(docs, create_benchmark_df(spark, BENCHMARK_ITEMS)),
        "doc_id",
    )
    actual = {
        cases[doc_id][0]: (round(row.coverage, 1), row.is_verbatim)
        for doc_id, row in leaks.items()
    }
    assert actual == dict.fromkeys(CONTAMINATED_TEXTS, (1.0, True)) | {
        "new slots": (1.0, False),
        "first half": (0.5, True),
    }


def test_handles_edge_case_long_and_duplicate_rows(spark):
    fragments = ORIGINAL.split()[:10], ORIGINAL.split()[10:20]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (21, " ".join(fragments[0])),
        (22, " ".join(fragments[1])),
    ]
    contaminated_rows = [
        (30, f"{generate_text(1, 100_000)} {'x' * 100_000} {ORIGINAL}"),
        (31, ORIGINAL),
        (31, ORIGINAL),
        (None, ORIGINAL),
    ]
    result_df = decontamination.drop_contaminated(
        create_docs_df(spark, clean_rows + contaminated_rows).coalesce(1),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert_same_rows(result_df.collect(), create_docs_df(spark, clean_rows).collect())


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    phrase = "which of the following is the best answer here"
    n_items = 100
    match_counts = []
    items = [f"{phrase} {generate_text(-i, 10)}" for i in range(1000, 1000 + n_items)]
    texts = [f"{generate_text(i, i % 40)} {phrase} indeed" for i in range(600)]
    texts += [f"{generate_text(i, i)} {items[7]}" for i in range(3)] + [
        f"{items[7]} {items[8]}"
    ]
    original_covered_items = decontamination._covered_items

    def spy_covered_items(matches, min_tokens):
        match_counts.append(matches.count())
        return original_covered_items(matches, min_tokens)

    monkeypatch.setattr(decontamination, "_covered_items", spy_covered_items)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SALTED_KEYS", 2)
    report_df = decontamination.score_contamination(
        create_docs_df(spark, texts), create_benchmark_df(spark, items)
    )
    assert dict(
        report_df.filter("contaminated").select("doc_id", "n_items").collect()
    ) == {600: 1, 601: 1, 602: 1, 603: 2}
    assert match_counts[0] < 20 * n_items


def test_overlaps_are_grouped_by_window_spacing_and_slots(spark):
    layouts = [(0, 5, 1), (70, 75, 1), (0, 6, 1), (0, 5, 2)]
    rows = [
        {
            "doc_id": doc_id,
            "hash": window_hash,
            "is_literal": False,
            "place": position,
            "slots": [slot],
        }
        for doc_id, (*positions, slot) in enumerate(layouts)
        for window_hash, position in enumerate(positions)
    ]
    schema = "doc_id long, hash long, is_literal boolean, place long, slots array<long>"
    members_df, windows_df = decontamination.overlaps(
        frame(spark, schema, rows + rows[:2])
    )
    overlap_by_doc = dict(members_df.collect())
    assert (
        overlap_by_doc[0] == overlap_by_doc[1]
        and len(set(overlap_by_doc.values())) == 3
        and windows_df.count() == 6
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], BENCHMARK_ITEMS), ([ORIGINAL], []), ([None], [None])]
)
def test_empty_or_null_inputs_report_no_contamination(spark, texts, items):
    report_df = decontamination.score_contamination(
        create_docs_df(spark, texts), create_benchmark_df(spark, items)
    )
    assert report_df.collect() == [(0, False, 0, 0.0)] * len(texts)


def test_query_flags_documents_sharing_a_13_gram_with_benchmark(
    spark, corpus_dir, corpus, corpus_texts
):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in corpus.sql("SELECT text FROM benchmark").fetchall()
        )
    )
    expected = {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for doc_id, text in corpus_texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, corpus_dir).collect()
    } == expected
