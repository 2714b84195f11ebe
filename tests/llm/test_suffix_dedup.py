"""Tests for substring deduplication against a brute-force reference, and for string merging against a full sort."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    read_reference_sql,
)
from tests.support import assert_matches_sql
from visitcast.llm import queries, suffix_dedup
from visitcast.llm.algorithms import string_merge
from visitcast.llm.algorithms.arrays import sizes_to_offsets


def brute_force_dedup(rows, length):
    contents = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_ranks = {}
    for _, rank, content in sorted(contents, key=lambda row: row[1]):
        for start in range(len(content) - length + 1):
            first_ranks.setdefault(content[start : start + length], rank)
    for doc_id, rank, content in contents:
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if first_ranks[content[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"\1" * length
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        yield doc_id, len(content), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], deduplicated


def assert_matches_brute_force(spark, rows, length=50):
    result = suffix_dedup.remove_duplicate_substrings(
        create_docs_df(spark, rows), length
    ).collect()
    actual = (
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, length), key=repr)


def generate_overlapping_texts(seed):
    """Build texts from random substrings of a few sources to produce matches of every length and alignment."""
    rng = random.Random(seed)
    sources = [
        generate_text(seed, 120),
        "".join(rng.choices("ab", k=500)),
        "\0" * 200,
        "of " * 90,
        "é🚗" * 60,
    ]

    def sample_substring():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(90)]

    return [
        (
            rng.randrange(-50, 250),
            "".join(sample_substring() for _ in range(rng.randrange(8))),
        )
        for _ in range(300)
    ]


def test_repeated_passages_matches_reference_sql(spark, corpus_dir, corpus):
    assert_matches_sql(
        queries.repeated_passages(spark, corpus_dir),
        corpus,
        read_reference_sql("repeated_passages"),
    )


def test_dedup_is_exact_for_all_match_lengths_and_alignments(spark):
    assert_matches_brute_force(spark, generate_overlapping_texts(1))


def test_dedup_is_exact_with_skewed_anchors_and_multiple_sorts_per_shard(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "CROWDED_ANCHOR", 6)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_SORT", 500)
    assert_matches_brute_force(spark, generate_overlapping_texts(2), length=23)


def test_dedup_handles_edge_case_long_and_duplicate_documents(spark):
    passage = generate_text(1, 20)[:50]
    long_text = generate_text(2, 60_000)
    chunk = generate_text(3, 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *(
            (100, passage),
            (101, passage[:49]),
            (102, passage[1:]),
            (103, f"<{passage}>"),
        ),
        *((104, passage[:25]), (105, passage[25:])),
        *((201, long_text), (200, long_text[30_000:70_000]), (202, long_text)),
        *(
            (300, chunk + chunk),
            (300, chunk),
            (None, passage),
            (None, generate_text(4, 30)),
            (None, generate_text(4, 30)),
        ),
    ]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_dedup_handles_empty_input_and_short_texts(spark, texts):
    assert_matches_brute_force(spark, list(enumerate(texts)))


def test_texts_are_shuffled_only_once(spark, corpus_dir):
    result = queries.repeated_passages(spark, corpus_dir)
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)


def generate_sorted_runs(n_runs, width):
    rng = np.random.default_rng(n_runs)
    runs = [
        rng.integers(0, 2, (rng.integers(1, 200), width), np.uint8) * 255
        for _ in range(n_runs)
    ]
    runs = [run[np.argsort(string_merge.sort_keys(run))] for run in runs]
    lcps = np.concatenate([string_merge.compute_lcp_array(run) for run in runs])
    return np.vstack(runs), lcps, sizes_to_offsets(list(map(len, runs)))


@pytest.mark.parametrize("n_runs", [1, 2, 3, 8, 37])
def test_front_coded_runs_merge_into_sorted_order_with_correct_lcps(n_runs):
    strings, lcps, offsets = generate_sorted_runs(n_runs, 9)
    suffixes = string_merge.front_code(strings, lcps)
    assert len(suffixes) == strings.size - lcps.sum()
    assert (string_merge.front_decode(suffixes, lcps, 9) == strings).all()

    order, merged_lcps = string_merge.merge_runs(strings, lcps, offsets)
    assert sorted(order) == list(range(len(strings)))
    assert list(map(bytes, strings[order])) == sorted(map(bytes, strings))
    assert (merged_lcps == string_merge.compute_lcp_array(strings[order])).all()


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    original_compare = string_merge.LoserTrees._compare
    matched_bytes = []

    def compare_and_count(trees, a, b, known_lcp):
        a_wins, lcp = original_compare(trees, a, b, known_lcp)
        matched_bytes.append((lcp - known_lcp).sum())
        return a_wins, lcp

    monkeypatch.setattr(string_merge.LoserTrees, "_compare", compare_and_count)
    monkeypatch.setattr(string_merge, "STRINGS_PER_TREE", 1 << 20)
    strings, lcps, offsets = generate_sorted_runs(8, 30)
    _, merged_lcps = string_merge.merge_runs(strings, lcps, offsets)
    assert sum(matched_bytes) == merged_lcps.sum() - lcps.sum()
