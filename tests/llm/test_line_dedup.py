"""Tests for line deduplication against the reference SQL, and for incremental updates to the line index."""

import random

import numpy as np

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    read_reference_sql,
)
from tests.support import assert_matches_sql, assert_same_rows
from visitcast.llm import joins, line_dedup, queries
from visitcast.llm.algorithms.cuckoo import CuckooFilter
from visitcast.llm.line_dedup import LineIndex


def test_query_matches_reference_sql_with_hot_shards_split(
    spark, corpus_dir, corpus, monkeypatch
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_LANE", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    assert_matches_sql(
        queries.frequent_lines(spark, corpus_dir),
        corpus,
        read_reference_sql("frequent_lines"),
    )


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    keys = np.array(random.Random(1).sample(range(2**62), 60_000))
    cuckoo_filter = CuckooFilter(CuckooFilter.of(keys[:5000].tolist()).to_bytes())
    assert all(map(cuckoo_filter.insert, keys[5000:15_000].tolist()))
    for key in keys[:7000].tolist():
        cuckoo_filter.delete(key)
    assert cuckoo_filter.may_contain(keys[7000:15_000]).all()
    assert (
        cuckoo_filter.may_contain(keys[:7000]).sum()
        + cuckoo_filter.may_contain(keys[15_000:]).sum()
        < 15
    )
    assert not all(map(cuckoo_filter.insert, keys[15_000:].tolist()))


def test_index_updates_are_reversible_and_survive_save_and_load(spark, tmp_path):
    shared_text = "\n".join(f"line {i}" for i in range(200))
    probe_df = create_docs_df(spark, [f"footer\nown\n{shared_text}"])
    first_batch_df = create_docs_df(
        spark, [(1, "footer"), (2, f"footer\n{shared_text}"), (3, "footer")]
    )
    second_batch_df = create_docs_df(spark, [(4, shared_text), (5, shared_text)])

    def get_cleaned_text(index):
        return index.clean(probe_df).first().text

    initial_index = LineIndex.build(first_batch_df, min_documents=3, n_shards=2)
    initial_index.insert(second_batch_df).insert(second_batch_df).save(
        str(tmp_path / "index")
    )
    index_after_insert = LineIndex.load(spark, str(tmp_path / "index"))
    assert (get_cleaned_text(initial_index), get_cleaned_text(index_after_insert)) == (
        f"own\n{shared_text}",
        "own",
    )

    index_after_delete = index_after_insert.delete(
        create_docs_df(spark, [(5, None), (5, None), (77, None)])
    )
    assert get_cleaned_text(index_after_delete) == f"own\n{shared_text}"
    assert (
        sum(
            np.count_nonzero(np.frombuffer(row.filter, "<u2"))
            for row in index_after_delete.filters.collect()
        )
        == 1
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = generate_text(1, 50_000).replace(" ", " x\n")
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice\ntwice"),
        (20, "twice\ntwice"),
        (21, "É\n\n"),
        (22, "é\n\n"),
    ]
    cleaned_text_by_row = {
        (30, " Menu\t\r\nkeep\nmenu"): "keep",
        (None, "MENU"): "",
        (31, f"{long_text}\nmenu\n"): f"{long_text}\n",
    }
    docs = create_docs_df(spark, [*unchanged_rows, *cleaned_text_by_row])
    expected_df = create_docs_df(
        spark,
        [
            *unchanged_rows,
            *((doc_id, text) for (doc_id, _), text in cleaned_text_by_row.items()),
        ],
    )
    assert_same_rows(
        line_dedup.drop_frequent_lines(docs, 2).collect(), expected_df.collect()
    )

    report_df = line_dedup.deduplicate_lines(docs, 2).filter("doc_id IN (0, 3, 30)")
    assert sorted(report_df.collect()) == [
        (0, "", 1, 0),
        (3, "\n", 2, 0),
        (30, "keep", 3, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.deduplicate_lines(create_docs_df(spark, [])).collect() == []
