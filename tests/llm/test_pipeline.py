"""End-to-end tests for the corpus pipeline, including a synthetic corpus that exercises every filtering stage."""

import pytest

import corpus_pipeline
from tests.llm.support import create_docs_df, generate_text
from tests.support import frame
from visitcast.core.storage import materialize

BENCHMARK_ITEM = generate_text(1000, 20)


def write_tables(spark, output_dir, rows):
    create_docs_df(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    frame(spark, "doc_id long, toxic int", []).write.parquet(
        str(output_dir / "labels.parquet")
    )
    frame(spark, "item_id long, text string", [{"text": BENCHMARK_ITEM}]).write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: f"{generate_text(doc_id, 300)}\nfooter" for doc_id in range(10)}
    # Ten documents contain this line, but the toxicity stage drops one before lines are counted.
    texts |= {
        doc_id: f"{generate_text(doc_id, 300)}\nheader" for doc_id in range(10, 19)
    }
    texts |= {
        20: "you idiot, you moron\nheader",
        21: generate_text(0, 300),
        22: f"{generate_text(22, 50)} {BENCHMARK_ITEM}",
        23: None,
        24: "",
    }
    sf_dir = write_tables(
        spark,
        tmp_path,
        [(doc_id, text, f"source {doc_id % 2}") for doc_id, text in texts.items()],
    )

    docs, dropped_ids_by_stage = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, sf_dir), name)
        assert result_df.dtypes == docs.dtypes
        dropped_ids_by_stage.append(
            sorted(
                row.doc_id
                for row in docs.join(result_df, "doc_id", "left_anti").collect()
            )
        )
        docs = result_df
    assert dropped_ids_by_stage == [[20], [], [21, 24], [22]]
    for row in docs.collect():
        expected_text = texts[row.doc_id] and texts[row.doc_id].removesuffix("\nfooter")
        assert (row.text, row.n_chars) == (
            expected_text,
            expected_text and len(expected_text),
        )

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert {row.doc_id for row in pieces_df.collect()} == {*range(19), 23}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


def test_real_corpus_retains_most_clean_and_few_toxic_documents(
    spark, corpus_dir, corpus
):
    packed_doc_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, corpus_dir)
        .select("doc_id")
        .distinct()
        .collect()
    }
    doc_ids_by_label = corpus.sql(
        "SELECT toxic, list(doc_id) FROM labels GROUP BY toxic"
    ).fetchall()
    retention_rates = {
        label: len(packed_doc_ids.intersection(ids)) / len(ids)
        for label, ids in doc_ids_by_label
    }
    assert retention_rates == {
        0: pytest.approx(0.9, abs=0.1),
        1: pytest.approx(0.1, abs=0.1),
    }
