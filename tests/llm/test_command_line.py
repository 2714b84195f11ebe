"""Tests for the corpus query CLI."""

import pytest

from tests.llm.support import create_docs_df
from visitcast.llm.__main__ import main


def test_writes_query_result_as_parquet(spark, corpus_dir, corpus_texts, tmp_path):
    main(["license_report", corpus_dir, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == len(corpus_texts)


def test_refuses_to_overwrite_input_table(spark, tmp_path):
    documents_path = str(tmp_path / "documents.parquet")
    create_docs_df(spark, ["precious"]).write.parquet(documents_path)
    with pytest.raises(SystemExit):
        main(["license_report", str(tmp_path), documents_path])
    assert spark.read.parquet(documents_path).select("text").collect() == [
        ("precious",)
    ]
