"""Readers for the corpus tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession

from visitcast.core.session import apply_defaults
from visitcast.core.storage import join_path, get_size_bytes
from visitcast.sources.tables import SPREAD_SIZES


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table without transforming it."""
    return apply_defaults(spark).read.parquet(join_path(data_dir, f"{table}.parquet"))


def read_texts(
    spark: SparkSession,
    data_dir: str,
    table: str = "documents",
    id_column: str = "doc_id",
) -> DataFrame:
    """Read a text table, repartitioning it if it is a single small file that would otherwise use only one core."""
    df = read_table(spark, data_dir, table)
    if (
        len(df.inputFiles()) == 1
        and get_size_bytes(spark, join_path(data_dir, f"{table}.parquet"))
        in SPREAD_SIZES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, id_column)
    return df
