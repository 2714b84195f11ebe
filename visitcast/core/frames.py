"""General helpers for DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitcast.functions import sql


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def labels(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Return one row per label. Union this with a report's input to include empty groups."""
    return spark.sql(f"SELECT explode({sql.strings(values)}) AS {column}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown.

    Spark pushes a plain filter below the projections it depends on and re-evaluates their expressions,
    which would parse every line several times. A generator is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(0), NULL)) AS _kept"
    ).drop("_kept")


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the row with the largest ``order_by`` value for each key. Null is treated as a regular key.

    Partial aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    value_columns = ", ".join(
        sql.column(column) for column in df.columns if column not in keys
    )
    latest_df = df.groupBy(*keys).agg(
        *sql.columns(f"max_by(struct({value_columns}), {order_by}) AS _last")
    )
    return latest_df.select(*keys, "_last.*").selectExpr(*map(sql.column, df.columns))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", rank_expr).where(f"place <= {limit}")
