"""Joins between a large, possibly skewed table and a lookup table of unknown size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 32

# Any key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
SALTED_KEYS = 1000
NUM_SALTS = 512


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame is small enough to broadcast, based on its uncompressed size."""
    row_bytes = f"octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES}"
    return (
        df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    skewed: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per ``key``; ``how`` is inner, left or left_semi.

    The lookup is broadcast if its measured size allows, which avoids shuffling ``df``. Otherwise hot keys
    are salted and only their lookup rows are replicated. Pass ``skewed=False`` to skip hot key
    detection when keys are known to be evenly distributed. The join is null-safe.

    Keys cannot be counted in advance for a stream, so its hot keys are assumed to be null and those with
    the largest ``weight``, a lookup column such as each key's historical frequency.
    """
    lookup_df = lookup_df.withColumnRenamed(key, "_lookup_key")
    join_condition = col(key).eqNullSafe(col("_lookup_key"))
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_condition, how).drop("_lookup_key")
    if not skewed:
        return df.join(lookup_df, join_condition, how).drop("_lookup_key")

    weights_df = (
        lookup_df.select("_lookup_key", weight or lit(0))
        if df.isStreaming
        else df.groupBy(key).count()
    )
    hot_key_rows = (
        weights_df.toDF("key", "weight")
        .orderBy(desc("weight"))
        .limit(SALTED_KEYS)
        .collect()
    )
    hot_keys = [row.key for row in hot_key_rows]

    def get_salt_count(column: str) -> Column:
        return when(
            col(column).isNull() | col(column).isin(hot_keys), NUM_SALTS
        ).otherwise(1)

    # Salt by partition ID because, unlike a random salt, it is stable across task retries.
    salted_df = df.withColumn("_salt", spark_partition_id() % get_salt_count(key))
    replicated_df = lookup_df.withColumn(
        "_lookup_salt", explode(sequence(lit(0), get_salt_count("_lookup_key") - 1))
    )
    joined_df = salted_df.join(
        replicated_df.hint("merge"),
        join_condition & (col("_salt") == col("_lookup_salt")),
        how,
    )
    return joined_df.drop("_lookup_key", "_salt", "_lookup_salt")
