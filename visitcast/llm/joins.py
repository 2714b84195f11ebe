"""Joins between tables that both grow with the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 200_000

# A key outside the 10,000 most frequent can account for at most 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per ``key``, salting skewed keys to spread their rows across tasks.

    Each key gets one salt per ``ROWS_PER_SALT`` rows, assigned by hashing the ``salt_by`` column, and only its lookup
    row is replicated. The lookup is never broadcast. ``df`` is read twice, so it should be materialized.
    """
    hot_keys = (
        df.groupBy(key)
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), key)
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))
    salted = df.join(broadcast(hot_keys), key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), n_salts)
    )
    replicated = lookup.join(broadcast(hot_keys), key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [key, "_salt"], how)
        .drop("_salt")
    )
