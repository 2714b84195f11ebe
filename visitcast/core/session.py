"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
SQL_DEFAULTS = {
    # HotSpot does not JIT-compile larger methods, and projections of 28 features easily exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Lines and request bodies compress to a few bytes but are costly to parse, so small partitions are worthwhile.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Lets a task write valid and quarantined rows without first sorting by output partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Keeps one sketch per day or feature in a hash table instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Without ``master``, spark-submit's setting is used."""
    builder = SparkSession.builder.appName("visitcast").config(map=dict(settings or {}))
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` without overriding explicitly configured values."""
    for key, value in get_unset_defaults(spark, SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Any], Any], items: Iterable
) -> list:
    """Run ``job`` on each item concurrently."""
    return run_concurrently(spark, *(partial(job, item) for item in items))
