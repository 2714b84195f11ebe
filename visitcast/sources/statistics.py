"""Persist retained categories and count caps so that features stay consistent across batches."""

import json

from pyspark.sql import SparkSession

from visitcast.core.storage import join_path, read_text, write_json
from visitcast.operators.features import BatchStatistics
from visitcast.sources.releases import read_category_map, write_category_map

KEPT_CATEGORIES_FILE = "kept_categories.json"
COUNT_CAPS_FILE = "count_caps.json"


def write_statistics(
    spark: SparkSession, folder: str, statistics: BatchStatistics
) -> None:
    """Write batch statistics to a folder."""
    write_category_map(spark, join_path(folder, KEPT_CATEGORIES_FILE), statistics.kept)
    write_json(spark, join_path(folder, COUNT_CAPS_FILE), statistics.caps)


def read_statistics(spark: SparkSession, folder: str) -> BatchStatistics:
    """Read batch statistics written by ``write_statistics``."""
    retained_categories = read_category_map(
        spark, join_path(folder, KEPT_CATEGORIES_FILE)
    )
    return BatchStatistics(
        retained_categories,
        json.loads(read_text(spark, join_path(folder, COUNT_CAPS_FILE))),
    )
