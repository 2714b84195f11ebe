"""Per-feature mappings from category to numeric value, such as its frequency in the training data.

Categories are free text, so their cardinality is unbounded. Small maps are inlined into the query
plan to avoid a join; large maps remain distributed tables.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from visitcast.core.frames import create_local_df
from visitcast.core.joins import join_lookup
from visitcast.core.storage import materialize
from visitcast.functions import sql

MAX_INLINE_CATEGORIES = 2000

_SCHEMA = "feature string, category string, value double"


@dataclass(frozen=True)
class InlineMap:
    """An in-memory map of up to ``MAX_INLINE_CATEGORIES`` entries, stored as ``{feature: {category: value}}``."""

    entries: Mapping[str, Mapping[str, float]]

    def look_up(
        self, df: DataFrame, keys: Mapping[str, str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return a DataFrame and a SQL lookup expression over it for each feature's key. Unknown keys yield null."""
        return df, {feature: self._value(feature, key) for feature, key in keys.items()}

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the entries as a DataFrame of (feature, category, value) rows."""
        rows = [
            (feature, *entry)
            for feature, values in self.entries.items()
            for entry in values.items()
        ]
        return create_local_df(spark, rows, _SCHEMA)

    def checksum(self) -> str:
        """Return a fingerprint that matches for equal maps and almost certainly differs otherwise."""
        return json.dumps(self.entries, sort_keys=True)

    def _value(self, feature: str, key: str) -> str:
        # Spark scans map literals linearly, so put the most frequent categories first.
        entries = sorted(
            self.entries.get(feature, {}).items(),
            key=lambda entry: (-entry[1], entry[0]),
        )
        pairs = ", ".join(
            f"{sql.string(category)}, {sql.double(value)}"
            for category, value in entries
        )
        return f"map({pairs})[{key}]" if entries else "double(NULL)"


@dataclass(frozen=True)
class TableMap:
    """A map of any size, backed by a table of (feature, category, value) rows."""

    table: DataFrame

    def look_up(
        self, df: DataFrame, keys: Mapping[str, str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Look up values like ``InlineMap.look_up``, adding one join and one helper column per feature."""
        for feature, key in keys.items():
            lookup_df = self.table.filter(f"feature = {sql.string(feature)}").select(
                "category", "value"
            )
            keyed_df = df.drop(f"_{feature}_value").withColumns(
                sql.to_named_columns({"_category": key})
            )
            lookup_df = lookup_df.toDF("_category", f"_{feature}_value")
            df = join_lookup(
                keyed_df, lookup_df, "_category", "left", weight=f"_{feature}_value"
            ).drop("_category")
        return df, {feature: sql.column(f"_{feature}_value") for feature in keys}

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the entries as a DataFrame of (feature, category, value) rows."""
        return self.table

    def checksum(self) -> str:
        """Return a fingerprint of the entries. See ``InlineMap.checksum``."""
        return str(
            self.table.selectExpr(
                "bit_xor(xxhash64(feature, category, value))"
            ).first()[0]
        )


CategoryMap = InlineMap | TableMap


def category_map_from_df(entries_df: DataFrame) -> CategoryMap:
    """Build a map from (feature, category, value) rows, inline or table-backed depending on size."""
    entries_df = entries_df.selectExpr("feature", "category", "double(value) AS value")
    head_rows = entries_df.limit(MAX_INLINE_CATEGORIES + 1).collect()
    if len(head_rows) > MAX_INLINE_CATEGORIES:
        return TableMap(materialize(entries_df, "categories"))
    nested: dict[str, dict[str, float]] = {}
    for feature, category, value in sorted(head_rows):
        nested.setdefault(feature, {})[category] = value
    return InlineMap(nested)


def category_map_from_dict(
    spark: SparkSession, nested: Mapping[str, Mapping[str, float]]
) -> CategoryMap:
    """Build a map from ``{feature: {category: value}}``, inline or table-backed depending on size."""
    inline_map = InlineMap(nested)
    if sum(map(len, nested.values())) > MAX_INLINE_CATEGORIES:
        return TableMap(materialize(inline_map.frame(spark), "categories"))
    return inline_map
