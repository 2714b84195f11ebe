"""Upserts into plain Parquet folders, for clusters without a table format."""

import json
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitcast.core.frames import deduplicate_keep_last, create_local_df
from visitcast.core.joins import join_lookup
from visitcast.core.storage import (
    join_path,
    list_names,
    read_text,
    write_json,
    write_table,
)

MANIFESTS = "_manifests"
LABELS = "_labels"
LATEST_FILE = "_latest"

# Tiered compaction: every 16th commit merges the previous 15, every 256th the previous 255, and so on.
MERGE_EVERY = 16

# Up to this many lookup keys are pushed down to the Parquet reader, so it can skip non-matching pages.
MAX_PUSHED_KEYS = 1000


class _Commit(NamedTuple):
    """A folder with the latest row for every key that changed in commits ``first`` to ``last``."""

    last: int
    first: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.last:010d}-{self.first:010d}-{quote(self.label, safe='')}"


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    An upsert writes only the changed rows to a new folder, followed by a small manifest listing the active
    folders. Readers take the latest row per key from those. Committed data is immutable, so an interrupted
    write always leaves the previous snapshot readable. Neither reads nor upserts list the table's history.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.key = key
        self.schema = schema

    def last_label(self) -> str | None:
        """Return the label of the latest upsert, if any."""
        return next((commit.label for commit in self._live()), None)

    def has_label(self, label: str) -> bool:
        """Return whether an upsert with this label was committed."""
        commit_id = self._read_json(self._label_file(label))
        return bool(commit_id) and any(
            commit.label == label for commit in self._manifest(commit_id)[:1]
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``keys``, which must be distinct and materialized.

        Key lookups use the sorted key hash column to prune folders that contain none of the keys.
        """
        commits, predicate = self._live(), "true"
        if commits and keys is not None:
            commits, predicate = self._holding(commits, keys)
        row_versions = self._versions(commits).filter(predicate)
        if commits and keys is not None:
            row_versions = join_lookup(
                row_versions, keys.select(self.key), self.key, "left_semi", skewed=False
            )
        return (self._newest(row_versions) if len(commits) > 1 else row_versions).drop(
            "_commit", "_hash"
        )

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Insert or replace rows; ``changes`` must have at most one row per key."""
        active_commits = self._live()
        commit_id = active_commits[0].last + 1 if active_commits else 1
        span = 1
        while commit_id % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        commit = _Commit(commit_id, commit_id - span + 1, label)
        df = changes.selectExpr(
            *StructType.fromDDL(self.schema).names,
            f"{commit_id}L AS _commit",
            self._hash,
        )
        commits_to_compact = [
            previous for previous in active_commits if previous.first >= commit.first
        ]
        if commits_to_compact:
            df = self._newest(df.unionByName(self._versions(commits_to_compact)))
        write_table(
            df.sortWithinPartitions("_hash"), join_path(self.folder, commit.name)
        )
        if not self.has_label(label):
            write_json(self.spark, self._label_file(label), commit_id)
        write_json(
            self.spark,
            self._manifest_file(commit_id),
            [commit, *active_commits[len(commits_to_compact) :]],
            indent=None,
        )
        write_json(self.spark, join_path(self.folder, LATEST_FILE), commit_id)

    def superseded_folders(self) -> list[str]:
        """List folders that new readers no longer use, for a retention job to delete."""
        active_names = [commit.name for commit in self._live()]
        older_names = (
            name
            for name in list_names(self.spark, self.folder)
            if name[0].isdigit() and name < max(active_names, default="")
        )
        return [
            join_path(self.folder, name)
            for name in older_names
            if name not in active_names
        ]

    @property
    def _hash(self) -> str:
        return f"xxhash64({self.key}) AS _hash"

    def _live(self) -> list[_Commit]:
        """Return active commits, newest first. A complete manifest is the commit point; ``_latest`` is only a hint."""
        commit_id = self._read_json(join_path(self.folder, LATEST_FILE)) or 0
        while self._manifest(commit_id + 1):
            commit_id += 1
        return self._manifest(commit_id)

    def _manifest(self, commit_id: int) -> list[_Commit]:
        return [
            _Commit(*entry)
            for entry in self._read_json(self._manifest_file(commit_id)) or ()
        ]

    def _manifest_file(self, commit_id: int) -> str:
        return join_path(self.folder, MANIFESTS, f"{commit_id:010d}.json")

    def _label_file(self, label: str) -> str:
        return join_path(self.folder, LABELS, f"{quote(label, safe='')}.json")

    def _read_json(self, path: str) -> object:
        """Read a small JSON file, returning None if it is missing or partially written."""
        text = read_text(self.spark, path) or ""
        return json.loads(text) if text.endswith("\n") else None

    def _holding(
        self, commits: list[_Commit], keys: DataFrame
    ) -> tuple[list[_Commit], str]:
        """Return the commits that may contain any of ``keys``, and a pushdown predicate keeping all matching rows."""
        hashes = keys.selectExpr(self._hash)
        hash_literals = [
            f"{row[0]}L" for row in hashes.limit(MAX_PUSHED_KEYS + 1).collect()
        ]
        predicate = (
            f"_hash IN ({', '.join(hash_literals)})"
            if 0 < len(hash_literals) <= MAX_PUSHED_KEYS
            else "true"
        )
        if len(commits) > 1:
            matches = join_lookup(
                self._versions(commits).filter(predicate),
                hashes,
                "_hash",
                "left_semi",
                skewed=False,
            )
            match_flags = matches.selectExpr(
                *(
                    f"bool_or(_commit BETWEEN {first} AND {last})"
                    for last, first, _ in commits
                )
            )
            commits = [
                commit
                for commit, has_match in zip(commits, match_flags.first())
                if has_match
            ]
        return commits, predicate

    def _versions(self, commits: list[_Commit]) -> DataFrame:
        schema = f"{self.schema}, _commit bigint, _hash bigint"
        if not commits:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(join_path(self.folder, commit.name) for commit in commits)
        )

    def _newest(self, row_versions: DataFrame) -> DataFrame:
        return deduplicate_keep_last(row_versions, [self.key], "_commit")
